"""Streaming jobs that derive each line's current status and status-change alerts from the live feed."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.cleaning import extract_status_messages
from linepulse.operators.joins import lookup_join
from linepulse.operators.sequences import (
    with_previous,
    with_range_blocks,
    with_running_max,
)
from linepulse.schemas import FEED_SCHEMA
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import create_if_missing
from linepulse.sources.restartable import recover_and_read, replace_rows
from linepulse.streaming.batches import (
    MicroBatch,
    StreamSettings,
    StreamSource,
    start_foreach_batch_query,
    read_stream,
)

CHANGES_SCHEMA = "message_id bigint, line string, changed_at timestamp_ntz, old_status string, new_status string"
LINE_STATE_SCHEMA = "line string, last_accepted struct<message_id: bigint, observed_at: timestamp_ntz, status: string>, accepted bigint"


def stream_current_status(
    spark: SparkSession, source: StreamSource, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the latest status of each line into ``target``. A late message never overwrites a newer one.

    The state is only one message per line, so it is kept in Spark's state store and only updated lines are emitted.
    """
    latest = F.max(F.struct("observed_at", "message_id", "status"))
    current_status_df = (
        extract_status_messages(read_stream(spark, source, FEED_SCHEMA, settings))
        .groupBy("line")
        .agg(
            *(
                latest[name].alias(name)
                for name in ("status", "observed_at", "message_id")
            )
        )
    )
    create_if_missing(spark, target, current_status_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        combined_df = recover_and_read(batch.spark, target).unionByName(batch.rows)
        replace_rows(
            combined_df.groupBy("line")
            .agg(latest.alias("latest"))
            .select("line", "latest.*"),
            target,
        )

    return start_foreach_batch_query(
        current_status_df, settings, [target], process_batch, output_mode="update"
    )


def stream_status_changes(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    settings: StreamSettings,
    set_aside: str | None = None,
) -> StreamingQuery:
    """Append an alert for each line's first message and for every message that changes its status.

    Messages are processed in ID order, and one is ignored if a preceding message for its line has a later timestamp.
    Files are not ordered by ID, so each micro-batch reads all available files regardless of ``max_files``. A message
    that arrives after a higher ID was accepted for its line can no longer be processed in order. Whether duplicate or
    late, it is written to the dead-letter table ``set_aside`` (default: ``<target>_set_aside``).

    The ``state`` table stores each line's last accepted message. This lets a high-volume line's messages be compared
    across many tasks, whereas a stateful operator would route them all through a single task.
    """
    messages_df = extract_status_messages(
        read_stream(spark, source, FEED_SCHEMA, replace(settings, max_files=None))
    )
    set_aside = set_aside or f"{target}_set_aside"
    create_if_missing(spark, set_aside, messages_df.schema)
    create_if_missing(spark, target, CHANGES_SCHEMA)
    create_if_missing(spark, state, LINE_STATE_SCHEMA)
    partition_cols = ["line"]
    order_cols = ["message_id"]
    last_accepted = F.col("last_accepted")

    def process_batch(batch: MicroBatch) -> None:
        state_df = recover_and_read(batch.spark, state)
        incoming_df = checkpoint(
            lookup_join(batch.rows.distinct(), state_df, "line", "accepted")
        )
        batch.append(
            incoming_df.filter(F.col("message_id") < last_accepted.message_id).drop(
                "last_accepted"
            ),
            set_aside,
            order_cols,
        )
        is_in_order = (F.col("message_id") > last_accepted.message_id) & (
            F.col("observed_at") >= last_accepted.observed_at
        )
        candidates_df = incoming_df.filter(last_accepted.isNull() | is_in_order)
        accepted_df = checkpoint(
            with_running_max(
                with_range_blocks(candidates_df, partition_cols, order_cols),
                partition_cols,
                order_cols,
                "observed_at",
            )
            .filter(F.col("observed_at") == F.col("running_max"))
            .drop("running_max", "group_max")
        )
        changes_df = with_previous(
            accepted_df, partition_cols, order_cols, ["status"]
        ).select(
            "message_id",
            "line",
            F.col("observed_at").alias("changed_at"),
            F.coalesce("previous.status", last_accepted.status).alias("old_status"),
            F.col("status").alias("new_status"),
        )
        batch.append(
            changes_df.filter(~F.col("new_status").eqNullSafe(F.col("old_status"))),
            target,
            order_cols,
        )

        state_updates_df = accepted_df.select(
            "line", F.struct("message_id", "observed_at", "status"), F.lit(1)
        )
        aggregations = F.max(last_accepted).alias("last_accepted"), F.sum(
            "accepted"
        ).alias("accepted")
        replace_rows(
            state_df.union(state_updates_df).groupBy("line").agg(*aggregations), state
        )

    return start_foreach_batch_query(
        messages_df, settings, [target, state, set_aside], process_batch
    )
