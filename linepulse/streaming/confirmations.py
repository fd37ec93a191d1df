"""Match the stream of recorded disruptions against the live feed to find confirmed disruptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.cleaning import observations, extract_status_messages
from linepulse.functions.times import MINUTE, to_seconds
from linepulse.functions.values import bucket_index
from linepulse.operators.joins import prefilter_by_batch
from linepulse.schemas import FEED_SCHEMA, GOOD_SERVICE, LANDED_SCHEMA
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import (
    catalog_scan,
    rebalance_for_write,
    create_if_missing,
    partition_filter,
    partition_values,
    table_insert_by_position,
)
from linepulse.streaming.batches import (
    PERIOD_COLUMN,
    MicroBatch,
    StreamSettings,
    StreamSource,
    start_foreach_batch_query,
    read_stream,
)

CONFIRMATION_WINDOW = 15 * MINUTE

_OBSERVATION_FIELDS = "line string, status string, observed_at timestamp_ntz"
# Observations with a message_id are feed messages; those without one are recorded reports.
OBSERVATIONS_SCHEMA = f"{_OBSERVATION_FIELDS}, message_id bigint, {PERIOD_COLUMN} date"
CONFIRMED_SCHEMA = f"{_OBSERVATION_FIELDS}, confirmations bigint, first_confirmed_at timestamp_ntz, {PERIOD_COLUMN} date"


def match_confirmed_reports(observations_df: DataFrame) -> DataFrame:
    """Join each report to the feed messages up to 15 minutes after it, per period. The input must be deduplicated.

    Report timestamps fall on whole minutes, so messages are pre-aggregated by minute. Each report then joins to the
    counts in just two 15-minute buckets, regardless of message volume.
    """
    epoch_seconds = to_seconds("observed_at")
    reports_df = (
        observations_df.filter(F.col("message_id").isNull())
        .withColumn("second", epoch_seconds)
        .withColumn(
            "quarter",
            F.explode(
                F.array(
                    *(
                        bucket_index(epoch_seconds, CONFIRMATION_WINDOW) + offset
                        for offset in (0, 1)
                    )
                )
            ),
        )
    )
    minute_counts_df = (
        observations_df.filter(F.col("message_id").isNotNull())
        .groupBy(
            PERIOD_COLUMN,
            "line",
            "status",
            (F.floor(epoch_seconds / MINUTE) * MINUTE).alias("not_before"),
            (F.ceil(epoch_seconds / MINUTE) * MINUTE).alias("not_after"),
        )
        .agg(F.count("*").alias("messages"), F.min("observed_at").alias("earliest"))
        .withColumn("quarter", bucket_index("not_before", CONFIRMATION_WINDOW))
    )
    return (
        reports_df.join(minute_counts_df, [PERIOD_COLUMN, "line", "status", "quarter"])
        .filter(
            (F.col("not_before") >= F.col("second"))
            & (F.col("not_after") <= F.col("second") + CONFIRMATION_WINDOW)
        )
        .groupBy(PERIOD_COLUMN, "line", "status", "observed_at")
        .agg(
            F.sum("messages").alias("confirmations"),
            F.min("earliest").alias("first_confirmed_at"),
        )
    )


def _filter_near_arrivals(
    observations_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Prefilter to observations within one 15-minute bucket of an incoming row with the same line and status.

    The result may contain false positives.
    """
    bucket = bucket_index(to_seconds("observed_at"), CONFIRMATION_WINDOW)
    nearby_keys = F.array(
        *(F.xxhash64("line", "status", bucket + offset) for offset in (-1, 0, 1))
    )
    keyed_df = observations_df.withColumn("key", F.xxhash64("line", "status", bucket))
    return prefilter_by_batch(
        keyed_df, incoming_df.select(F.explode(nearby_keys).alias("key")), "key"
    ).drop("key")


def _merge_confirmations(existing_df: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Merge new matches into existing ones. Counts only increase, so a partial match never lowers a stored count."""
    aggregations = F.max("confirmations").alias("confirmations"), F.min(
        "first_confirmed_at"
    ).alias("first_confirmed_at")
    return (
        existing_df.unionByName(matched_df)
        .groupBy(PERIOD_COLUMN, "line", "status", "observed_at")
        .agg(*aggregations)
    )


def stream_confirm_disruptions(
    spark: SparkSession,
    landed: StreamSource,
    feed: StreamSource,
    target: str,
    state: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert recorded disruptions that are followed within 15 minutes by a feed message with the same line and status.

    Either side may arrive arbitrarily late. The ``state`` table stores the disruption observations from both streams,
    and only those near the current micro-batch's rows are rematched. A message near the start of a period is also
    written to the previous period's partition, so matching never has to read across partitions.
    """
    create_if_missing(spark, state, OBSERVATIONS_SCHEMA, partition_by=PERIOD_COLUMN)
    create_if_missing(spark, target, CONFIRMED_SCHEMA, partition_by=PERIOD_COLUMN)
    event_time = F.col("observed_at")
    reports_df = observations(
        read_stream(spark, landed, LANDED_SCHEMA, settings)
    ).select(
        "line",
        "status",
        event_time,
        F.lit(None).cast("bigint").alias("message_id"),
        settings.period_of(event_time).alias(PERIOD_COLUMN),
    )
    earliest_report_time = event_time - F.expr(
        f"INTERVAL {CONFIRMATION_WINDOW} SECONDS"
    )
    messages_df = extract_status_messages(
        read_stream(spark, feed, FEED_SCHEMA, settings)
    ).withColumn(
        PERIOD_COLUMN,
        F.explode(
            F.array_distinct(
                F.array(
                    settings.period_of(earliest_report_time),
                    settings.period_of(event_time),
                )
            )
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = checkpoint(batch.rows.distinct())
        periods = partition_values(incoming_df, PERIOD_COLUMN)
        # Observations are deduplicated on read, so it is safe for a retry to insert them again.
        table_insert_by_position(
            rebalance_for_write(incoming_df, [PERIOD_COLUMN]), state
        )
        observations_df = catalog_scan(batch.spark, state).filter(
            partition_filter(PERIOD_COLUMN, periods)
        )
        matched_df = checkpoint(
            match_confirmed_reports(
                _filter_near_arrivals(observations_df, incoming_df).distinct()
            )
        )
        batch.update(
            target,
            partition_values(matched_df, PERIOD_COLUMN),
            lambda existing_df: _merge_confirmations(existing_df, matched_df),
        )

    disruptions_df = reports_df.unionByName(messages_df).filter(
        F.col("status") != GOOD_SERVICE
    )
    return start_foreach_batch_query(
        disruptions_df, settings, [target, state], process_batch
    )
