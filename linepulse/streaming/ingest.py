"""Streaming ingestion jobs: CSV import, feed normalisation, record curation and model scoring."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.cleaning import normalize_messages, add_valid_timestamp
from linepulse.functions.times import parse_day_first
from linepulse.functions.values import bucket_index
from linepulse.ml.forest import StatusModel
from linepulse.ml.status import add_status_predictions
from linepulse.operators.joins import anti_join_new_rows, bloom_prefilter
from linepulse.operators.marks import filter_key_range
from linepulse.plans.curation import append_new_records
from linepulse.plans.retention import union_archived_records
from linepulse.schemas import (
    CURATED_SCHEMA,
    FEED_SCHEMA,
    LANDED_SCHEMA,
    RECORD_COLUMNS,
    SOURCE_COLUMNS,
)
from linepulse.scratch import checkpoint
from linepulse.sources import exports
from linepulse.sources.catalog import (
    catalog_scan,
    rebalance_for_write,
    create_if_missing,
    partition_filter,
    partition_values,
    set_table_properties,
    table_append_by_name,
    get_table_property,
)
from linepulse.sources.restartable import get_committed_mark
from linepulse.streaming.batches import (
    ID_BLOCK_COLUMN,
    PERIOD_COLUMN,
    MicroBatch,
    StreamSettings,
    StreamSource,
    create_file_stream_reader,
    start_foreach_batch_query,
    read_stream,
)

_LINE_KEY = ("file_name", "line_no")
_LINE_FIELDS = "file_name string, line_no bigint"
IMPORTED_SCHEMA = ", ".join(
    [_LINE_FIELDS, *(f"{name} string" for name in SOURCE_COLUMNS)]
)
REJECTS_SCHEMA = f"{_LINE_FIELDS}, verdict string, content string"
DEDUP_INDEX_SCHEMA = ", ".join(
    [*(f"{name} string" for name in RECORD_COLUMNS), f"{PERIOD_COLUMN} date"]
)
MAX_INDEXED_ID_PROPERTY = "linepulse.known_up_to"


def stream_import_exports(
    spark: SparkSession,
    folder: str,
    target: str,
    settings: StreamSettings,
    rejects: str | None = None,
    prefix: str = exports.HEADER_PREFIX,
) -> StreamingQuery:
    """Append the records of each new CSV export in ``folder`` exactly once, with their file name and line number.

    Files must be added atomically. They are validated as in ``import_csv_export``; invalid lines go to ``rejects``.
    """
    create_if_missing(spark, target, IMPORTED_SCHEMA)
    if rejects:
        create_if_missing(spark, rejects, REJECTS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        validated_df = exports.judge_once(
            exports.number_lines(batch.rows, folder), prefix
        )
        batch.append(exports.accepted_lines(validated_df), target, _LINE_KEY)
        if rejects:
            batch.append(exports.rejected_lines(validated_df), rejects, _LINE_KEY)

    text_df = (
        create_file_stream_reader(spark, settings)
        .options(**exports.TEXT_OPTIONS)
        .text(folder)
    )
    return start_foreach_batch_query(
        exports.with_origin(text_df),
        settings,
        [target, rejects] if rejects else [target],
        process_batch,
    )


def stream_normalize_feed(
    spark: SparkSession, source: StreamSource, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Normalise and append messages with a valid timestamp, deduplicating redeliveries however late they arrive.

    The target is partitioned by ``id_block``, so a micro-batch reads only the partitions that cover its IDs.
    """
    messages_df = normalize_messages(read_stream(spark, source, FEED_SCHEMA, settings))
    messages_df = messages_df.withColumn(
        ID_BLOCK_COLUMN, bucket_index("message_id", settings.ids_per_block)
    )
    create_if_missing(spark, target, messages_df.schema, partition_by=ID_BLOCK_COLUMN)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = checkpoint(batch.rows.distinct())
        partition_predicate = partition_filter(
            ID_BLOCK_COLUMN, partition_values(incoming_df, ID_BLOCK_COLUMN)
        )
        existing_df = bloom_prefilter(
            catalog_scan(batch.spark, target).filter(partition_predicate),
            incoming_df,
            ["message_id"],
        )
        new_df = anti_join_new_rows(
            incoming_df, existing_df, ["message_id"], null_safe=False
        )
        batch.append(new_df, target, ["message_id"], partition_predicate)

    return start_foreach_batch_query(messages_df, settings, [target], process_batch)


def _update_dedup_index(
    spark: SparkSession, target: str, known: str, period: Column
) -> int | None:
    """Copy new curated records into the deduplication index ``known`` and return the highest indexed ID.

    A restart may copy some records twice, which is harmless because the index is only used for existence checks.
    """
    max_indexed_id = json.loads(
        get_table_property(spark, known, MAX_INDEXED_ID_PROPERTY) or "null"
    )
    high_water_mark = get_committed_mark(spark, target, "record_id", max_indexed_id)
    if high_water_mark is not None and high_water_mark != max_indexed_id:
        new_df = filter_key_range(
            union_archived_records(catalog_scan(spark, target), target),
            "record_id",
            max_indexed_id,
            high_water_mark,
        )
        table_append_by_name(
            rebalance_for_write(
                new_df.select(*RECORD_COLUMNS, period.alias(PERIOD_COLUMN)),
                [PERIOD_COLUMN],
            ),
            known,
        )
        set_table_properties(
            spark, known, {MAX_INDEXED_ID_PROPERTY: json.dumps(high_water_mark)}
        )
    return high_water_mark


def stream_curate_records(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    settings: StreamSettings,
    known: str | None = None,
) -> StreamingQuery:
    """Deduplicate landed records against the curated table and append the new ones with sequential IDs.

    The ``known`` table (default: ``<target>_known``) is a deduplication index of curated records, partitioned by
    event time. A micro-batch reads only the index partitions for its own periods, and only new IDs from the target.
    """
    known, period = known or f"{target}_known", settings.period_of(
        parse_day_first("timedetails")
    )
    create_if_missing(spark, target, CURATED_SCHEMA)
    create_if_missing(spark, known, DEDUP_INDEX_SCHEMA, partition_by=PERIOD_COLUMN)

    def process_batch(batch: MicroBatch) -> None:
        max_indexed_id = _update_dedup_index(batch.spark, target, known, period)
        partition_predicate = partition_filter(
            PERIOD_COLUMN,
            partition_values(
                batch.rows.select(period.alias(PERIOD_COLUMN)), PERIOD_COLUMN
            ),
        )
        existing_df = catalog_scan(batch.spark, known).filter(partition_predicate)
        append_new_records(
            batch.spark,
            batch.rows,
            target,
            keep_repeats=False,
            known=existing_df,
            reached=max_indexed_id,
        )

    return start_foreach_batch_query(
        read_stream(spark, source, LANDED_SCHEMA, settings),
        settings,
        [target, known],
        process_batch,
    )


def stream_score_records(
    spark: SparkSession,
    source: StreamSource,
    model_path: str,
    target: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append a saved model's predictions for each landed record that has a valid timestamp and a route.

    Each micro-batch is scored as a whole, so records with identical features share a single traversal of the forest.
    The results are appended atomically.
    """
    model = StatusModel.load(spark, model_path)
    landed_df = (
        read_stream(spark, source, LANDED_SCHEMA, settings)
        .filter(F.col("route").isNotNull())
        .drop("delay_time")
    )
    valid_df = add_valid_timestamp(
        landed_df, "observed_at", parse_day_first("timedetails")
    )

    def score_records(df: DataFrame) -> DataFrame:
        return add_status_predictions(model, df).drop("observed_at", "confidence")

    create_if_missing(spark, target, score_records(valid_df).schema)
    return start_foreach_batch_query(
        valid_df,
        settings,
        [target],
        lambda batch: batch.append_all(score_records(batch.rows), target),
    )
