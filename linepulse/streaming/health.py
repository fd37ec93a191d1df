"""Streaming data quality metrics for the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.cleaning import extract_primary_status
from linepulse.functions.text import is_present
from linepulse.functions.times import HOUR, floor_timestamp, parse_iso, to_seconds
from linepulse.schemas import FEED_SCHEMA
from linepulse.sources.catalog import create_if_missing
from linepulse.streaming.batches import (
    PERIOD_COLUMN,
    MicroBatch,
    StreamSettings,
    StreamSource,
    start_foreach_batch_query,
    read_stream,
)


def stream_feed_health(
    spark: SparkSession, source: StreamSource, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Count feed deliveries per arrival hour, along with those that are invalid or more than an hour late.

    A spike in a count indicates that the feed has changed format or is lagging. Each micro-batch is added to the
    stored totals, so every delivery is counted even when the feed's own timestamps are wrong.
    """
    event_time = parse_iso("timedetails")
    failure_conditions = {
        "bad_time": event_time.isNull(),
        "no_line": ~is_present("line"),
        "no_status": ~is_present(extract_primary_status()),
        "delayed": to_seconds("received_at") - to_seconds(event_time) > HOUR,
    }

    def aggregate_hourly(messages_df: DataFrame) -> DataFrame:
        return (
            messages_df.groupBy(
                floor_timestamp("received_at", HOUR).alias("hour_start")
            )
            .agg(
                F.count("*").alias("deliveries"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in failure_conditions.items()
                )
            )
            .withColumn(PERIOD_COLUMN, settings.period_of("hour_start"))
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.add_counts(
            aggregate_hourly(batch.rows), target, ["deliveries", *failure_conditions]
        )

    deliveries_df = read_stream(spark, source, FEED_SCHEMA, settings)
    create_if_missing(
        spark,
        target,
        aggregate_hourly(deliveries_df).schema,
        partition_by=PERIOD_COLUMN,
    )
    return start_foreach_batch_query(deliveries_df, settings, [target], process_batch)
