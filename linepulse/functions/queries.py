"""Example queries that apply each column function to the relevant dataset, showing its effect on real rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions import text, times, values
from linepulse.schemas import QUOTED_COLUMNS
from linepulse.sources.inputs import read_dataset

LOAD_TIME = datetime(2025, 6, 1)


def unquoted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes from the reason, delay and route of the landed records."""
    landed = read_dataset(spark, data_dir, "status_records")
    return landed.select(
        *(text.strip_quotes(name).alias(name) for name in QUOTED_COLUMNS)
    )


def first_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw first status of each feed message."""
    feed = read_dataset(spark, data_dir, "live_feed")
    return feed.select("message_id", values.first_element("linestatus").alias("status"))


def statuses_without_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip brackets and double quotes from each message's first status."""
    return first_statuses(spark, data_dir).withColumn(
        "cleaned", text.strip_brackets("status")
    )


def statuses_without_backslashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip backslashes from each message's first status."""
    return first_statuses(spark, data_dir).withColumn(
        "cleaned", text.strip_backslashes("status")
    )


def alphanumeric_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each curated reason to ASCII letters, digits and spaces, matching the classifier's preprocessing."""
    history = read_dataset(spark, data_dir, "curated_history")
    return history.select(
        "record_id", "reason", text.keep_alphanumeric("reason").alias("cleaned")
    )


def feed_times_without_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the trailing fractional seconds and ``Z`` from each message's timestamp string."""
    feed = read_dataset(spark, data_dir, "live_feed")
    return feed.select(
        "message_id",
        "timedetails",
        text.strip_fraction_zulu("timedetails").alias("cleaned"),
    )


def snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the snapshot's day-first timestamps."""
    snapshot = read_dataset(spark, data_dir, "status_snapshot")
    return snapshot.select(
        "uid", "timestamp", times.parse_day_first("timestamp").alias("parsed")
    )


def increment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year-first timestamps of the incremental records."""
    increments = read_dataset(spark, data_dir, "status_increments")
    return increments.select(
        "uid", "timestamp", times.parse_year_first("timestamp").alias("parsed")
    )


def feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's ISO 8601 timestamps into UTC."""
    feed = read_dataset(spark, data_dir, "live_feed")
    return feed.select(
        "message_id", "timedetails", times.parse_iso("timedetails").alias("parsed")
    )


def formatted_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message's arrival time as a day-first string."""
    feed = read_dataset(spark, data_dir, "live_feed")
    return feed.select(
        "message_id", times.format_day_first("received_at").alias("received")
    )


def stamped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a fixed ingestion timestamp to the landed records."""
    landed = read_dataset(spark, data_dir, "status_records")
    return landed.withColumn(
        "ingestion_timestamp", times.ingestion_timestamp(LOAD_TIME)
    )


def _count_loads_by(
    spark: SparkSession, data_dir: str, alias: str, date_part_fn
) -> DataFrame:
    history = read_dataset(spark, data_dir, "curated_history")
    return history.groupBy(date_part_fn("ingestion_timestamp").alias(alias)).agg(
        F.count("*").alias("records")
    )


def loads_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated records by ingestion hour of day."""
    return _count_loads_by(spark, data_dir, "hour", times.hour_of_day)


def loads_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated records by ingestion day of week."""
    return _count_loads_by(spark, data_dir, "day_of_week", times.day_of_week)


def loads_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated records by ingestion month of year."""
    return _count_loads_by(spark, data_dir, "month", times.month_of_year)


def loads_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated records by ingestion year."""
    return _count_loads_by(spark, data_dir, "year", times.calendar_year)


def keys_beyond_32_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset the snapshot's keys beyond the 32-bit integer range to simulate the ids of a long-lived table."""
    snapshot = read_dataset(spark, data_dir, "status_snapshot")
    return snapshot.select(
        "uid", values.offset_and_cast("uid", 2**31).alias("record_id")
    )
