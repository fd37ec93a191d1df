"""Cleaning rules for each source, shared by all jobs and reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linepulse.functions.text import (
    delay_minutes,
    is_present,
    strip_json_punctuation,
    strip_quotes,
    unquoted_value,
)
from linepulse.functions.times import format_day_first, parse_day_first, parse_iso
from linepulse.functions.values import first_element
from linepulse.operators.columns import (
    with_column_no_pushdown,
    filter_not_null,
    map_columns,
    project_columns,
    sentinel_to_null,
)
from linepulse.schemas import GOOD_SERVICE, QUOTED_COLUMNS, RECORD_COLUMNS

TimeParser = Callable[[Column], Column]


def clean_source_rows(df: DataFrame, parse_time: TimeParser) -> DataFrame:
    """Parse ``timestamp`` (null if invalid) and replace ``N/A`` with null in rows from a source database.

    No rows are dropped. A ``timestamp`` column that already has a timestamp type keeps its values.
    """
    is_string = isinstance(df.select("timestamp").schema[0].dataType, StringType)
    timestamp = (
        parse_time(F.col("timestamp"))
        if is_string
        else F.col("timestamp").cast("timestamp_ntz")
    )
    return sentinel_to_null(df.withColumn("timestamp", timestamp))


def without_quotes(df: DataFrame) -> DataFrame:
    """Strip all quotes from the reason, delay and route columns."""
    return map_columns(df, QUOTED_COLUMNS, strip_quotes)


def to_curated_records(landed: DataFrame) -> DataFrame:
    """Project landed records to the curated schema, stripping quotes and dropping rows with a null route."""
    return without_quotes(
        project_columns(filter_not_null(landed, ["route"]), RECORD_COLUMNS)
    )


def add_valid_timestamp(df: DataFrame, name: str, timestamp: Column) -> DataFrame:
    """Add a parsed timestamp column and drop rows where it is null."""
    return filter_not_null(with_column_no_pushdown(df, name, timestamp), [name])


def observations(landed: DataFrame) -> DataFrame:
    """Return the landed records usable for analysis: those with a valid timestamp, a line and a status.

    Adds ``observed_at``, ``disrupted`` and ``delay`` in minutes. Reason and route are stripped of quotes and set
    to null if missing. Rows are not deduplicated.
    """
    filtered_df = landed.filter(is_present("line") & is_present("status"))
    return add_valid_timestamp(
        filtered_df, "observed_at", parse_day_first("timedetails")
    ).withColumns(
        {
            "disrupted": F.col("status") != GOOD_SERVICE,
            "delay": delay_minutes("delay_time"),
            "reason": unquoted_value("reason"),
            "route": unquoted_value("route"),
        }
    )


def parse_message_timestamps(feed: DataFrame) -> DataFrame:
    """Add ``observed_at`` in UTC to feed messages, dropping those without a valid timestamp."""
    return add_valid_timestamp(feed, "observed_at", parse_iso("timedetails"))


def extract_primary_status() -> Column:
    """Extract a feed message's first status and strip leftover JSON punctuation."""
    return strip_json_punctuation(first_element("linestatus"))


def normalize_messages(feed: DataFrame) -> DataFrame:
    """Keep messages with a valid timestamp, format it as day-first UTC, and keep only each message's first status."""
    updates = {
        "linestatus": extract_primary_status(),
        "timedetails": format_day_first("_time"),
    }
    return (
        add_valid_timestamp(feed, "_time", parse_iso("timedetails"))
        .withColumns(updates)
        .drop("_time")
    )


def extract_status_messages(feed: DataFrame) -> DataFrame:
    """Return ``message_id``, ``line``, ``status`` and ``observed_at`` for each valid feed message.

    Redelivered messages are not deduplicated and appear as identical rows.
    """
    messages = with_column_no_pushdown(
        parse_message_timestamps(feed.filter(is_present("line"))),
        "status",
        extract_primary_status(),
    )
    return messages.filter(is_present("status")).select(
        "message_id", "line", "status", "observed_at"
    )
