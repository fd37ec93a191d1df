"""Queries that each apply one basic operator to a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.cleaning import to_curated_records
from linepulse.functions.text import strip_quotes
from linepulse.functions.times import parse_day_first, parse_year_first
from linepulse.operators import columns, joins, marks, ordering
from linepulse.operators.copies import count_duplicates
from linepulse.schemas import QUOTED_COLUMNS, RECORD_COLUMNS
from linepulse.scratch import Workspace
from linepulse.sources.inputs import read_dataset


def record_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six columns that form a curated record's natural key."""
    return columns.project_columns(
        read_dataset(spark, data_dir, "curated_history"), RECORD_COLUMNS
    )


def snapshot_in_curated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the snapshot's columns to match the curated table. The missing ``landed_at`` column is ignored."""
    column_mapping = {
        "uid": "record_id",
        "timestamp": "timedetails",
        "landed_at": "ingestion_timestamp",
    }
    return columns.rename_columns(
        read_dataset(spark, data_dir, "status_snapshot"), column_mapping
    )


def snapshot_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes from the snapshot's three quoted columns, preserving column order."""
    return columns.map_columns(
        read_dataset(spark, data_dir, "status_snapshot"), QUOTED_COLUMNS, strip_quotes
    )


def records_with_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records whose route is not null."""
    return columns.filter_not_null(
        read_dataset(spark, data_dir, "status_records"), ["route"]
    )


def snapshot_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``N/A`` with null in the snapshot."""
    return columns.sentinel_to_null(read_dataset(spark, data_dir, "status_snapshot"))


def snapshot_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's high-water mark, its maximum ``uid``."""
    return marks.high_water_mark(
        read_dataset(spark, data_dir, "status_snapshot"), "uid"
    )


def increments_above_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental rows above the snapshot's high-water mark."""
    mark = marks.get_high_water_mark(
        read_dataset(spark, data_dir, "status_snapshot"), "uid"
    )
    return marks.filter_above_mark(
        read_dataset(spark, data_dir, "status_increments"), "uid", mark
    )


def largest_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated history to a warehouse table and return its maximum record id."""
    table = Workspace(spark).store(
        read_dataset(spark, data_dir, "curated_history"), "curated"
    )
    return marks.max_id_or_zero(spark, table, "record_id")


def landed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed records."""
    return marks.row_count(read_dataset(spark, data_dir, "status_records"))


def uncurated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct landed records that are not in the curated history, with their occurrence counts."""
    batch = count_duplicates(
        to_curated_records(read_dataset(spark, data_dir, "status_records"))
    )
    return joins.anti_join_new_rows(
        batch, read_dataset(spark, data_dir, "curated_history"), RECORD_COLUMNS
    )


def numbered_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids from 1, ordered by ``timestamp``, to the archive, which has none of its own."""
    return ordering.assign_record_ids(
        read_dataset(spark, data_dir, "status_archive"), ["timestamp"]
    )


def snapshot_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full snapshot by parsed timestamp, newest first."""
    snapshot = read_dataset(spark, data_dir, "status_snapshot")
    return ordering.sort_newest_first(
        snapshot, parse_day_first("timestamp"), [F.desc("uid")]
    )


def newest_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the five newest incremental rows."""
    newest_first = [parse_year_first("timestamp").desc_nulls_last(), F.desc("uid")]
    return ordering.preview_rows(
        read_dataset(spark, data_dir, "status_increments"), 5, newest_first
    )
