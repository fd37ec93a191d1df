"""Queries that run each table and file writer on a directory of Parquet extracts and read the output back."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.schemas import DESCRIPTION_COLUMNS
from linepulse.scratch import Workspace
from linepulse.sources import catalog, csv_files
from linepulse.sources.inputs import read_dataset


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated history to a warehouse table and read it back."""
    table = Workspace(spark).store(
        read_dataset(spark, data_dir, "curated_history"), "curated"
    )
    return catalog.catalog_scan(spark, table)


def archive_replaced_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the rows and schema of an archive table with the raw snapshot."""
    table = Workspace(spark).store(
        read_dataset(spark, data_dir, "status_archive"), "warehouse"
    )
    catalog.table_overwrite(read_dataset(spark, data_dir, "status_snapshot"), table)
    return catalog.catalog_scan(spark, table)


def snapshot_and_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw snapshot, then the raw increments with reordered columns, to a new table by column name."""
    table = Workspace(spark).table("raw")
    increments_df = read_dataset(spark, data_dir, "status_increments")
    catalog.table_append_by_name(
        read_dataset(spark, data_dir, "status_snapshot"), table
    )
    catalog.table_append_by_name(
        increments_df.select(*sorted(increments_df.columns)), table
    )
    return catalog.catalog_scan(spark, table)


def history_and_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw landed records by position to the history without IDs, so ``landed_at`` becomes the ingestion time."""
    history_df = read_dataset(spark, data_dir, "curated_history").drop("record_id")
    table = Workspace(spark).store(history_df, "raw")
    landed_df = read_dataset(spark, data_dir, "status_records").select(
        "timedetails", *DESCRIPTION_COLUMNS, "landed_at"
    )
    catalog.table_insert_by_position(landed_df, table)
    return catalog.catalog_scan(spark, table)


def exported_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot after a lossless CSV round trip."""
    export_dir = Workspace(spark).path("export")
    snapshot_df = read_dataset(spark, data_dir, "status_snapshot")
    csv_files.csv_export(snapshot_df, export_dir)
    return csv_files.read_csv_export(spark, export_dir, snapshot_df.schema)
