"""Entry points that run each batch job end to end on a directory of Parquet extracts.

Jobs write to a new ``Workspace``. A target that needs existing rows is seeded with a copy of an extract.
"""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.times import (
    parse_day_first,
    parse_year_first,
    timestamp_literal,
)
from linepulse.operators.joins import broadcast_if_small
from linepulse.operators.marks import get_high_water_mark, filter_above_mark
from linepulse.plans import (
    curation,
    derived,
    loads,
    mart,
    nightly,
    publishing,
    repairs,
    upkeep,
)
from linepulse.scratch import Workspace
from linepulse.sources.catalog import catalog_scan
from linepulse.sources.csv_files import with_export_row_number
from linepulse.sources.inputs import read_dataset

# Fixed load timestamp, so that results are reproducible across runs.
RUN_TIME = datetime(2025, 6, 1)
BACKFILL_FROM = datetime(2025, 3, 1)
SECOND_MART_LOAD_FROM = datetime(2024, 8, 1)
CATCH_UP_ROUNDS = 8
UPSERT_BLOCKS = 8


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse table with the cleaned snapshot and return it."""
    return loads.full_load(
        spark,
        read_dataset(spark, data_dir, "status_snapshot"),
        Workspace(spark).table("warehouse"),
    )


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned snapshot to the archive and return the archive."""
    target = Workspace(spark).store(
        read_dataset(spark, data_dir, "status_archive"), "archive"
    )
    return loads.append_load(
        spark, read_dataset(spark, data_dir, "status_snapshot"), target
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after a full load of the snapshot and an incremental load of the increments."""
    target = Workspace(spark).table("warehouse")
    loads.full_load(spark, read_dataset(spark, data_dir, "status_snapshot"), target)
    return loads.incremental_load(
        spark, read_dataset(spark, data_dir, "status_increments"), target
    )


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the increments above the snapshot's high-water mark in eight rounds and return them with ``load_round``."""
    workspace = Workspace(spark)
    target = workspace.table("warehouse")
    increments_df = read_dataset(spark, data_dir, "status_increments")
    high_water_mark = get_high_water_mark(
        loads.full_load(
            spark, read_dataset(spark, data_dir, "status_snapshot"), target
        ),
        "uid",
    )
    rows_per_round = max(
        1,
        math.ceil(
            filter_above_mark(increments_df, "uid", high_water_mark).count()
            / CATCH_UP_ROUNDS
        ),
    )
    ledger_df = loads.catch_up_load(
        spark, increments_df, target, workspace.table("ledger"), rows_per_round
    )
    load_round = F.lit(None).cast("int")
    for round_number, first_key, last_key in ledger_df.collect():
        load_round = F.when(
            F.col("uid").between(first_key, last_key), round_number
        ).otherwise(load_round)
    return filter_above_mark(
        catalog_scan(spark, target), "uid", high_water_mark
    ).withColumn("load_round", load_round)


def upsert_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the increments into the snapshot by key and return every row with its ``outcome``."""
    target = Workspace(spark).table("warehouse")
    snapshot_df, increments_df = (
        read_dataset(spark, data_dir, name)
        for name in ("status_snapshot", "status_increments")
    )
    min_uid, max_uid = (
        snapshot_df.select("uid")
        .union(increments_df.select("uid"))
        .agg(F.min("uid"), F.max("uid"))
        .collect()[0]
    )
    loads.full_load(
        spark,
        snapshot_df,
        target,
        keys_per_block=((max_uid or 0) - (min_uid or 0)) // UPSERT_BLOCKS + 1,
    )
    changes_df = loads.upsert_increments(spark, increments_df, target)
    merged_df = catalog_scan(spark, target).join(
        broadcast_if_small(changes_df), "uid", "left"
    )
    return merged_df.select(
        *snapshot_df.columns, F.coalesce("outcome", F.lit("unchanged")).alias("outcome")
    )


def normalize_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the live feed and return the resulting table."""
    return loads.normalize_live_feed(
        spark,
        read_dataset(spark, data_dir, "live_feed"),
        Workspace(spark).table("feed"),
    )


def curate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed records missing from the curated history and return the appended rows."""
    target = Workspace(spark).store(
        read_dataset(spark, data_dir, "curated_history"), "curated"
    )
    return curation.curate_records(
        spark, read_dataset(spark, data_dir, "status_records"), target, RUN_TIME
    )


def deduplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the curated history and return each record with its original occurrence count."""
    target = Workspace(spark).store(
        read_dataset(spark, data_dir, "curated_history"), "curated"
    )
    return curation.deduplicate_history(spark, target)


def number_records_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the landed records in timestamp order, continuing from the curated history's maximum ID."""
    last_id = (
        get_high_water_mark(
            read_dataset(spark, data_dir, "curated_history"), "record_id"
        )
        or 0
    )
    return curation.number_records_by_time(
        read_dataset(spark, data_dir, "status_records"), last_id
    )


def preview_newest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest records of the curated history."""
    return curation.preview_newest_records(
        read_dataset(spark, data_dir, "curated_history")
    )


def export_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated history to CSV and return the exported rows with their row number in ``place``."""
    history_df = read_dataset(spark, data_dir, "curated_history")
    return with_export_row_number(
        curation.export_newest_first(spark, history_df, Workspace(spark).path("export"))
    )


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill records landed since March 2025 into a table of earlier records and return the row counts per day."""
    target = Workspace(spark).table("by_day")
    landed_df = read_dataset(spark, data_dir, "status_records")
    is_before_cutoff = F.col("landed_at") < timestamp_literal(BACKFILL_FROM)
    derived.backfill_late_days(spark, landed_df.filter(is_before_cutoff), target)
    return derived.backfill_late_days(
        spark, landed_df.filter(~is_before_cutoff), target
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after a full load, an incremental load and file compaction."""
    target = Workspace(spark).table("warehouse")
    loads.full_load(spark, read_dataset(spark, data_dir, "status_snapshot"), target)
    loads.incremental_load(
        spark, read_dataset(spark, data_dir, "status_increments"), target
    )
    return upkeep.compact_table(spark, target, min_small_files=2)


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from the snapshot, update it with the increments and return it."""
    target = Workspace(spark).table("summary")
    derived.incremental_daily_summary(
        spark, read_dataset(spark, data_dir, "status_snapshot"), target, parse_day_first
    )
    return derived.incremental_daily_summary(
        spark, read_dataset(spark, data_dir, "status_increments"), target
    )


def unify_status_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unified timeline of the archive, snapshot, increments and landed records."""
    dataset_names = (
        "status_archive",
        "status_snapshot",
        "status_increments",
        "status_records",
    )
    source_dfs = (read_dataset(spark, data_dir, name) for name in dataset_names)
    return derived.unify_status_sources(
        spark, *source_dfs, Workspace(spark).table("timeline")
    )


def validate_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed records and return the quarantine table."""
    workspace = Workspace(spark)
    landed_df = read_dataset(spark, data_dir, "status_records")
    return derived.validate_status_records(
        spark, landed_df, workspace.table("passed"), workspace.table("quarantine")
    )


def repair_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records with their timestamps, lines and statuses repaired."""
    workspace = Workspace(spark)
    landed_df = read_dataset(spark, data_dir, "status_records")
    return repairs.repair_landed_records(
        spark, landed_df, workspace.table("repaired"), workspace.table("changes")
    )


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly jobs once and return the report."""
    workspace = Workspace(spark)
    tables = nightly.NightlyTables(
        snapshot=read_dataset(spark, data_dir, "status_snapshot"),
        increments=read_dataset(spark, data_dir, "status_increments"),
        feed=read_dataset(spark, data_dir, "live_feed"),
        landed=read_dataset(spark, data_dir, "status_records"),
        warehouse=workspace.table("warehouse"),
        normalized_feed=workspace.table("feed"),
        curated=workspace.store(
            read_dataset(spark, data_dir, "curated_history"), "curated"
        ),
        ledger=workspace.table("ledger"),
    )
    return nightly.nightly_run(spark, tables, RUN_TIME.date().isoformat(), RUN_TIME)


def build_status_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated history into the mart in two batches and return the fact table."""
    target = Workspace(spark).table("facts")
    history_df = read_dataset(spark, data_dir, "curated_history")
    is_first_batch = (
        F.col("ingestion_timestamp") < timestamp_literal(SECOND_MART_LOAD_FROM)
    ).eqNullSafe(True)
    mart.build_status_mart(spark, history_df.filter(is_first_batch), target)
    return mart.build_status_mart(spark, history_df.filter(~is_first_batch), target)


def audit_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit reports of three loads into one target; the second uses the wrong timestamp format."""
    target = Workspace(spark).table("published")
    snapshot_df, increments_df = (
        read_dataset(spark, data_dir, name)
        for name in ("status_snapshot", "status_increments")
    )
    runs = [
        (snapshot_df, parse_day_first),
        (increments_df, parse_day_first),
        (increments_df, parse_year_first),
    ]
    report_dfs = [
        publishing.audit_and_publish(spark, source, target, parse_time).select(
            F.lit(run_number).alias("run"), "*"
        )
        for run_number, (source, parse_time) in enumerate(runs, 1)
    ]
    return reduce(DataFrame.union, report_dfs).drop("version")
