"""Restartable entry point that orchestrates the four nightly loads."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.plans.curation import curate_records
from linepulse.plans.loads import full_load, incremental_load, normalize_live_feed
from linepulse.sources.catalog import (
    catalog_scan,
    create_if_missing,
    table_insert_by_position,
)
from linepulse.sources.inputs import (
    Source,
    create_literal_df,
    read_if_exists,
    read_source,
)

# A completed job has all three counts. An append job also writes a row with only rows_before when it starts.
LEDGER_SCHEMA = "run_id string, job string, rows_before bigint, source_rows bigint, target_rows bigint"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyTables:
    """Sources and target tables of the nightly run."""

    snapshot: Source
    increments: Source
    feed: Source
    landed: Source
    warehouse: str
    normalized_feed: str
    curated: str
    ledger: str


@dataclass(frozen=True)
class _NightlyJob:
    name: str
    run: Callable[[SparkSession, Source, str], DataFrame]
    source: Source
    target: str
    appends: bool


def nightly_run(
    spark: SparkSession,
    tables: NightlyTables,
    run_id: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the full load, incremental load, feed normalization and curation, in that order.

    Progress is recorded in the ledger table under ``run_id``. A job failure aborts the run; rerunning with the same
    ID skips completed jobs and returns the same report as an uninterrupted run: the source, written and target row
    counts of each job.
    """
    jobs = [
        _NightlyJob(
            "full_load", full_load, tables.snapshot, tables.warehouse, appends=False
        ),
        _NightlyJob(
            "incremental_load",
            incremental_load,
            tables.increments,
            tables.warehouse,
            appends=True,
        ),
        _NightlyJob(
            "normalize_live_feed",
            normalize_live_feed,
            tables.feed,
            tables.normalized_feed,
            appends=False,
        ),
        _NightlyJob(
            "curate_records",
            partial(curate_records, as_of=as_of),
            tables.landed,
            tables.curated,
            appends=True,
        ),
    ]
    create_if_missing(spark, tables.ledger, LEDGER_SCHEMA)
    progress_by_job = {
        entry.job: entry
        for entry in _read_job_progress(spark, tables.ledger, run_id).collect()
    }

    def record_progress(
        job: _NightlyJob,
        rows_before: int,
        source_rows: int | None = None,
        target_rows: int | None = None,
    ) -> None:
        ledger_row = (run_id, job.name, rows_before, source_rows, target_rows)
        table_insert_by_position(
            create_literal_df(spark, [ledger_row], LEDGER_SCHEMA), tables.ledger
        )

    for job in jobs:
        entry = progress_by_job.get(job.name)
        if entry is not None and entry.target_rows is not None:
            log.info("Skipping %s, which run %s has finished", job.name, run_id)
            continue
        rows_before = 0 if entry is None else entry.rows_before
        if job.appends and entry is None:
            existing_df = read_if_exists(spark, job.target)
            rows_before = 0 if existing_df is None else existing_df.count()
            record_progress(job, rows_before)
        log.info("Running %s", job.name)
        job.run(spark, job.source, job.target)
        record_progress(
            job,
            rows_before,
            read_source(spark, job.source).count(),
            catalog_scan(spark, job.target).count(),
        )

    written_rows = F.col("target_rows") - F.col("rows_before")
    return _read_job_progress(spark, tables.ledger, run_id).select(
        "job", "source_rows", written_rows.alias("written_rows"), "target_rows"
    )


def _read_job_progress(spark: SparkSession, ledger: str, run_id: str) -> DataFrame:
    entries_df = catalog_scan(spark, ledger).filter(F.col("run_id") == run_id)
    count_aggs = (
        F.min(name).alias(name)
        for name in ("rows_before", "source_rows", "target_rows")
    )
    return entries_df.groupBy("job").agg(*count_aggs)
