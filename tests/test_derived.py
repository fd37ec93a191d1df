from datetime import date

import pytest
from pyspark.sql import functions as F

from linepulse.plans import derived, nightly, upkeep
from tests.support import (
    GOOD,
    at,
    to_multiset,
    feed,
    landed,
    landed_row,
    source_rows,
    stopped_after_writing,
    stopped_while_writing,
)


def test_backfill_appends_only_to_affected_partitions_and_is_idempotent(
    spark, workspace
):
    target = workspace.table("by_day")
    derived.backfill_late_days(
        spark,
        landed(spark, [landed_row(f"0{day}/01/2025 10:00") for day in (1, 2, 3)]),
        target,
    )
    first_day_files = {
        path for path in spark.table(target).inputFiles() if "day=2025-01-01" in path
    }
    late_df = landed(
        spark,
        map(
            landed_row,
            ["02/01/2025 10:00", "03/01/2025 11:00", "03/01/2025 11:00", "soon"],
        ),
    )
    expected_report = [
        (date(2025, 1, 1), 1, 1, False),
        (date(2025, 1, 2), 1, 1, True),
        (date(2025, 1, 3), 1, 2, True),
    ]
    assert to_multiset(
        derived.backfill_late_days(spark, late_df, target)
    ) == to_multiset(expected_report)
    files_before_rerun = set(spark.table(target).inputFiles())
    derived.backfill_late_days(spark, late_df, target)
    assert (
        first_day_files
        and first_day_files
        <= set(spark.table(target).inputFiles())
        == files_before_rerun
    )


def test_backfill_adds_no_duplicates_after_crash_before_partition_registration(
    spark, workspace
):
    target = workspace.table("by_day")
    late_df = landed(spark, [landed_row(f"01/01/2025 10:{n:02}") for n in range(20)])
    with stopped_while_writing(target):
        derived.backfill_late_days(spark, late_df, target)
    spark.sql(
        f"ALTER TABLE {target} PARTITION (day = '2025-01-01') SET LOCATION '{workspace.path('elsewhere')}'"
    )
    spark.sql(f"ALTER TABLE {target} DROP PARTITION (day = '2025-01-01')")
    assert derived.backfill_late_days(spark, late_df, target).first().rows_after == 20


@pytest.mark.parametrize("stop", [stopped_while_writing, stopped_after_writing])
def test_daily_summary_counts_each_increment_exactly_once(spark, workspace, stop):
    target = workspace.table("summary")
    derived.incremental_daily_summary(spark, source_rows(spark, range(3)), target)
    source_df = source_rows(spark, range(5)).union(
        source_rows(spark, [9], "soon", "N/A")
    )
    with stop(target):
        derived.incremental_daily_summary(spark, source_df, target)
    for _ in range(2):
        summary_df = derived.incremental_daily_summary(spark, source_df, target)
        assert to_multiset(summary_df) == to_multiset(
            [(date(2024, 3, 5), "A", GOOD, 5, 15, 3), (None, "A", None, 1, 3, 3)]
        )


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_compaction_merges_only_fragmented_partitions_and_recovers_from_crash(
    spark, workspace, partition_by
):
    target = workspace.table("t")
    for day in (1, 2, 2, 2, 2):
        df = spark.range(20, numPartitions=1).withColumn("day", F.lit(day))
        df.write.saveAsTable(target, mode="append", partitionBy=partition_by)
    rows_before = to_multiset(spark.table(target))
    files_before = set(spark.table(target).inputFiles())
    with stopped_while_writing(target):
        upkeep.compact_table(spark, target, min_small_files=3)
    compacted_df = upkeep.compact_table(spark, target, min_small_files=3)
    assert to_multiset(compacted_df) == rows_before
    files_after = set(compacted_df.inputFiles())
    assert (len(files_after - files_before), len(files_after & files_before)) == (
        1,
        1 if partition_by else 0,
    )


def test_every_record_passes_validation_or_is_quarantined(spark, workspace):
    valid_row = landed_row("01/01/2025 00:00", delay='"N/A"', route="")
    future_row = landed_row("01/01/2025 00:01")
    invalid_row = landed_row(None, "", "N/A", delay="5-10 min", route=None)
    source_df = landed(spark, [valid_row, future_row, invalid_row, invalid_row])
    quarantine_df = derived.validate_status_records(
        spark, source_df, workspace.table("passed"), workspace.table("failed")
    )
    assert to_multiset(spark.table(workspace.table("passed"))) == to_multiset(
        [valid_row]
    )
    failed_rules = "bad_time,no_line,no_status,no_route,bad_delay"
    assert to_multiset(quarantine_df) == to_multiset(
        [
            (*future_row, "future_time"),
            (*invalid_row, failed_rules),
            (*invalid_row, failed_rules),
        ]
    )


@pytest.mark.parametrize("stop", [stopped_while_writing, stopped_after_writing])
def test_restarted_nightly_run_skips_completed_jobs_and_reports_same_counts(
    spark, workspace, monkeypatch, stop
):
    tables = nightly.NightlyTables(
        snapshot=source_rows(spark, range(4), "05/03/2024 10:07"),
        increments=source_rows(spark, range(2, 9)),
        feed=feed(
            spark,
            [
                (1, "A", [GOOD], time, at("2025-01-01"))
                for time in ("2025-01-01T00:00:00Z", "soon")
            ],
        ),
        landed=landed(
            spark,
            [landed_row(f"t{n}") for n in range(20)] + [landed_row("t", route=None)],
        ),
        **{
            name: workspace.table(name)
            for name in ("warehouse", "normalized_feed", "curated", "ledger")
        },
    )
    with stop(tables.curated):
        nightly.nightly_run(spark, tables, "monday")
    for completed_job in ("full_load", "incremental_load", "normalize_live_feed"):
        monkeypatch.setattr(
            nightly, completed_job, lambda *_: pytest.fail("A finished job ran again.")
        )
    assert to_multiset(nightly.nightly_run(spark, tables, "monday")) == to_multiset(
        [
            ("full_load", 4, 4, 4),
            ("incremental_load", 7, 5, 9),
            ("normalize_live_feed", 2, 1, 1),
            ("curate_records", 21, 20, 20),
        ]
    )
