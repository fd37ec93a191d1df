import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linepulse.plans import curation
from tests.support import (
    GOOD,
    at,
    to_multiset,
    column,
    curated,
    landed,
    landed_row,
    stopped_while_writing,
)

FIRST_RUN = at("2025-06-01")
SECOND_RUN = at("2025-06-02")


@pytest.fixture
def target(workspace):
    return workspace.table("curated")


def records(days, copies=1):
    return [landed_row(f"{day:02}/01/2025 10:00", reason=None) for day in days] * copies


def test_new_records_are_cleaned_assigned_ids_and_appended_in_target_column_order(
    spark, workspace
):
    existing_row = (
        2**33,
        "05/01/2025 10:00",
        None,
        GOOD,
        "Kings Road",
        None,
        "",
        FIRST_RUN,
    )
    history_df = curated(spark, [existing_row])
    target = workspace.store(
        history_df.select(*reversed(history_df.columns)), "curated"
    )
    source_df = landed(
        spark,
        [
            landed_row(
                "05/01/2025 10:00",
                None,
                reason='"King\'s Road"',
                delay=None,
                route="''",
            ),
            landed_row("soon", "'A'", route='"N/A"'),
            landed_row("soon", "'A'", route="N/A"),
            landed_row("06/01/2025 10:00", route=None),
        ],
    )
    appended_df = curation.curate_records(spark, source_df, target, SECOND_RUN).select(
        *history_df.columns
    )
    new_rows = [
        (2**33 + n, "soon", "'A'", GOOD, "N/A", "N/A", "N/A", SECOND_RUN)
        for n in (1, 2)
    ]
    assert to_multiset(appended_df) == to_multiset(new_rows)
    assert curation.curate_records(spark, source_df, target).isEmpty()
    assert to_multiset(spark.table(target).select(*history_df.columns)) == to_multiset(
        [existing_row, *new_rows]
    )


def test_output_files_are_sorted_newest_first(spark, fragmented, target):
    timestamps = [
        "01/02/2025 09:00",
        *(f"{day:02}/01/2025 10:00" for day in range(31, 0, -1)),
        "99/99/9999 99:99",
    ]
    curation.curate_records(
        spark, landed(spark, map(landed_row, sorted(timestamps))), target
    )
    files = sorted(spark.table(target).inputFiles())
    assert len(files) > 1
    assert [
        timestamp
        for file in files
        for timestamp in pq.read_table(file)["timedetails"].to_pylist()
    ] == timestamps


@pytest.mark.parametrize("keep_repeats", [True, False])
@pytest.mark.parametrize("written", ["false", "record_id % 2 = 0", "true"])
def test_retry_after_crash_matches_uninterrupted_run(
    spark, workspace, target, written, keep_repeats
):
    first_batch = landed(spark, records(range(1, 4)))
    second_batch = landed(spark, records(range(1, 9), copies=3))
    baseline_table = workspace.table("undisturbed")
    for table in (target, baseline_table):
        curation.curate_records(spark, first_batch, table, FIRST_RUN)
    curation.curate_records(
        spark, second_batch, baseline_table, SECOND_RUN, keep_repeats
    )
    with stopped_while_writing(target, F.expr(written)):
        curation.curate_records(spark, second_batch, target, SECOND_RUN, keep_repeats)
    curation.curate_records(spark, second_batch, target, SECOND_RUN, keep_repeats)
    assert to_multiset(spark.table(target)) == to_multiset(spark.table(baseline_table))


def test_ids_stay_contiguous_when_new_records_land_before_retry(spark, target):
    with stopped_while_writing(target, F.col("record_id").isin(2, 9)):
        curation.curate_records(
            spark, landed(spark, records(range(1, 6), copies=2)), target
        )
    committed_rows = to_multiset(spark.table(target))
    all_rows = records(range(1, 9), copies=2)
    curation.curate_records(spark, landed(spark, all_rows), target)
    result_df = spark.table(target)
    assert sorted(column(result_df, "record_id")) == list(range(1, 17))
    assert sorted(column(result_df, "timedetails")) == sorted(
        row[0] for row in all_rows
    )
    assert committed_rows <= to_multiset(result_df)


def test_interrupted_deduplication_loses_no_records(spark, workspace):
    rows = [
        (n, f"t{n % 20}", "A", GOOD, None, "", "X", at(f"2025-01-01 00:{59 - n:02}"))
        for n in range(50)
    ]
    target = workspace.store(curated(spark, rows), "curated")
    with stopped_while_writing(target):
        curation.deduplicate_history(spark, target)
    assert spark.table(target).count() < 20
    assert set(column(curation.deduplicate_history(spark, target), "copies")) == {1}
    assert to_multiset(spark.table(target)) == to_multiset(rows[:20])
