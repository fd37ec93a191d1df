from datetime import date
from itertools import count

from linepulse.plans.curation import curate_records
from linepulse.plans.retention import (
    read_all_records,
    retire_old_records,
    union_archived_records,
)
from linepulse.streaming.batches import StreamSettings
from linepulse.streaming.ingest import stream_curate_records
from tests.support import (
    GOOD,
    at,
    to_multiset,
    column,
    curated,
    landed,
    landed_row,
    stopped_while_writing,
    run_with_crash_at,
)


def create_history_df(spark, times):
    rows = [
        (n, time, "A", GOOD, None, None, "X to Y", at("2024-02-10"))
        for n, time in enumerate(times, 1)
    ]
    return curated(spark, rows)


def collect_retention_states(records):
    return to_multiset(records.select("record_id", "retired_in", "cold_month"))


def test_archives_records_before_cutoff_by_event_time_with_load_time_fallback(
    spark, workspace
):
    times = [
        "31/01/2024 23:59",
        "31/01/2024 23:59",
        "01/03/2024 00:00",
        "1/1/2020 10:00",
        None,
        "29/02/2024 23:59",
    ]
    active_table = workspace.store(create_history_df(spark, times), "active")
    cold_table = workspace.table("cold")
    result = retire_old_records(spark, active_table, cold_table, at("2024-03-01"), 7)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    expected_archived = [
        (1, 7, january),
        (2, 7, january),
        (4, 7, february),
        (5, 7, february),
        (6, 7, february),
    ]
    assert collect_retention_states(result) == to_multiset(
        [*expected_archived, (3, None, None)]
    )
    assert to_multiset(result.drop("retired_in", "cold_month")) == to_multiset(
        create_history_df(spark, times)
    )
    files = {
        *spark.table(active_table).inputFiles(),
        *spark.table(cold_table).inputFiles(),
    }
    assert (
        set(
            retire_old_records(
                spark, active_table, cold_table, at("2024-03-01"), 8
            ).inputFiles()
        )
        == files
    )


def test_crash_at_any_step_does_not_lose_or_duplicate_records(spark, workspace):
    records = create_history_df(
        spark, [f"15/{n % 6 + 1:02}/2024 10:00" for n in range(30)]
    )
    expected = to_multiset(
        (n + 1, 1, date(2024, n % 6 + 1, 1)) if n % 6 < 3 else (n + 1, None, None)
        for n in range(30)
    )
    for step in count():
        active_table, cold_table = workspace.store(
            records, f"active{step}"
        ), workspace.table(f"cold{step}")
        if not run_with_crash_at(
            step,
            lambda: retire_old_records(
                spark, active_table, cold_table, at("2024-04-01"), 1
            ),
        ):
            break
        if step:
            assert sorted(
                column(read_all_records(spark, active_table, cold_table), "record_id")
            ) == list(range(1, 31))
        # Once the pending move is recorded, even a run with nothing to archive completes it.
        cutoff, run_id = (at("2024-04-01"), 1) if step < 2 else (at("2020-01-01"), 2)
        assert (
            collect_retention_states(
                retire_old_records(spark, active_table, cold_table, cutoff, run_id)
            )
            == expected
        )
    assert step >= 6


def test_archived_record_ids_are_not_reused(spark, workspace):
    active_table = workspace.store(
        create_history_df(spark, ["01/01/2024 10:00"] * 3), "active"
    )
    landed_df = landed(
        spark, [landed_row(f"02/01/2024 10:{minute:02}") for minute in range(20)]
    )
    retire_old_records(
        spark, active_table, workspace.table("cold"), at("2025-01-01"), 1
    )
    with stopped_while_writing(active_table):
        curate_records(spark, landed_df, active_table, at("2024-05-01"))
    retire_old_records(
        spark, active_table, workspace.table("cold"), at("2025-01-01"), 2
    )
    curate_records(spark, landed_df, active_table, at("2024-05-01"))
    assert sorted(
        column(
            read_all_records(spark, active_table, workspace.table("cold")), "record_id"
        )
    ) == list(range(1, 24))


def create_redelivered_df(spark, times):
    return landed(spark, [landed_row(time, reason=None, delay=None) for time in times])


def test_curation_deduplicates_redelivered_records_against_archive(spark, workspace):
    times = ["15/01/2024 10:00", "15/03/2024 10:00", "never", None, "15/06/2024 10:00"]
    active_table = workspace.store(create_history_df(spark, times), "active")
    landed_df = create_redelivered_df(spark, [*times, "soon"])
    retire_old_records(
        spark, active_table, workspace.table("cold"), at("2024-02-01"), 1
    )
    retire_old_records(
        spark, active_table, workspace.table("cool"), at("2024-04-01"), 2
    )
    assert to_multiset(
        curate_records(spark, landed_df, active_table).select(
            "record_id", "timedetails"
        )
    ) == to_multiset([(6, "soon")])
    spark.sql(f"DROP TABLE {workspace.table('cold')}")
    assert (
        column(curate_records(spark, landed_df, active_table), "timedetails")
        == times[:1]
    )


def test_archive_read_is_pruned_to_months_of_landed_records(spark, workspace):
    times = [f"15/{month:02}/2024 10:00" for month in range(1, 7)]
    active_table = workspace.store(create_history_df(spark, times), "active")
    retire_old_records(
        spark, active_table, workspace.table("cold"), at("2025-01-01"), 1
    )
    assert column(
        union_archived_records(
            spark.table(active_table),
            active_table,
            create_redelivered_df(spark, times[2:3]),
        ),
        "record_id",
    ) == [3]


def test_stream_deduplicates_against_previously_archived_records(spark, workspace):
    times = ["15/01/2024 10:00", "16/01/2024 10:00"]
    landing_dir = workspace.path("landing")
    active_table = workspace.store(create_history_df(spark, times[:1]), "active")
    retire_old_records(
        spark, active_table, workspace.table("cold"), at("2025-01-01"), 1
    )
    create_redelivered_df(spark, times).write.parquet(landing_dir)
    stream_curate_records(
        spark, landing_dir, active_table, StreamSettings(workspace.path("progress"))
    ).awaitTermination()
    assert to_multiset(
        spark.table(active_table).select("record_id", "timedetails")
    ) == to_multiset([(2, times[1])])
