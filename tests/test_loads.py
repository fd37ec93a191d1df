import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linepulse.functions.times import parse_year_first
from linepulse.plans import loads
from linepulse.sources.jdbc import JdbcTable, jdbc_append
from tests.support import (
    GOOD,
    MINOR,
    at,
    to_multiset,
    feed,
    create_df,
    source_rows,
    stopped_after_writing,
    stopped_while_writing,
)

TIME = at("2024-03-05 10:07")


def cleaned(uids, status=GOOD):
    return [(uid, TIME, "A", status, None, "3 min", "X to Y") for uid in uids]


@pytest.fixture
def target(workspace):
    return workspace.table("warehouse")


def test_full_load_from_jdbc_overwrites_rows_and_schema(spark, workspace, database):
    jdbc_append(source_rows(spark, range(20), "05/03/2024 10:07"), database, "snapshot")
    target = workspace.store(spark.range(3), "warehouse")
    for _ in range(2):
        loaded_df = loads.full_load(spark, JdbcTable(database, "snapshot"), target)
        assert to_multiset(loaded_df) == to_multiset(cleaned(range(20)))
    assert len(loaded_df.inputFiles()) == database.max_connections


def test_full_load_preserves_previous_snapshot_on_jdbc_read_failure(
    spark, target, database
):
    loads.full_load(spark, source_rows(spark, range(3)), target, parse_year_first)
    jdbc_append(source_rows(spark, range(20)), database, "snapshot")
    failing_query = '(SELECT "uid", "timestamp", 1 / ("uid" - 15) AS made_up_failure FROM snapshot) failing'
    with pytest.raises(Exception, match="divide by zero"):
        loads.full_load(spark, JdbcTable(database, failing_query), target)
    assert to_multiset(spark.table(target)) == to_multiset(cleaned(range(3)))


def test_full_load_preserves_already_typed_timestamps(spark, target):
    typed_df = create_df(spark, "uid int, timestamp timestamp_ntz", [(1, TIME)])
    assert to_multiset(loads.full_load(spark, typed_df, target)) == to_multiset(
        typed_df
    )


def test_append_load_uses_target_column_order_and_appends_again_on_rerun(
    spark, workspace
):
    target = workspace.store(
        create_df(spark, "route string, line string, timestamp timestamp_ntz", []),
        "archive",
    )
    for _ in range(2):
        loaded_df = loads.append_load(
            spark, source_rows(spark, [1], "05/03/2024 10:07"), target
        )
    assert to_multiset(loaded_df) == to_multiset([("X to Y", "A", TIME)] * 2)


def test_append_load_fails_when_target_is_missing(spark, target):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        loads.append_load(spark, source_rows(spark, [1]), target)


def test_incremental_load_from_jdbc_loads_only_rows_above_high_water_mark(
    spark, target, database
):
    loads.full_load(spark, source_rows(spark, [1, 5]), target, parse_year_first)
    increments_df = source_rows(spark, range(10), status=MINOR)
    jdbc_append(
        increments_df.select(*sorted(increments_df.columns)), database, "increments"
    )
    loaded_df = loads.incremental_load(spark, JdbcTable(database, "increments"), target)
    assert to_multiset(loaded_df) == to_multiset(
        cleaned([1, 5]) + cleaned(range(6, 10), MINOR)
    )


def test_incremental_load_without_new_rows_leaves_files_unchanged(spark, target):
    files_before = loads.incremental_load(
        spark, source_rows(spark, range(5)), target
    ).inputFiles()
    assert sorted(
        loads.incremental_load(spark, source_rows(spark, range(5)), target).inputFiles()
    ) == sorted(files_before)


@pytest.mark.parametrize("written", ["false", "uid = 49", "uid % 2 = 1", "true"])
def test_interrupted_incremental_load_recovers_when_source_has_new_rows(
    spark, target, written
):
    loads.incremental_load(spark, source_rows(spark, range(10)), target)
    with stopped_while_writing(target, F.expr(written)):
        loads.incremental_load(spark, source_rows(spark, range(50)), target)
    assert to_multiset(
        loads.incremental_load(spark, source_rows(spark, range(60)), target)
    ) == to_multiset(cleaned(range(60)))


def test_catch_up_load_resumes_from_first_incomplete_batch(
    spark, workspace, target, monkeypatch
):
    source_df = source_rows(spark, [1, 2, 3, 10, 20, 30, 400])
    ledger_table = workspace.table("ledger")
    loads.incremental_load(spark, source_df.filter("uid <= 2"), target)
    with stopped_while_writing(target, F.col("uid") == 10):
        loads.catch_up_load(spark, source_df, target, ledger_table, round_rows=2)

    batch_sizes = []
    original_append = loads.table_append_by_name

    def append_spy(df, table):
        batch_sizes.append(df.count())
        original_append(df, table)

    monkeypatch.setattr(loads, "table_append_by_name", append_spy)
    batches_df = loads.catch_up_load(
        spark,
        source_df.union(source_rows(spark, [500])),
        target,
        ledger_table,
        round_rows=2,
    )
    assert to_multiset(batches_df) == to_multiset(
        [(1, 3, 10), (2, 20, 30), (3, 400, 400), (4, 500, 500)]
    )
    assert batch_sizes == [1, 2, 1, 1]
    assert to_multiset(spark.table(target)) == to_multiset(
        cleaned([1, 2, 3, 10, 20, 30, 400, 500])
    )


def test_catch_up_load_fills_gaps_left_by_interrupted_incremental_load(
    spark, workspace, target
):
    source_df = source_rows(spark, range(9))
    with stopped_while_writing(target, F.col("uid").isin(1, 7)):
        loads.incremental_load(spark, source_df, target)
    loads.catch_up_load(
        spark, source_df, target, workspace.table("ledger"), round_rows=3
    )
    assert to_multiset(spark.table(target)) == to_multiset(cleaned(range(9)))


@pytest.mark.parametrize("keys_per_block", [None, 10])
@pytest.mark.parametrize("stop", [stopped_while_writing, stopped_after_writing])
def test_upsert_retry_after_crash_matches_uninterrupted_run(
    spark, target, keys_per_block, stop
):
    loads.full_load(
        spark,
        source_rows(spark, range(0, 40, 2)),
        target,
        parse_year_first,
        keys_per_block=keys_per_block,
    )
    increments_df = source_rows(spark, [21, 22, 45], status=None).union(
        source_rows(spark, [2])
    )
    with stop(target):
        loads.upsert_increments(spark, increments_df, target)
    assert loads.upsert_increments(spark, increments_df, target).isEmpty()
    expected = cleaned(uid for uid in range(0, 40, 2) if uid != 22) + cleaned(
        [21, 22, 45], None
    )
    assert to_multiset(spark.table(target).drop("uid_div_10")) == to_multiset(expected)


def test_upsert_rewrites_only_changed_partitions(spark, target):
    loads.full_load(
        spark,
        source_rows(spark, range(25)),
        target,
        parse_year_first,
        keys_per_block=10,
    )
    files_before = set(
        loads.incremental_load(
            spark, source_rows(spark, range(35)), target
        ).inputFiles()
    )
    changes_df = loads.upsert_increments(
        spark, source_rows(spark, [12, 99], status=MINOR), target
    )
    assert to_multiset(changes_df) == to_multiset([(12, "updated"), (99, "inserted")])
    assert {
        path.split("/")[-2]
        for path in files_before - set(spark.table(target).inputFiles())
    } == {"uid_div_10=1"}


def test_normalize_live_feed_preserves_extra_columns(spark, target):
    feed_df = feed(
        spark,
        [
            (
                1,
                "A",
                ['[\\"Minor Delays\\"]', "Second"],
                "2024-03-05T10:07:09.987Z",
                TIME,
            ),
            (2, "N/A", [], "2025-03-30T02:30:00+01:00", TIME),
            (3, "A", ["x"], "not set", TIME),
        ],
    )
    normalized_df = loads.normalize_live_feed(
        spark, feed_df.withColumn("mode", F.lit("tram")), target
    )
    assert to_multiset(normalized_df) == to_multiset(
        [
            (1, "A", MINOR, "05/03/2024 10:07:09", TIME, "tram"),
            (2, "N/A", None, "30/03/2025 01:30:00", TIME, "tram"),
        ]
    )
