import os
from concurrent.futures import ThreadPoolExecutor
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from linepulse import scratch
from linepulse.sources import catalog, csv_files, inputs, jdbc, restartable
from tests.support import (
    at,
    to_multiset,
    column,
    create_df,
    source_rows,
    stopped_while_writing,
)


def test_scratch_dir_uses_session_config(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    )


def test_checkpoint_dir_uses_session_config(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    scratch.checkpoint(spark.range(3))
    assert (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
        in spark.sparkContext.getCheckpointDir()
    )
    assert not list(tmp_path.rglob("part-*"))


def mock_session_without_shared_storage(master, warehouse_dir):
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.sql.warehouse.dir": warehouse_dir}
    )


def test_scratch_dir_falls_back_to_warehouse_unless_node_local_on_cluster():
    assert (
        scratch.get_scratch_dir(
            mock_session_without_shared_storage("yarn", "hdfs:///w/")
        )
        == "hdfs:///w/linepulse.scratch"
    )
    assert (
        scratch.get_scratch_dir(
            mock_session_without_shared_storage("local[2]", "file:/w")
        )
        == "file:/w/linepulse.scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_session_without_shared_storage("yarn", "file:/w"))


def test_staged_copy_is_removed_only_after_success(spark):
    with scratch.staged_copy(spark.range(3)) as path:
        assert os.path.exists(path)
    assert not os.path.exists(path)
    with pytest.raises(KeyError), scratch.staged_copy(spark.range(3)) as path:
        raise KeyError
    assert spark.read.parquet(path).count() == 3


def test_appends_resolve_columns_by_name_or_position(spark, workspace):
    table = workspace.table("t")
    catalog.table_append_by_name(
        create_df(spark, "a string, b string", [("a1", "b1")]), table
    )
    catalog.table_append_by_name(
        create_df(spark, "B string, a string", [("b2", "a2")]), table
    )
    catalog.table_insert_by_position(
        create_df(spark, "b string, a string", [("b3", "a3")]), table
    )
    assert to_multiset(spark.table(table)) == to_multiset(
        [("a1", "b1"), ("a2", "b2"), ("b3", "a3")]
    )
    with pytest.raises(ValueError, match="no column c"):
        catalog.table_append_by_name(
            create_df(spark, "a string, b string, c string", []), table
        )


def test_overwrite_replaces_schema_and_can_read_from_target_table(spark, workspace):
    table = workspace.store(spark.range(3), "t")
    catalog.table_overwrite(create_df(spark, "a string", [("x",)]), table)
    catalog.table_overwrite(spark.table(table).select(F.upper("a").alias("b")), table)
    assert spark.table(table).columns == ["b"] and to_multiset(
        spark.table(table)
    ) == to_multiset([("X",)])


def test_overwrite_preserves_existing_rows_and_schema_on_source_failure(
    spark, workspace
):
    table = workspace.store(spark.range(3), "t")
    failing_expr = F.when(F.col("id") < 90, "text").otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        catalog.table_overwrite(
            spark.range(100, numPartitions=3).select(failing_expr.alias("other")), table
        )
    assert spark.table(table).dtypes == [("id", "bigint")] and to_multiset(
        spark.table(table)
    ) == to_multiset(spark.range(3))


def test_concurrent_appends_in_shared_session_use_separate_attempt_ids(
    spark, workspace
):
    tables = [workspace.store(spark.range(0), f"t{i}") for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda table: catalog.table_insert_by_position(spark.range(5), table),
                tables,
            )
        )
    assert [spark.table(table).count() for table in tables] == [5] * 4
    assert spark.conf.get("mapreduce.job.application.attempt.id", None) is None


@pytest.fixture
def partitioned(spark, workspace):
    table = workspace.table("t")
    catalog.table_overwrite(
        create_df(spark, "n int, p int", [(1, 1), (2, 2), (3, 3), (4, None), (5, 5)]),
        table,
        "p",
    )
    return table


def test_update_partitions_can_empty_partitions_and_leaves_others_untouched(
    spark, partitioned
):
    untouched_files = [
        path for path in spark.table(partitioned).inputFiles() if "p=1" in path
    ]
    restartable.update_partitions(
        spark,
        partitioned,
        "p",
        ["2", "3", None, "9"],
        lambda df: df.filter("n != 3").withColumn("n", F.lit(20)),
    )
    assert to_multiset(spark.table(partitioned)) == to_multiset(
        [(1, 1), (20, 2), (20, None), (5, 5)]
    )
    assert set(untouched_files) <= set(spark.table(partitioned).inputFiles())


def test_update_partitions_rejects_rows_outside_selected_partitions(spark, partitioned):
    with pytest.raises(ValueError, match="not read"):
        restartable.update_partitions(
            spark, partitioned, "p", ["2"], lambda df: df.withColumn("p", F.lit(1))
        )
    assert spark.table(partitioned).count() == 5


def test_emptying_null_partition_is_rejected_without_modifying_table(
    spark, partitioned
):
    with pytest.raises(ValueError, match="is null"):
        restartable.update_partitions(
            spark, partitioned, "p", ["2", None], lambda df: df.limit(0)
        )
    assert restartable.recover_and_read(spark, partitioned).count() == 5


def test_recovery_completes_interrupted_rewrite_and_sets_table_properties(
    spark, partitioned
):
    with stopped_while_writing(partitioned, F.col("p") == 2):
        restartable.update_partitions(
            spark,
            partitioned,
            "p",
            ["2", "3"],
            lambda df: df.withColumn("n", F.col("n") * 10),
            {"mark": "it's 7"},
        )
    assert catalog.get_table_property(spark, partitioned, "mark") is None
    assert sorted(column(restartable.recover_and_read(spark, partitioned), "n")) == [
        1,
        4,
        5,
        20,
        30,
    ]
    assert catalog.get_table_property(spark, partitioned, "mark") == "it's 7"


def test_uncommitted_files_from_killed_job_are_never_published(spark, workspace):
    table = workspace.store(spark.range(3), "t")
    spark.range(7, 9).write.parquet(
        workspace.path("tables/t/_temporary/0/task_202501010000_0001_m_000000")
    )
    catalog.table_insert_by_position(spark.range(3, 5), table)
    assert sorted(column(catalog.catalog_scan(spark, table), "id")) == [0, 1, 2, 3, 4]


def test_concurrent_partition_overwrites_in_shared_session_preserve_other_partitions(
    spark, workspace
):
    tables = [workspace.table(f"t{i}") for i in range(6)]
    df = create_df(spark, "n int, p int", [(1, 1), (2, 2)])

    def create_table_and_overwrite_partition(table):
        catalog.table_overwrite(df, table, "p")
        catalog.overwrite_partitions(df.filter("p = 2"), table, "p")

    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(create_table_and_overwrite_partition, tables))
    assert all(to_multiset(spark.table(table)) == to_multiset(df) for table in tables)


def test_read_if_exists_returns_none_only_for_missing_sources(
    spark, workspace, database, tmp_path
):
    for source in (
        workspace.table("missing"),
        str(tmp_path / "missing"),
        jdbc.JdbcTable(database, "missing"),
    ):
        assert inputs.read_if_exists(spark, source) is None
    (tmp_path / "broken").write_text("made up for the test: not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        inputs.read_if_exists(spark, str(tmp_path / "broken"))


# Synthetic values designed to break CSV writers and readers.
EDGE_CASE_STRINGS = [
    None,
    "",
    "a\r\nb",
    '""',
    '\\"',
    " a ",
    "#x",
    "\ufeffx",
    "N/A",
    "é🚧",
    *' \r\n"\\\0,',
]


def test_csv_export_round_trips_exactly_and_overwrites_output_dir(spark, tmp_path):
    rows = [
        (text, text, at("2025-03-30 01:30:00.000001")) for text in EDGE_CASE_STRINGS
    ]
    df = create_df(spark, "a string, b string, t timestamp_ntz", rows)
    for _ in range(2):
        csv_files.csv_export(df, str(tmp_path / "out"))
    assert to_multiset(
        csv_files.read_csv_export(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(rows)


def test_csv_export_preserves_sort_order_across_files(spark, fragmented, tmp_path):
    csv_files.csv_export(
        spark.range(200).orderBy(F.desc("id")), str(tmp_path / "out"), rows_per_file=7
    )
    files = sorted((tmp_path / "out").glob("*.csv"))
    assert [line for file in files for line in file.read_text().split()[1:]] == [
        str(n) for n in range(199, -1, -1)
    ]
    numbered_df = csv_files.with_export_row_number(
        csv_files.read_csv_export(spark, str(tmp_path / "out"), "id bigint")
    )
    assert to_multiset(numbered_df) == to_multiset((200 - n, n) for n in range(200))


def test_vectors_are_exported_as_json(spark, tmp_path):
    df = spark.createDataFrame(
        [(Vectors.sparse(5, {1: 2.0}), [0.25, 0.75])], ["sparse", "numbers"]
    )
    csv_files.csv_export(
        df.withColumn("dense", array_to_vector(F.col("numbers"))), str(tmp_path / "out")
    )
    string_schema = "sparse string, numbers string, dense string"
    exported_df = csv_files.read_csv_export(spark, str(tmp_path / "out"), string_schema)
    sparse, *dense = exported_df.withColumn(
        "sparse", F.from_json("sparse", csv_files.SPARSE_VECTOR_SCHEMA)
    ).first()
    assert (tuple(sparse), dense) == ((5, [1], [2.0]), ["[0.25,0.75]"] * 2)


def test_csv_scan_infers_schema_with_missing_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'log.n,log.text\n1,"say ""x"", y"\nN/A,""\n,"N/A"\n4, N/A\n'
    )
    df = csv_files.csv_scan(spark, str(tmp_path))
    assert df.dtypes == [("log.n", "int"), ("log.text", "string")]
    assert to_multiset(df) == to_multiset(
        [(1, 'say "x", y'), (None, None), (None, None), (4, " N/A")]
    )


def test_jdbc_repr_hides_password():
    # These are dummy credentials.
    connection = jdbc.JdbcConnection(
        "jdbc:x://host/db?password=hunter2", "someone", "hunter2"
    )
    assert "hunter2" not in repr(jdbc.JdbcTable(connection, "t"))


def test_jdbc_scan_reads_in_parallel_above_high_water_mark(spark, database):
    jdbc.jdbc_append(
        source_rows(spark, [*range(1000, 1090), -5, None]), database, "source"
    )
    assert jdbc.jdbc_scan_table(spark, database, "source", "UID").count() == 92
    incremental_df = jdbc.jdbc_scan_table(spark, database, "source", "uid", above=1059)
    assert sorted(column(incremental_df, "uid")) == list(range(1060, 1090))
    assert (
        min(column(incremental_df.groupBy(F.spark_partition_id()).count(), "count"))
        >= 9
    )
    assert (
        "*GreaterThan(uid,1059)"
        in incremental_df._jdf.queryExecution().executedPlan().toString()
    )
    assert jdbc.jdbc_scan_table(spark, database, "source", "uid", above=5000).isEmpty()


def list_database_tables(spark, database):
    tables_df = jdbc.jdbc_scan_query(
        spark, database, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return column(tables_df, "tablename")


def test_atomic_append_adds_no_rows_on_task_failure(spark, database):
    jdbc.jdbc_append(spark.range(2), database, "target")
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        jdbc.jdbc_append_atomically(
            spark.range(100, numPartitions=3).withColumn("id", failing_expr),
            database,
            "target",
        )
    assert jdbc.jdbc_scan_table(spark, database, "target").count() == 2
    assert list_database_tables(spark, database) == ["TARGET"]


def test_atomic_append_restages_after_task_retry_writes_duplicates(
    spark, database, monkeypatch
):
    original_append = jdbc.jdbc_append
    duplicate_dfs = [spark.range(3)]

    def append_with_duplicates(df, connection, table, batch_size=1000):
        original_append(df, connection, table, batch_size)
        if duplicate_dfs and not df.isEmpty():
            original_append(duplicate_dfs.pop(), connection, table)

    monkeypatch.setattr(jdbc, "jdbc_append", append_with_duplicates)
    jdbc.jdbc_append_atomically(spark.range(10), database, "target")
    assert sorted(
        column(jdbc.jdbc_scan_table(spark, database, "target"), "id")
    ) == list(range(10))
