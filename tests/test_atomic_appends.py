"""Test that an append of unkeyed rows is atomic (all rows or none) by simulating a crash at each step."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from linepulse.plans.loads import append_load, full_load
from linepulse.sources.catalog import (
    catalog_scan,
    table_append_atomically,
    table_overwrite,
)
from linepulse.sources.restartable import recover_and_read
from tests.support import (
    iter_crashed_tables,
    to_multiset,
    column,
    source_rows,
    stopped_while_writing,
)


def create_partitioned_ids(spark, start, end):
    """Return a range of ids with partition column ``p``: ten ids per partition, and null for ids 40-49."""
    return spark.range(start, end, numPartitions=2).withColumn(
        "p", F.nullif(F.floor(F.col("id") / 10), F.lit(4))
    )


def test_interrupted_append_adds_no_rows_and_retry_appends_exactly_once(
    spark, workspace
):
    existing_df = source_rows(spark, range(5))
    new_df = source_rows(spark, [*range(20), 7, 7])
    for table in iter_crashed_tables(
        workspace,
        lambda t: full_load(spark, existing_df, t),
        lambda t: append_load(spark, new_df, t),
    ):
        assert sorted(column(catalog_scan(spark, table), "uid")) == list(range(5))
        append_load(spark, new_df, table)
        assert to_multiset(spark.table(table).select("uid")) == to_multiset(
            existing_df.union(new_df).select("uid")
        )


@pytest.mark.parametrize(
    "layout, end",
    [(None, 40), ("p", 40), ("p", 50)],
    ids=["plain", "divided", "null partition"],
)
def test_interrupted_rollback_is_recoverable(spark, workspace, layout, end):
    def simulate_interrupted_append(table):
        table_overwrite(existing_df, table, layout)
        with stopped_while_writing(table, F.col("id") % 2 == 0):
            table_append_atomically(create_partitioned_ids(spark, 15, end), table)

    existing_df = create_partitioned_ids(spark, 0, 30)
    for table in iter_crashed_tables(
        workspace, simulate_interrupted_append, lambda t: recover_and_read(spark, t)
    ):
        assert to_multiset(catalog_scan(spark, table)) == to_multiset(existing_df)
        assert (
            to_multiset(recover_and_read(spark, table))
            == to_multiset(spark.table(table))
            == to_multiset(existing_df)
        )


def test_rollback_rewrites_only_partially_written_partitions(spark, workspace):
    table = workspace.table("t")
    table_overwrite(create_partitioned_ids(spark, 0, 30), table, "p")
    files_before = set(spark.table(table).inputFiles())
    with pytest.raises(SparkRuntimeException):
        table_append_atomically(
            create_partitioned_ids(spark, 0, 30).filter(
                F.assert_true(F.col("id") < 29).isNull()
            ),
            table,
        )
    assert set(recover_and_read(spark, table).inputFiles()) == files_before
    with stopped_while_writing(table, F.col("p") == 1):
        table_append_atomically(create_partitioned_ids(spark, 0, 30), table)
    assert set(recover_and_read(spark, table).inputFiles()) & files_before == {
        path for path in files_before if "/p=1/" not in path
    }
