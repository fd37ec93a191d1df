"""Crash recovery tests: interrupt an in-place rewrite at each step, then run a different job on the table."""

import pytest
from pyspark.sql import functions as F

from linepulse.operators.marks import max_id_or_zero
from linepulse.plans.upkeep import compact_table
from linepulse.sources.catalog import (
    catalog_scan,
    table_append_by_name,
    table_insert_by_position,
    table_overwrite,
    get_table_property,
)
from linepulse.sources.restartable import (
    recover_and_read,
    replace_rows,
    update_partitions,
)
from tests.support import (
    iter_crashed_tables,
    to_multiset,
    column,
    stopped_while_writing,
)


def numbers(spark, start, end):
    """Return a range of IDs with partition column ``p`` set to 1, 2, 3 or null."""
    return spark.range(start, end, numPartitions=2).withColumn(
        "p", F.nullif(F.col("id") % 4, F.lit(0))
    )


@pytest.mark.parametrize("layout", [None, "p"])
def test_rewrite_is_atomic_for_readers(spark, workspace, layout):
    def transform(df):
        negated = F.when(F.col("p") == 1, -F.col("id")).otherwise(F.col("id"))
        return df.filter(~F.col("p").eqNullSafe(2)).withColumn("id", negated)

    def rewrite(table):
        if layout:
            update_partitions(
                spark, table, layout, ["1", "2"], transform, {"state": "new"}
            )
        else:
            replace_rows(
                transform(recover_and_read(spark, table)), table, {"state": "new"}
            )

    old_df, states = numbers(spark, 0, 40), []
    expected = {None: to_multiset(old_df), "new": to_multiset(transform(old_df))}
    for table in iter_crashed_tables(
        workspace, lambda t: table_overwrite(old_df, t, layout), rewrite
    ):
        visible_rows = to_multiset(catalog_scan(spark, table))
        assert (
            to_multiset(recover_and_read(spark, table))
            == to_multiset(spark.table(table))
            == visible_rows
        )
        states.append(get_table_property(spark, table, "state"))
        assert visible_rows == expected[states[-1]]
    assert set(states) == set(expected)


@pytest.mark.parametrize(
    "layout, append", [(None, table_insert_by_position), ("p", table_append_by_name)]
)
def test_rows_appended_after_interrupted_compaction_are_preserved(
    spark, workspace, layout, append
):
    table = workspace.table("t")
    table_overwrite(numbers(spark, 0, 40), table, layout)
    with stopped_while_writing(table):
        compact_table(spark, table, min_small_files=1)
    append(numbers(spark, 40, 50), table)
    assert sorted(column(recover_and_read(spark, table), "id")) == list(range(50))


def test_self_overwrite_after_interrupted_rewrite_preserves_all_rows(spark, workspace):
    table = workspace.table("t")
    table_overwrite(numbers(spark, 0, 40), table, "p")
    with stopped_while_writing(table):
        update_partitions(spark, table, "p", ["1", None], lambda df: df)
    table_overwrite(catalog_scan(spark, table).drop("p"), table)
    assert sorted(column(spark.table(table), "id")) == list(range(40))


def test_max_id_never_reflects_partial_overwrite(spark, workspace):
    old_df = spark.range(10)
    new_df = numbers(spark, 100, 140)
    for table in iter_crashed_tables(
        workspace,
        lambda t: table_overwrite(old_df, t),
        lambda t: table_overwrite(new_df, t),
    ):
        assert column(max_id_or_zero(spark, table, "id"), "max_id") in ([9], [139])
