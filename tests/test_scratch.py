"""Tests that small checkpointed DataFrames preserve all rows and join without a shuffle."""

import pytest
from pyspark.sql import functions as F

from linepulse.operators.joins import checkpointed_lookup_join
from linepulse.scratch import compact_checkpoint
from tests.support import to_multiset, settings


def run_and_count_jobs(spark, job_group, action):
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize("rows", [0, 1, 19_999, 20_000])
def test_compact_checkpoint_preserves_all_rows(spark, rows):
    df = (
        spark.range(0, 30_000, numPartitions=7)
        .filter(F.col("id") < rows)
        .select(F.col("id") % 5000)
    )
    assert to_multiset(compact_checkpoint(df)) == to_multiset(df)


def test_chained_joins_of_small_checkpoints_avoid_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        left_df = compact_checkpoint(spark.range(0, 1000, numPartitions=7))
        for _ in range(4):
            left_df = compact_checkpoint(
                left_df.join(left_df.select((999 - F.col("id")).alias("id")), "id")
            )
        right_df = compact_checkpoint(spark.range(500, 1500))
        joined_rows, job_count = run_and_count_jobs(
            spark, "joining", left_df.join(right_df, "id").collect
        )
    assert job_count == 1 and sorted(row.id for row in joined_rows) == list(
        range(500, 1000)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_returns_same_rows_with_or_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("linepulse.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(60).select(F.nullif(F.col("id") % 6, F.lit(5)).alias("key"))
    lookup_df = spark.range(3).select(
        F.col("id").alias("key"),
        F.lit(10).alias("uses"),
        (F.col("id") * 7).alias("value"),
    )
    joined_df = checkpointed_lookup_join(df, lookup_df, "key", "uses")
    assert to_multiset(joined_df) == dict.fromkeys(
        [(0, 0), (1, 7), (2, 14), (3, None), (4, None), (None, None)], 10
    )
