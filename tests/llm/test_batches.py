from itertools import pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from linepulse.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    map_rows,
    iter_complete_cells,
)


def test_limits_batch_size_without_truncating_oversized_row(spark):
    spark = spark.newSession()
    limit_arrow_batch_size(spark)
    size = (
        F.when(F.col("id") == 50, 3 * BATCH_BYTES)
        .otherwise(BATCH_BYTES // 8)
        .cast("int")
    )
    df = spark.range(100, numPartitions=1).select(
        "id", F.repeat(F.lit("x"), size).alias("text")
    )
    assert (
        df.select(map_rows(lambda: len, "int", F.col("text")).alias("n")).collect()
        == df.select(size).collect()
    )

    def get_first_id_per_batch(batches):
        return (batch.select(["id"]).slice(0, 1) for batch in batches)

    assert df.mapInArrow(get_first_id_per_batch, "id bigint").count() >= 100 // 9


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "16m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "16m"


def test_map_rows_does_not_modify_session_config(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    map_rows(lambda: len, "int", F.col("text"))
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_reassembles_cells_split_across_batches():
    batches = [
        pa.record_batch({"cell": pa.array(cell_ids, pa.int64())})
        for cell_ids in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    result = iter_complete_cells(iter(batches), ["cell"])
    cells = [
        rows["cell"][start:end].to_pylist()
        for rows, bounds in result
        for start, end in pairwise(bounds)
    ]
    assert cells == [[1, 1, 1], [2], [3, 3], [4]]
