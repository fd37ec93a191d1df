"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers with cycle walking.

The network runs on a grid of about sqrt(n) by sqrt(n) cells (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). Fewer than sqrt(n) cells are out of range, so few rows need cycle walking and no walk exceeds sqrt(n)
steps.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.arrays import let
from linepulse.operators.ordering import with_row_number

DOUBLE_ROUNDS = 4


def _feistel_permute(
    cell: Column, width: int, height: int, seed: int, inverse: bool
) -> Column:
    """Apply a bijection on ``range(width * height)``. Rounds alternately offset one coordinate by the other's hash."""
    sign = -1 if inverse else 1

    def apply_round(cell: Column, round_index: Column) -> Column:
        x = cell % width
        y = F.call_function("div", cell, F.lit(width))

        def add_hash_offset(coord: Column, other_coord: Column, modulus: int) -> Column:
            return F.pmod(
                coord
                + sign
                * F.pmod(F.xxhash64(F.lit(seed), round_index, other_coord), modulus),
                modulus,
            )

        return F.when(
            round_index % 2 == 0, y * width + add_hash_offset(x, y, width)
        ).otherwise(add_hash_offset(y, x, height) * width + x)

    return F.aggregate(F.lit(list(range(2 * DOUBLE_ROUNDS))[::sign]), cell, apply_round)


def permute(
    index: Column, num_rows: int, seed: int = 0, inverse: bool = False
) -> Column:
    """Map ``index`` to its position in a seeded permutation of ``range(num_rows)``. ``inverse`` reverses the mapping."""
    width = math.isqrt(max(num_rows, 1) - 1) + 1
    height = -(-max(num_rows, 1) // width)

    def permute_once(cell: Column) -> Column:
        return _feistel_permute(cell, width, height, seed, inverse)

    def cycle_walk(cell: Column) -> Column:
        steps = F.sequence(F.lit(0), F.lit(width * height - num_rows))
        in_range_cell = F.aggregate(
            steps,
            cell,
            lambda acc, _: F.when(acc < num_rows, acc).otherwise(permute_once(acc)),
        )
        return F.when(cell < num_rows, cell).otherwise(in_range_cell)

    return let(permute_once(index.cast("bigint")), cycle_walk)


def assign_shards(docs_df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``row_number``, plus a ``shard`` and contiguous ``slot`` derived from it and the seed.

    Shard sizes differ by at most one row. Rows are numbered by ``doc_id`` (nulls first), then by content hash, so the
    result does not depend on partitioning. Every row gets one slot, including duplicates and rows with null, empty or
    very long text, and identical texts are shuffled like any others. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_rows = docs_df.count()
    packed_df = docs_df.select(F.struct("*").alias("row"))
    order_by = [F.col("row.doc_id"), F.xxhash64(F.to_json("row"))]
    numbered_df = with_row_number(
        packed_df, order_by, "number", start_after=-1, rows=num_rows
    )
    permuted_df = numbered_df.withColumn(
        "place", permute(F.col("number"), num_rows, seed)
    )
    new_columns = {
        "row_number": F.col("number"),
        "shard": (F.col("place") % num_shards).cast("int"),
        "slot": F.call_function("div", F.col("place"), F.lit(num_shards)),
    }
    passthrough_columns = [
        F.col("row")[name].alias(name) for name in docs_df.drop(*new_columns).columns
    ]
    return permuted_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items())
    )


def write_shards(docs_df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Each file holds a contiguous, sorted range of slots.

    Empty shards have no directory. Empty input is written as one unpartitioned, zero-row file so it can still be read.
    """
    sharded_df = assign_shards(docs_df, num_shards, seed)
    sharded_df.orderBy("shard", "slot").write.parquet(
        path, partitionBy=None if sharded_df.isEmpty() else "shard"
    )
