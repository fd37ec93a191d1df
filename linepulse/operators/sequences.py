"""Window functions for skewed keys with too many rows for one task.

Each key's rows are split into blocks by ``BLOCK_COLUMN``, which must be non-decreasing in the sort order: a day, an
id range, or the result of ``with_range_blocks``. Each block is its own window partition, with one extra boundary row
that carries the state it needs from the key's other blocks. Only the boundary rows are windowed by the key alone.

The operators read their input twice, so it should be checkpointed or cheap to compute. All ordering is ascending.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.scratch import checkpoint

BLOCK_COLUMN = "_block"
# A range block holds at most 2^16 rows.
BLOCK_BITS = 16
_IS_BOUNDARY_COLUMN = "_carrier"


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort the rows and split them into blocks of bounded size, regardless of skew. The order must have no ties."""
    block_id = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    return checkpoint(df.orderBy(*keys, *order).withColumn(BLOCK_COLUMN, block_id))


def _union_boundary_rows(df: DataFrame, boundary_rows: DataFrame) -> DataFrame:
    return df.withColumn(_IS_BOUNDARY_COLUMN, F.lit(False)).unionByName(
        boundary_rows.withColumn(_IS_BOUNDARY_COLUMN, F.lit(True)),
        allowMissingColumns=True,
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_column: str,
    offset: int,
) -> DataFrame:
    agg_func = F.min if offset > 0 else F.max
    row_struct = F.struct(*order, *columns)
    block_edges = df.groupBy(*keys, BLOCK_COLUMN).agg(
        agg_func(row_struct).alias("_edge")
    )
    adjacent_edge = F.lead("_edge", offset).over(
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    )
    boundary_rows = block_edges.select(
        *keys, BLOCK_COLUMN, adjacent_edge.alias("_edge")
    )

    boundary_order = (
        F.asc(_IS_BOUNDARY_COLUMN) if offset > 0 else F.desc(_IS_BOUNDARY_COLUMN)
    )
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(
        boundary_order, *order
    )
    neighbour = F.lead(
        F.when(F.col(_IS_BOUNDARY_COLUMN), F.col("_edge")).otherwise(row_struct), offset
    ).over(block_window)
    return (
        _union_boundary_rows(df, boundary_rows)
        .withColumn(output_column, neighbour)
        .filter(~F.col(_IS_BOUNDARY_COLUMN))
        .drop(_IS_BOUNDARY_COLUMN, "_edge")
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``next`` struct with the following row's ``order`` and ``columns``; null for a key's last row."""
    return _with_neighbour(df, keys, order, columns, "next", 1)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order`` and ``columns``; null for a key's first row."""
    return _with_neighbour(df, keys, order, columns, "previous", -1)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    agg_func: Callable[[str], Column],
    suffix: str,
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    boundary_rows = (
        df.groupBy(*keys, BLOCK_COLUMN)
        .agg(agg_func(column).alias("_part"))
        .select(
            *keys,
            BLOCK_COLUMN,
            agg_func("_part")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(column),
            agg_func("_part")
            .over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("_whole"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(F.desc(_IS_BOUNDARY_COLUMN), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_columns = {
        f"running_{suffix}": agg_func(column).over(running_window),
        f"group_{suffix}": F.first("_whole").over(running_window),
    }
    return (
        _union_boundary_rows(df, boundary_rows)
        .withColumns(output_columns)
        .filter(~F.col(_IS_BOUNDARY_COLUMN))
        .drop(_IS_BOUNDARY_COLUMN, "_whole")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``running_total``, the sum of ``column`` up to and including the row, and the key's ``group_total``."""
    return _with_running_aggregate(df, keys, order, column, F.sum, "total")


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``running_max``, the maximum of ``column`` up to and including the row, and the key's ``group_max``."""
    return _with_running_aggregate(df, keys, order, column, F.max, "max")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    continues_run: Column,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row (gaps and islands), numbered per key from 1 in ``run_no``.

    ``continues_run`` is true when the key's next row belongs to the same run; ``with_next`` can supply that row.
    ``aggregations`` maps each output column to ``F.min``, ``F.max`` or ``F.sum`` and its input. Runs are partially
    aggregated within each block, then merged across block boundaries.
    """
    preceding_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_runs = checkpoint(
        df.withColumn("_ends", ~F.coalesce(continues_run, F.lit(False)))
        .withColumn("_piece", F.count_if("_ends").over(preceding_window))
        .groupBy(*keys, BLOCK_COLUMN, "_piece")
        .agg(
            F.count_if("_ends").alias("_ended"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            ),
        )
    )
    run_no = F.col("running_total") - F.col("_ended") + 1
    return (
        with_running_total(partial_runs, keys, ["_piece"], "_ended")
        .groupBy(*keys, run_no.alias("run_no"))
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            )
        )
    )
