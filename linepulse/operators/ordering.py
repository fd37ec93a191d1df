"""Sorting and gap-free row numbering, without a global window over the whole table.

Spark re-evaluates a sort expression for every comparison, so expressions are precomputed as columns before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.values import ColumnOrName, as_column, offset_and_cast
from linepulse.scratch import checkpoint, choose_num_partitions

# Spark pads part file numbers to five digits, so with more partitions the file names would not sort in order.
MAX_SORT_PARTITIONS = 100_000


def sort_newest_first(
    df: DataFrame, time_column: ColumnOrName, tie_breakers: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Sort by ``time_column`` descending, nulls last, into at most ``MAX_SORT_PARTITIONS`` partitions."""
    with_time = df.withColumn("_time", as_column(time_column))
    order = [F.desc_nulls_last("_time"), *tie_breakers]
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        > MAX_SORT_PARTITIONS
    ):
        return (
            with_time.repartitionByRange(MAX_SORT_PARTITIONS, *order)
            .sortWithinPartitions(*order)
            .drop("_time")
        )
    return with_time.orderBy(*order).drop("_time")


def preview_rows(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1 in ``place``. Each task keeps only its top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str,
    start_after: int = 0,
    rows: int | None = None,
) -> DataFrame:
    """Number the rows from ``start_after + 1`` in ascending order, nulls first. The result stays sorted.

    Each range partition numbers its own rows and adds the row count of the preceding partitions as an offset. The
    sorted rows are checkpointed first, so that losing an executor cannot change a number that is already in use.

    Ties are broken by input partition id, which also spreads a large group of equal rows across tasks. Pass the row
    count as ``rows`` if such groups are possible: they compress so well that Spark would underestimate their size.
    """
    sort_keys = [*order_by, F.spark_partition_id()]
    sort_columns = [
        key if isinstance(key, str) else f"_key{index}"
        for index, key in enumerate(sort_keys)
    ]
    computed_keys = {
        column: key
        for column, key in zip(sort_columns, sort_keys)
        if not isinstance(key, str)
    }
    keyed = df.withColumns(computed_keys)
    if rows is None:
        sorted_df = keyed.orderBy(*sort_columns)
    else:
        sorted_df = keyed.repartitionByRange(
            choose_num_partitions(df.sparkSession, rows), *sort_columns
        ).sortWithinPartitions(*sort_columns)
    counters = {
        "_partition": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    checkpointed = checkpoint(sorted_df.drop(*computed_keys).withColumns(counters))
    partition_stats = (
        checkpointed.groupBy("_partition")
        .agg(F.min("_counter"), F.count("*"))
        .collect()
    )

    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    rows_before = 0
    for partition_id, first_counter, partition_rows in sorted(partition_stats):
        offsets[partition_id] = rows_before + 1 - first_counter
        rows_before += partition_rows
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_partition")
    return checkpointed.withColumn(
        output_column, offset_and_cast(F.col("_counter") + offset, start_after)
    ).drop(*counters)


def assign_record_ids(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    start_after: int = 0,
    id_column: str = "record_id",
    rows: int | None = None,
) -> DataFrame:
    """Assign every row a gap-free 64-bit id from ``start_after + 1``, as a new first column.

    Ids follow ``order_by`` and then the remaining columns from left to right, so they do not depend on the input
    partitioning. Duplicate rows get consecutive ids. Pass the row count as ``rows`` to avoid counting ``df``.
    """
    named_keys = [key for key in order_by if isinstance(key, str)]
    sort_keys = [*order_by, *(name for name in df.columns if name not in named_keys)]
    numbered = with_row_number(
        df, sort_keys, id_column, start_after, df.count() if rows is None else rows
    )
    return numbered.select(id_column, *df.columns)
