"""Represent duplicate rows as one row with a count, so that heavily duplicated rows do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.scratch import checkpoint, choose_num_partitions

COPIES = "copies"
# Maximum number of rows produced by exploding a single chunk of a counted row.
PIECE_ROWS = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def _sort_for_compression(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Cluster the rows of each partition by the first ``cluster_by`` column, then by all of them.

    Shuffle data is compressed in blocks of a few hundred rows, so a string only compresses well if it repeats within
    its block. The sort key is a single hash value, which sorts much faster than the strings.
    """
    if not cluster_by:
        return df
    sort_key = F.shiftleft(F.hash(cluster_by[0]).cast("bigint"), 32).bitwiseXOR(
        F.hash(*cluster_by)
    )
    return (
        df.withColumn("_likeness", sort_key)
        .sortWithinPartitions("_likeness")
        .drop("_likeness")
    )


def anti_join_with_counts(
    batch: DataFrame, existing: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct batch rows that are not in ``existing``, with their counts in ``copies``.

    This is a null-safe anti join on all columns, implemented as one aggregation so that both sides are partially
    aggregated before their only shuffle. Listing the low-cardinality columns in ``cluster_by``, widest first, reduces
    the shuffle size without affecting the result.
    """
    columns = batch.columns
    combined = (
        _sort_for_compression(batch, cluster_by)
        .withColumn("_known", F.lit(False))
        .unionByName(
            _sort_for_compression(existing.select(*columns), cluster_by).withColumn(
                "_known", F.lit(True)
            )
        )
    )
    # A task that spills sorts by the grouping keys, so put ``cluster_by`` first to preserve the clustering.
    keys = dict.fromkeys([*cluster_by, *columns])
    counts = combined.groupBy(*keys).agg(
        F.count("*").alias(COPIES), F.max("_known").alias("_known")
    )
    return counts.filter(~F.col("_known")).select(*columns, COPIES)


def decrement_counts(
    counted: DataFrame, rows: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Decrement ``copies`` once per matching row in ``rows``. See ``anti_join_with_counts`` for ``cluster_by``."""
    columns = [name for name in counted.columns if name != COPIES]
    decrements = rows.select(*columns, F.lit(-1).alias(COPIES))
    combined = _sort_for_compression(counted, cluster_by).unionByName(
        _sort_for_compression(decrements, cluster_by)
    )
    remaining = combined.groupBy(*dict.fromkeys([*cluster_by, *columns])).agg(
        F.sum(COPIES).alias(COPIES)
    )
    return remaining.filter(F.col(COPIES) > 0).select(*columns, COPIES)


def expand_copies(counted: DataFrame) -> tuple[DataFrame, int]:
    """Return each row repeated ``copies`` times, and the total row count. Large groups are split across tasks."""
    counted = checkpoint(counted)
    copies = F.col(COPIES)
    is_large = copies > PIECE_ROWS
    total_rows, large_rows = counted.agg(
        F.sum(copies), F.sum(F.when(is_large, copies))
    ).collect()[0]
    chunks = counted
    if large_rows:
        large_chunks = (
            counted.filter(is_large)
            .withColumn(
                "_left", F.explode(F.sequence(copies, F.lit(1), F.lit(-PIECE_ROWS)))
            )
            .repartition(
                choose_num_partitions(counted.sparkSession, large_rows), "_left", COPIES
            )
            .withColumn(COPIES, F.least("_left", F.lit(PIECE_ROWS)))
        )
        chunks = counted.filter(~is_large).unionByName(large_chunks.drop("_left"))
    return (
        chunks.withColumn(
            COPIES, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
        ).drop(COPIES),
        total_rows or 0,
    )
