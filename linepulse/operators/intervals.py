"""Operators on time intervals in whole seconds, as returned by ``times.to_seconds``."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.times import DAY
from linepulse.functions.values import bucket_index


def day_buckets(time_column: str, offset_seconds: int) -> Column:
    """Return the day indexes spanned by ``time_column`` and a positive or negative offset from it.

    Exploding a row into these buckets lets a window be partitioned by day, so each day is processed independently.
    """
    return F.sequence(
        bucket_index(time_column, DAY),
        bucket_index(F.col(time_column) + offset_seconds, DAY),
    )


def _merge_intervals_by_key(
    df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(
            "_opens",
            F.coalesce(F.col("start") - previous_max_end > max_gap, F.lit(True)),
        )
        .withColumn("_interval", F.count_if("_opens").over(window))
        .groupBy(*keys, "_interval")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
        .drop("_interval")
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's ``start`` to ``end`` intervals that overlap or are at most ``max_gap`` seconds apart.

    ``aggregations`` maps additional columns to ``F.min``, ``F.max`` or ``F.sum``. Intervals are merged within each day
    first, which leaves at most one interval per ``max_gap`` seconds for the final pass over the whole key.
    """
    by_day = _merge_intervals_by_key(
        df.withColumn("_day", bucket_index("start", DAY)),
        [*keys, "_day"],
        max_gap,
        aggregations,
    )
    return _merge_intervals_by_key(by_day, keys, max_gap, aggregations)
