"""Exact quantiles computed from value histograms, without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.values import bucket_index
from linepulse.operators.sequences import BLOCK_COLUMN, with_running_total

# Maximum number of distinct values sorted in one window partition.
VALUES_PER_BLOCK = 65_536


def with_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    few_values: bool = False,
) -> DataFrame:
    """Add the cumulative counts ``running_total`` and ``group_total`` that ``quantile`` and ``median`` require.

    ``histogram`` has one row per key and integer value, with its frequency in ``count_column``. Rows with a null value
    are kept but not counted. Set ``few_values`` only if the values span at most one block; it skips the pass that
    carries totals across blocks.
    """
    non_null_count = F.when(F.col(value_column).isNotNull(), F.col(count_column))
    if few_values:
        window = Window.partitionBy(*keys)
        return histogram.withColumns(
            {
                "running_total": F.sum(non_null_count).over(
                    window.orderBy(value_column)
                ),
                "group_total": F.sum(non_null_count).over(window),
            }
        )
    bucketed = histogram.withColumns(
        {
            BLOCK_COLUMN: bucket_index(value_column, VALUES_PER_BLOCK),
            "_ranked": non_null_count,
        }
    )
    return with_running_total(bucketed, keys, [value_column], "_ranked").drop(
        BLOCK_COLUMN, "_ranked"
    )


def quantile(value_column: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative frequency reaches ``percent`` of the group."""
    return F.min(
        F.when(
            F.col("running_total") * 100 >= F.col("group_total") * percent,
            F.col(value_column),
        )
    )


def median(value_column: str) -> Column:
    """Return an aggregate for the median: the middle value, or the mean of the middle two."""
    upper_median = F.min(
        F.when(F.col("running_total") * 2 > F.col("group_total"), F.col(value_column))
    )
    return (quantile(value_column, 50) + upper_median) / 2
