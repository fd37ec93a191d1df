"""Delay reports over landed records that pass ``cleaning.observations`` and have a delay in ``N min`` format."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.cleaning import observations
from linepulse.functions.times import month_start
from linepulse.operators.quantiles import quantile, with_ranks
from linepulse.scratch import checkpoint


def _delay_observations(landed: DataFrame) -> DataFrame:
    return (
        observations(landed)
        .filter(F.col("delay").isNotNull())
        .withColumn("month", month_start("observed_at"))
    )


def delay_statistics(landed: DataFrame) -> DataFrame:
    """Return the delay count, total, mean, exact median, 95th percentile and maximum per line and month."""
    histogram_df = _delay_observations(landed).groupBy("line", "month", "delay").count()
    total_minutes = F.sum(F.col("delay") * F.col("count"))
    return (
        with_ranks(histogram_df, ["line", "month"], "delay", "count", few_values=True)
        .groupBy("line", "month")
        .agg(
            F.sum("count").alias("delays"),
            total_minutes.alias("total_minutes"),
            (total_minutes / F.sum("count")).alias("mean_minutes"),
            quantile("delay", 50).alias("p50_minutes"),
            quantile("delay", 95).alias("p95_minutes"),
            F.max("delay").alias("max_minutes"),
        )
    )


def worst_routes_monthly(landed: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's ``top`` routes by total delay, with their rank among all routes in the previous month.

    To avoid ranking a full month, the previous rank is computed by counting the routes that ranked at least as high.
    """
    totals_df = checkpoint(
        _delay_observations(landed)
        .filter(F.col("route").isNotNull())
        .groupBy("month", "line", "route")
        .agg(F.sum("delay").alias("total_minutes"))
        .withColumn(
            "standing",
            F.struct((-F.col("total_minutes")).alias("negated"), "line", "route"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("month").orderBy("standing"))
    worst_df = totals_df.withColumn("place", rank).filter(F.col("place") <= top)
    prev_month_df = totals_df.select(
        F.add_months("month", 1).alias("month"),
        "line",
        "route",
        F.col("standing").alias("then"),
    )

    # Both broadcast DataFrames are small: at most ``top`` rows per calendar month.
    matched_df = prev_month_df.join(
        F.broadcast(worst_df), ["month", "line", "route"]
    ).select("month", "place", "then")
    prev_ranks_df = (
        prev_month_df.select("month", F.col("then").alias("rival"))
        .join(F.broadcast(matched_df), "month")
        .filter(F.col("rival") <= F.col("then"))
        .groupBy("month", "place")
        .agg(F.count("*").alias("previous_place"))
    )
    return worst_df.join(prev_ranks_df, ["month", "place"], "left").select(
        "month",
        F.col("place").cast("bigint"),
        "line",
        "route",
        "total_minutes",
        "previous_place",
    )
