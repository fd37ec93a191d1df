"""Approximate aggregations using mergeable sketches, which need a single pass and bounded memory per group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.cleaning import without_quotes
from linepulse.functions.text import (
    delay_minutes,
    is_present,
    keep_alphanumeric,
    unquoted_value,
)
from linepulse.functions.times import date_of, month_start
from linepulse.schemas import RECORD_COLUMNS
from linepulse.sources.catalog import catalog_scan, table_overwrite
from linepulse.sources.inputs import Source, read_source

# 2^16 HyperLogLog registers: at most 64 KiB per sketch, with a standard error of about 0.4%.
HLL_BITS = 16
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Number of sketch counters. Keeps the error in each reason's count below 0.05% of all rows.
MAX_TRACKED_REASONS = 10_000


def approx_vocabulary_sizes(curated: DataFrame) -> DataFrame:
    """Return cumulative record counts and approximate distinct line, reason and route counts per ingestion month.

    These cardinalities determine the classifier's input dimension. Null and empty values are excluded.
    """
    vocab_cols = {
        "line_values": "line",
        "reason_values": keep_alphanumeric("reason"),
        "route_values": "route",
    }
    monthly_df = curated.groupBy(month_start("ingestion_timestamp").alias("month")).agg(
        F.count("*").alias("records"),
        *(
            F.hll_sketch_agg(F.nullif(column, F.lit("")), HLL_BITS).alias(name)
            for name, column in vocab_cols.items()
        ),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    cumulative_window = Window.orderBy("month")
    return monthly_df.select(
        "month",
        F.sum("records").over(cumulative_window).alias("records"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                name
            )
            for name in vocab_cols
        ),
    )


def store_daily_sketches(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Overwrite the target with a row count and an HLL sketch of observations per landing day, and return it."""
    records_df = without_quotes(read_source(spark, source))
    # xxhash64 skips nulls, so include null flags to distinguish rows with the same value in different columns.
    record_hash = F.xxhash64(
        *RECORD_COLUMNS, *(F.col(name).isNull() for name in RECORD_COLUMNS)
    )
    daily_df = records_df.groupBy(date_of("landed_at").alias("landed_on")).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(record_hash, HLL_BITS).alias("sketch"),
    )
    table_overwrite(daily_df, target)
    return catalog_scan(spark, target)


def approx_rolling_observations(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Return record counts and approximate distinct observations over the ``days`` days ending on each landing day.

    Reads only the output of ``store_daily_sketches``. An observation received on multiple days is counted once.
    """
    landed_on = F.col("landed_on")
    return (
        sketches.withColumn(
            "week_end",
            F.explode(F.sequence(landed_on, F.date_add(landed_on, days - 1))),
        )
        .groupBy("week_end")
        .agg(
            F.max(landed_on).alias("landed_on"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("observations"),
        )
        .filter(landed_on == F.col("week_end"))
        .drop("week_end")
    )


def approx_delay_percentiles(landed: DataFrame) -> DataFrame:
    """Return the all-time delay count and approximate 50th, 90th and 99th percentiles per line and status."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "delay", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        landed.filter(is_present("line") & is_present("status"))
        .withColumn("delay", delay_minutes("delay_time"))
        .filter(F.col("delay").isNotNull())
        .groupBy("line", "status")
        .agg(
            F.count("*").alias("delays"),
            *(estimates[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )


def approx_frequent_reasons(landed: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the reasons whose estimated share of all rows with a reason is at least ``min_share``.

    The frequent-items sketch keeps a fixed number of counters per task regardless of cardinality. Given its error
    bound, the default threshold includes every reason above 0.5% and none below 0.4%.
    """
    num_candidates = min(int(2 / min_share), MAX_TRACKED_REASONS)
    top_k = F.call_function(
        "approx_top_k", "reason", F.lit(num_candidates), F.lit(MAX_TRACKED_REASONS)
    )
    return (
        landed.select(unquoted_value("reason").alias("reason"))
        .filter(F.col("reason").isNotNull())
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("reason", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )
