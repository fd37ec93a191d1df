"""Disruption reports by time, route and reason, over landed records that pass ``cleaning.observations``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.cleaning import observations
from linepulse.functions.times import (
    DAY,
    HOUR,
    calendar_year,
    date_of,
    day_of_week,
    from_seconds,
    hour_of_day,
    month_of_year,
    to_seconds,
)
from linepulse.functions.values import bucket_index, ratio
from linepulse.operators.intervals import day_buckets
from linepulse.operators.sequences import BLOCK_COLUMN, collapse_runs
from linepulse.schemas import GOOD_SERVICE, MINOR_DELAYS, SEVERE_DELAYS
from linepulse.scratch import checkpoint

# Maximum gap between consecutive observed minutes in the same episode.
EPISODE_GAP_SECONDS = HOUR
# A day is flagged as unusual if it has at least UNUSUAL_MIN_RECORDS disrupted records and its disruption rate
# exceeds UNUSUAL_FACTOR times the baseline rate.
UNUSUAL_MIN_RECORDS = 5
UNUSUAL_FACTOR = 2
BASELINE_DAYS = 28


def disruption_counts(landed: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count valid ``records`` and ``disrupted`` records, grouped by line and ``group_cols``."""
    return (
        observations(landed)
        .groupBy("line", *group_cols)
        .agg(F.count("*").alias("records"), F.count_if("disrupted").alias("disrupted"))
    )


def is_mostly_disrupted() -> Column:
    """Return whether at least half of the records in a ``disruption_counts`` row are disrupted."""
    return 2 * F.col("disrupted") >= F.col("records")


def latest_route_status(landed: DataFrame) -> DataFrame:
    """Return the latest status and last disruption time for each line and route.

    Records are ordered by event time, so late-arriving data never overrides a newer record. Ties are broken by the
    latest arrival time, then by the greatest status value.
    """
    latest_record = F.max(F.struct("observed_at", "landed_at", "status"))
    return (
        observations(landed)
        .filter(F.col("route").isNotNull())
        .groupBy("line", "route")
        .agg(
            latest_record["observed_at"].alias("observed_at"),
            latest_record["status"].alias("status"),
            F.max(F.when(F.col("disrupted"), F.col("observed_at"))).alias(
                "last_disrupted_at"
            ),
        )
    )


def disruption_episodes(landed: DataFrame) -> DataFrame:
    """Sessionize each line's disrupted minutes (at least half of the records disrupted) into episodes.

    An episode ends at a non-disrupted minute or after a gap of more than an hour; only the former sets
    ``recovered_at``. The window is partitioned by line and day, with a one-hour lookahead into the next day.
    """
    day_window = Window.partitionBy("line", BLOCK_COLUMN).orderBy("second")
    disrupted_minutes_df = (
        disruption_counts(landed, to_seconds("observed_at").alias("second"))
        .select("line", "second", "records", is_mostly_disrupted().alias("bad"))
        .withColumn(
            BLOCK_COLUMN, F.explode(day_buckets("second", -EPISODE_GAP_SECONDS))
        )
        .withColumns(
            {
                "next_second": F.lead("second").over(day_window),
                "next_bad": F.lead("bad").over(day_window),
            }
        )
        .filter(F.col("bad") & (F.col(BLOCK_COLUMN) == bucket_index("second", DAY)))
    )
    within_gap = F.col("next_second") - F.col("second") <= EPISODE_GAP_SECONDS
    aggs = {
        "started_at": (F.min, from_seconds("second")),
        "last_seen_at": (F.max, from_seconds("second")),
        "recovered_at": (
            F.max,
            F.when(within_gap & ~F.col("next_bad"), from_seconds("next_second")),
        ),
        "bad_minutes": (F.sum, F.lit(1)),
        "records": (F.sum, "records"),
    }
    return collapse_runs(
        disrupted_minutes_df, ["line"], ["second"], within_gap & F.col("next_bad"), aggs
    ).drop("run_no")


def status_rollup(landed: DataFrame) -> DataFrame:
    """Roll up record counts by status over line, year and month. ``level`` identifies each row's aggregation level."""
    status_by_alias = {
        "good": GOOD_SERVICE,
        "minor": MINOR_DELAYS,
        "severe": SEVERE_DELAYS,
    }
    status = F.col("status")
    monthly_df = (
        observations(landed)
        .groupBy(
            "line",
            calendar_year("observed_at").alias("year"),
            month_of_year("observed_at").alias("month"),
        )
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(status == value).alias(name)
                for name, value in status_by_alias.items()
            ),
            F.count_if(~status.isin(*status_by_alias.values())).alias("other"),
        )
    )
    level = (
        F.when(F.col("line").isNull(), "all")
        .when(F.col("year").isNull(), "line")
        .when(F.col("month").isNull(), "year")
        .otherwise("month")
    )
    rollup_df = monthly_df.rollup("line", "year", "month").agg(
        *(F.sum(c).alias(c) for c in ("records", *status_by_alias, "other"))
    )
    return rollup_df.select(level.alias("level"), "*")


def disruption_by_hour_weekday(landed: DataFrame) -> DataFrame:
    """Return each line's disruption rate per hour of the week, and its ``lift`` over the line's overall rate."""
    line_window = Window.partitionBy("line")
    overall_share = F.sum("disrupted").over(line_window) / F.sum("records").over(
        line_window
    )
    hour_of_week = day_of_week("observed_at").alias("day_of_week"), hour_of_day(
        "observed_at"
    ).alias("hour")
    return (
        disruption_counts(landed, *hour_of_week)
        .withColumn("share", F.col("disrupted") / F.col("records"))
        .withColumn("lift", ratio("share", overall_share))
    )


def unusual_line_days(landed: DataFrame) -> DataFrame:
    """Compare each line's daily disruption rate with its trailing four-week baseline and flag anomalous days."""
    baseline_window = (
        Window.partitionBy("line")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    exceeds_threshold = F.col("share") > UNUSUAL_FACTOR * F.col("baseline_share")
    return (
        disruption_counts(landed, date_of("observed_at").alias("day"))
        .withColumn("share", F.col("disrupted") / F.col("records"))
        .withColumn(
            "baseline_share",
            F.sum("disrupted").over(baseline_window)
            / F.sum("records").over(baseline_window),
        )
        .withColumn(
            "unusual",
            (F.col("disrupted") >= UNUSUAL_MIN_RECORDS)
            & F.coalesce(exceeds_threshold, F.lit(False)),
        )
    )


def top_reasons_per_line(landed: DataFrame, top: int = 5) -> DataFrame:
    """Return each line's most frequent disruption reasons, with their share and mean delay.

    ``share`` is relative to the line's disrupted records that have a reason. Each task emits only its local top
    reasons per line, so a line's long tail is never sorted in a single task.
    """
    reasons_df = checkpoint(
        observations(landed)
        .filter(F.col("disrupted") & F.col("reason").isNotNull())
        .groupBy("line", "reason")
        .agg(F.count("*").alias("records"), F.avg("delay").alias("mean_delay"))
    )
    rank = F.row_number().over(
        Window.partitionBy("line").orderBy(F.desc("records"), "reason")
    )
    return (
        reasons_df.withColumn("place", rank)
        .filter(F.col("place") <= top)
        .join(
            reasons_df.groupBy("line").agg(F.sum("records").alias("explained")), "line"
        )
        .select(
            "line",
            "place",
            "reason",
            "records",
            ratio("records", "explained").alias("share"),
            "mean_delay",
        )
    )
