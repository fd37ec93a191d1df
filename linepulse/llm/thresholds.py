"""Calibrate per-group decision thresholds for scores between 0 and 1, using all labelled rows provided."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 200


def calibrate(
    scored: DataFrame, group: str, beta: float = 1.0, min_examples: int = 10
) -> DataFrame:
    """Return, per ``group``, the ``threshold`` on ``score`` that maximizes F-beta for the boolean ``label``.

    Ties go to the threshold closest to the default. Groups with fewer than ``min_examples`` rows of either class are
    omitted. Scores are first aggregated into bins, so a group's raw rows are never collected in one place.
    """
    score_bin = (
        F.least(F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1))
        .cast("int")
        .alias("step")
    )
    counts = scored.groupBy(group, score_bin).agg(
        F.count_if("label").alias("true"), F.count("*").alias("rows")
    )
    group_window = Window.partitionBy(group)
    cumulative_window = group_window.orderBy(F.desc("step"))
    positives = F.sum("true").over(group_window)
    total = F.sum("rows").over(group_window)
    lower_bound = (F.lead("step", 1, -1).over(cumulative_window) + 1) / THRESHOLD_STEPS
    candidates = counts.select(
        group,
        (
            F.sum("true").over(cumulative_window)
            / (beta**2 * positives + F.sum("rows").over(cumulative_window))
        ).alias("quality"),
        F.least(
            F.greatest(lower_bound, F.lit(DEFAULT_THRESHOLD)),
            F.col("step") / THRESHOLD_STEPS,
        ).alias("threshold"),
        F.least(positives, total - positives).alias("examples"),
    )
    sort_key = F.struct(
        "quality", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.filter(F.col("examples") >= min_examples)
    return eligible.groupBy(group).agg(F.max(sort_key)["threshold"].alias("threshold"))
