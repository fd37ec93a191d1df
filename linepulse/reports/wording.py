"""Data quality reports on spelling variants, inconsistent delay formats and conflicting statuses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.cleaning import observations
from linepulse.functions.text import is_present, unquoted_value
from linepulse.scratch import checkpoint

# Format name -> (regex, multipliers that convert each capture group to minutes). Formats are matched in order.
DELAY_FORMATS = {
    "minutes": (r"(\d{1,4}) min", (1,)),
    "loose_minutes": (r"(?i) *(\d{1,4}(?:\.\d{1,4})?) *(?:min|mins|minutes)? *", (1,)),
    "range": (r"(?i) *(\d{1,4}) *- *(\d{1,4}) *min *", (0.5, 0.5)),
    "hours_minutes": (r"(?i) *(\d{1,2})h *(\d{1,2})m *", (60, 1)),
}


def spelling_variants(
    landed: DataFrame, columns: Sequence[str] = ("line", "status")
) -> DataFrame:
    """Return values that differ only in case or whitespace from the most frequent spelling, given in ``usual``.

    Reports compare strings exactly, so each variant splits a line or status into separate groups and should be fixed.
    """
    counts_df = checkpoint(
        landed.unpivot([], list(columns), "column_name", "variant")
        .filter(is_present("variant"))
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "folded", F.trim(F.regexp_replace(F.lower("variant"), r"[ \t\r\n]+", " "))
        )
    )
    most_frequent = F.min(F.struct((-F.col("records")).alias("negated"), "variant"))
    canonical_df = counts_df.groupBy("column_name", "folded").agg(
        most_frequent["variant"].alias("usual"),
        (-most_frequent["negated"]).alias("usual_records"),
    )
    return (
        counts_df.join(canonical_df, ["column_name", "folded"])
        .filter(F.col("variant") != F.col("usual"))
        .select("column_name", "variant", "records", "usual", "usual_records")
    )


def delay_format_audit(landed: DataFrame) -> DataFrame:
    """Return the row count and total minutes for each delay format, ignoring quotes.

    The delay reports only parse the ``minutes`` format, so this shows how much they exclude. Ranges use their
    midpoint. Values that match none of ``DELAY_FORMATS`` are classified as ``missing`` or ``unreadable``.
    """
    text = F.col("text")
    parsed = F.when(
        text.isNull(),
        F.struct(F.lit("missing").alias("name"), F.lit(None).alias("minutes")),
    )
    for name, (regex, factors) in DELAY_FORMATS.items():
        pattern = rf"\A{regex}\z"
        parts = (
            F.regexp_extract(text, pattern, idx).cast("double") * factor
            for idx, factor in enumerate(factors, 1)
        )
        parsed = parsed.when(
            text.rlike(pattern),
            F.struct(F.lit(name).alias("name"), sum(parts).alias("minutes")),
        )
    return (
        landed.groupBy(unquoted_value("delay_time").alias("text"))
        .count()
        .withColumn("reading", parsed)
        .groupBy(F.coalesce("reading.name", F.lit("unreadable")).alias("delay_format"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("reading.minutes") * F.col("count")).alias("total_minutes"),
            F.min(text).alias("example"),
        )
    )


def status_conflicts(landed: DataFrame) -> DataFrame:
    """Return the minutes in which a line's valid records have conflicting statuses, with the most frequent status.

    Ties are broken by the status that sorts first in code point order.
    """
    majority = F.min(F.struct((-F.col("count")).alias("negated"), "status"))
    return (
        observations(landed)
        .groupBy("line", "observed_at", "status")
        .count()
        .groupBy("line", "observed_at")
        .agg(
            F.count("*").alias("statuses"),
            F.sum("count").alias("records"),
            majority["status"].alias("majority_status"),
            (-majority["negated"]).alias("majority_records"),
        )
        .filter(F.col("statuses") > 1)
    )
