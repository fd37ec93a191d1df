"""Repair landed records that reports and models would otherwise drop, and keep an audit trail of every change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.text import is_present, unquoted_value
from linepulse.functions.times import HOUR, parse_day_first, to_seconds
from linepulse.functions.values import bucket_index
from linepulse.operators.columns import with_column_no_pushdown, concat_matching_labels
from linepulse.operators.joins import fits_broadcast, lookup_join
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import catalog_scan, table_overwrite
from linepulse.sources.inputs import Source, read_source

REPAIRED_COLUMNS = ("timedetails", "line", "status")
MIN_AGREEMENT_PERCENT = 90

# Applied in order: strip seconds and Z, convert ISO and year-first dates to day-first, and zero-pad day and month.
_TIME_REWRITES = (
    (r"([ T]\d\d:\d\d)(:[0-5]\d)?Z?\z", "$1"),
    (r"\A(\d{4})-(\d\d)-(\d\d)T", "$3/$2/$1 "),
    (r"\A(\d{4})/(\d\d?)/(\d\d?) ", "$3/$2/$1 "),
    (r"(?<!\d)(\d)(?=/)", "0$1"),
)


def _normalize_timestamps(df: DataFrame) -> DataFrame:
    normalized = F.trim("timedetails")
    for pattern, replacement in _TIME_REWRITES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    candidates_df = with_column_no_pushdown(
        df, "_tried", F.when(parse_day_first("timedetails").isNull(), normalized)
    )
    repaired_timestamp = F.when(
        parse_day_first("_tried").isNotNull(), F.col("_tried")
    ).otherwise(F.col("timedetails"))
    return with_column_no_pushdown(
        candidates_df, "timedetails", repaired_timestamp
    ).drop("_tried")


def impute_with_group_mode(
    df: DataFrame,
    column: str,
    group_key: Column,
    min_percent: int = MIN_AGREEMENT_PERCENT,
) -> DataFrame:
    """Impute missing strings with the group's mode, if it makes up at least ``min_percent`` of its non-missing values.

    Rows with a null ``group_key`` are neither counted nor imputed. Counts are partially aggregated before the shuffle,
    and rows that already have a value are never shuffled.
    """
    if not 50 < min_percent <= 100:
        raise ValueError("Only a majority can fill a value.")
    has_value = is_present(column)
    values_df = df.select(
        group_key.alias("_peers"), F.when(has_value, F.col(column)).alias("_value")
    )
    value_counts_df = (
        values_df.groupBy("_peers", "_value")
        .count()
        .filter(F.col("_peers").isNotNull())
    )
    is_non_null = F.col("_value").isNotNull()
    group_stats_df = value_counts_df.groupBy("_peers").agg(
        F.max(F.when(is_non_null, F.struct("count", "_value"))).alias("top"),
        F.sum(F.when(is_non_null, F.col("count"))).alias("_voters"),
        F.sum(F.when(~is_non_null, F.col("count"))).alias("_gaps"),
    )
    eligible_groups_df = group_stats_df.filter(
        (F.col("_gaps") > 0)
        & (F.col("top.count") * 100 >= F.col("_voters") * min_percent)
    )
    modes_df = checkpoint(
        eligible_groups_df.select(
            "_peers", "_gaps", F.col("top._value").alias("_winner")
        )
    )
    keyed_df = df.withColumn("_peers", F.when(~has_value, group_key))
    if fits_broadcast(modes_df):
        joined_df = lookup_join(keyed_df, modes_df, "_peers", "_gaps", small=True)
    else:
        missing_df = lookup_join(
            keyed_df.filter(~has_value), modes_df, "_peers", "_gaps", small=False
        )
        joined_df = df.filter(has_value).unionByName(
            missing_df, allowMissingColumns=True
        )
    return joined_df.withColumn(column, F.coalesce("_winner", column)).drop(
        "_peers", "_winner"
    )


def apply_repairs(
    landed_df: DataFrame, min_percent: int = MIN_AGREEMENT_PERCENT
) -> DataFrame:
    """Return all rows with repairs applied, changed column names in ``repaired`` and originals in ``old_`` columns."""
    with_originals_df = landed_df.drop("repaired").withColumns(
        {f"old_{name}": F.col(name) for name in REPAIRED_COLUMNS}
    )
    with_lines_df = impute_with_group_mode(
        _normalize_timestamps(with_originals_df),
        "line",
        unquoted_value("route"),
        min_percent,
    )
    hour_bucket = bucket_index(to_seconds(parse_day_first("timedetails")), HOUR)
    line_hour_key = F.when(
        is_present("line"), F.concat(hour_bucket, F.lit(" "), "line")
    )
    changed_columns = concat_matching_labels(
        {
            name: ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
            for name in REPAIRED_COLUMNS
        }
    )
    with_statuses_df = impute_with_group_mode(
        with_lines_df, "status", line_hour_key, min_percent
    )
    return with_statuses_df.withColumn("repaired", F.nullif(changed_columns, F.lit("")))


def repair_landed_records(
    spark: SparkSession,
    source: Source,
    target: str,
    changes: str,
    min_percent: int = MIN_AGREEMENT_PERCENT,
) -> DataFrame:
    """Overwrite the target with all landed records, repaired where it is safe to do so, and return it.

    Otherwise valid timestamps that have surrounding spaces, lack zero-padding, are year-first or ISO, or include
    seconds are normalized to ``dd/MM/yyyy HH:mm``. A missing line is then imputed from records with the same route,
    and a missing status from records with the same line and hour, if at least ``min_percent`` of them agree.
    ``repaired`` lists the changed columns. Each changed row is written to the ``changes`` table with its original
    values. Repairing the target again changes nothing.
    """
    repaired_df = checkpoint(apply_repairs(read_source(spark, source), min_percent))
    table_overwrite(repaired_df.filter(F.col("repaired").isNotNull()), changes)
    table_overwrite(
        repaired_df.drop(*(f"old_{name}" for name in REPAIRED_COLUMNS)), target
    )
    return catalog_scan(spark, target)
