"""Derived tables that are built from the sources and maintained alongside the warehouse table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.cleaning import (
    TimeParser,
    clean_source_rows,
    add_valid_timestamp,
    without_quotes,
)
from linepulse.functions.text import delay_minutes, is_present, unquoted_value
from linepulse.functions.times import (
    date_of,
    month_start,
    parse_day_first,
    parse_year_first,
)
from linepulse.operators.columns import (
    with_column_no_pushdown,
    concat_matching_labels,
    sentinel_to_null,
)
from linepulse.operators.copies import anti_join_with_counts
from linepulse.schemas import (
    DESCRIPTION_COLUMNS,
    RECORD_COLUMNS,
    LOW_CARDINALITY_COLUMNS,
)
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import (
    catalog_scan,
    rebalance_for_write,
    create_if_missing,
    partition_filter,
    select_table_columns,
    partition_values,
    table_insert_by_position,
    table_overwrite,
    get_table_property,
)
from linepulse.sources.inputs import Source, read_key_range, read_source
from linepulse.sources.restartable import (
    guarded_insert,
    recover_and_read,
    update_partitions,
)

SUMMARY_MARK_PROPERTY = "linepulse.summary_mark"
SUMMARY_SCHEMA = "day date, line string, status string, records bigint, delay_total bigint, delay_max int, month date"


def backfill_late_days(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Backfill landed records into a deduplicated table partitioned by ``day``.

    Records without a valid timestamp are dropped. Only partitions present in the source are compared, and only
    missing records are appended, so the backfill is idempotent. Returns each day's row count before and after, and
    a ``touched`` flag for the days present in the source.
    """
    landed_df = read_source(spark, source).select(*RECORD_COLUMNS)
    incoming_df = add_valid_timestamp(
        landed_df, "day", date_of(parse_day_first("timedetails"))
    )
    create_if_missing(spark, target, incoming_df.schema, partition_by="day")
    is_affected_day = partition_filter("day", partition_values(incoming_df, "day"))
    with guarded_insert(spark, target) as existing_df:
        counts_before_df = checkpoint(
            existing_df.groupBy("day").agg(F.count("*").alias("rows_before"))
        )
        new_df = select_table_columns(
            anti_join_with_counts(
                incoming_df,
                existing_df.filter(is_affected_day),
                LOW_CARDINALITY_COLUMNS,
            ),
            target,
        )
        table_insert_by_position(rebalance_for_write(new_df, ["day"]), target)
    counts_after_df = (
        catalog_scan(spark, target).groupBy("day").agg(F.count("*").alias("rows_after"))
    )
    return counts_after_df.join(counts_before_df, "day", "left").select(
        "day",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
        is_affected_day.alias("touched"),
    )


def incremental_daily_summary(
    spark: SparkSession,
    source: Source,
    target: str,
    parse_time: TimeParser = parse_year_first,
    key: str = "uid",
) -> DataFrame:
    """Merge source rows above the high-water mark into the totals per day, line and status, and return the summary.

    Loaded rows are never reread, and only the affected month partitions are rewritten. The high-water mark is a
    table property committed together with the totals, so reapplying an increment does not double-count it.
    """
    create_if_missing(spark, target, SUMMARY_SCHEMA, partition_by="month")
    recover_and_read(spark, target)
    stored_mark = get_table_property(spark, target, SUMMARY_MARK_PROPERTY)
    cleaned_df = clean_source_rows(
        read_key_range(
            spark, source, key, None if stored_mark is None else int(stored_mark)
        ),
        parse_time,
    )
    delay = delay_minutes("delay_time")
    increment_df = checkpoint(
        cleaned_df.groupBy(date_of("timestamp").alias("day"), "line", "status")
        .agg(
            F.count("*").alias("records"),
            F.sum(delay).alias("delay_total"),
            F.max(delay).alias("delay_max"),
            F.max(key).alias("last_key"),
        )
        .withColumn("month", month_start("day"))
    )

    def merge_increment(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(increment_df.drop("last_key"))
            .groupBy("month", "day", "line", "status")
            .agg(
                F.sum("records").alias("records"),
                F.sum("delay_total").alias("delay_total"),
                F.max("delay_max").alias("delay_max"),
            )
        )

    max_key_by_month = dict(
        increment_df.groupBy(F.col("month").cast("string"))
        .agg(F.max("last_key"))
        .collect()
    )
    if max_key_by_month:
        update_partitions(
            spark,
            target,
            "month",
            list(max_key_by_month),
            merge_increment,
            {SUMMARY_MARK_PROPERTY: str(max(max_key_by_month.values()))},
        )
    return catalog_scan(spark, target).drop("month")


def unify_status_sources(
    spark: SparkSession,
    archive: Source,
    snapshot: Source,
    increments: Source,
    landed: Source,
    target: str,
) -> DataFrame:
    """Overwrite the target with a deduplicated timeline of the observations in all four sources, and return it.

    Rows without a valid timestamp are dropped. Quotes are removed and ``N/A`` becomes null before deduplication.
    Each row has its occurrence count in ``copies`` and the sources that contain it in ``sources``.
    """
    sources = {
        "status_archive": (archive, F.col("timestamp").cast("timestamp_ntz")),
        "status_increments": (increments, parse_year_first("timestamp")),
        "status_records": (landed, parse_day_first("timedetails")),
        "status_snapshot": (snapshot, parse_day_first("timestamp")),
    }
    source_dfs = (
        add_valid_timestamp(
            read_source(spark, source), "observed_at", timestamp
        ).select("observed_at", *DESCRIPTION_COLUMNS, F.lit(1 << bit).alias("_source"))
        for bit, (source, timestamp) in enumerate(sources.values())
    )
    source_names = concat_matching_labels(
        {
            name: F.bit_get("_sources", F.lit(bit)) == 1
            for bit, name in enumerate(sources)
        }
    )
    timeline_df = (
        sentinel_to_null(without_quotes(reduce(DataFrame.union, source_dfs)))
        .groupBy("observed_at", *DESCRIPTION_COLUMNS)
        .agg(F.count("*").alias("copies"), F.bit_or("_source").alias("_sources"))
        .withColumn("sources", source_names)
        .drop("_sources")
    )
    table_overwrite(timeline_df, target)
    return catalog_scan(spark, target)


def failed_validation_rules() -> Column:
    """Return the comma-separated names of the validation rules a landed record fails, or an empty string if valid."""
    timestamp = parse_day_first("timedetails")
    return concat_matching_labels(
        {
            "bad_time": timestamp.isNull(),
            "future_time": timestamp > F.col("landed_at"),
            "no_line": ~is_present("line"),
            "no_status": ~is_present("status"),
            "no_route": F.col("route").isNull(),
            "bad_delay": unquoted_value("delay_time").isNotNull()
            & delay_minutes("delay_time").isNull(),
        }
    )


def validate_status_records(
    spark: SparkSession, source: Source, target: str, quarantine: str
) -> DataFrame:
    """Overwrite the target with valid landed records and the quarantine table with invalid ones, and return the latter.

    Quarantined rows are unchanged except for an added ``failed`` column from ``failed_validation_rules``.
    """
    validated_df = with_column_no_pushdown(
        read_source(spark, source), "failed", failed_validation_rules()
    )
    table_overwrite(validated_df.filter(F.col("failed") == "").drop("failed"), target)
    table_overwrite(validated_df.filter(F.col("failed") != ""), quarantine)
    return catalog_scan(spark, quarantine)
