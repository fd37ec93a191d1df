"""Test how Spark executes the jobs: pushdown, pruning, shuffle size and skew from hot keys."""

import re

import pytest
from pyspark.sql import functions as F

from linepulse.plans import curation
from linepulse.reports import delays, disruptions, feed
from linepulse.sources.catalog import partition_filter, table_overwrite
from linepulse.sources.inputs import dataset_path, read_dataset, read_key_range
from tests.support import column, settings

ROWS = 4000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_water_mark_filter_is_pushed_down_to_parquet_scan(spark, small_data):
    df = read_key_range(
        spark, dataset_path(small_data, "status_increments"), "uid", 2200, 2300
    )
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "GreaterThan(uid,2200), LessThanOrEqual(uid,2300)" in scan.metadata().apply(
        "PushedFilters"
    )


def test_partition_filter_prunes_partitions(spark, workspace):
    table_overwrite(
        spark.range(5).withColumn("day", F.date_from_unix_date("id")),
        workspace.table("t"),
        "day",
    )
    filtered_df = spark.table(workspace.table("t")).filter(
        partition_filter("day", ["1970-01-02", None])
    )
    scan = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.selectedPartitions().partitionCount() == 1


def test_report_prunes_columns_and_parses_timestamps_once(spark, small_data):
    report_df = disruptions.status_rollup(
        read_dataset(spark, small_data, "status_records")
    )
    assert (
        "ReadSchema: struct<timedetails:string,line:string,status:string>"
        in get_executed_plan(report_df)
    )
    assert (
        report_df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    )


@pytest.mark.parametrize(
    "report", [disruptions.top_reasons_per_line, delays.worst_routes_monthly]
)
def test_top_n_reports_apply_limit_before_shuffle(spark, small_data, report):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(report(read_dataset(spark, small_data, "status_records"))),
    )


def get_max_partition_size(df):
    return max(
        column(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count(),
            "count",
        )
    )


def test_window_over_single_line_and_timestamp_avoids_skew(spark, fragmented):
    messages_df = spark.range(ROWS).select(
        F.col("id").alias("message_id"),
        F.lit("Hot").alias("line"),
        F.array((F.col("id") % 2).cast("string")).alias("linestatus"),
        F.lit("2025-01-01T00:00:00Z").alias("timedetails"),
    )
    assert (
        get_max_partition_size(
            feed._with_next_message(feed.extract_status_messages(messages_df), "status")
        )
        < ROWS / 3
    )
    assert sorted(column(feed.line_status_periods(messages_df), "period_no")) == list(
        range(1, ROWS + 1)
    )


def test_curation_of_duplicate_records_avoids_skew(
    spark, fragmented, workspace, monkeypatch
):
    monkeypatch.setattr("linepulse.operators.copies.PIECE_ROWS", 50)
    column_names = ("timedetails", "line", "status", "reason", "delay_time", "route")
    appended_df = curation.curate_records(
        spark,
        spark.range(ROWS).select(*(F.lit("same").alias(name) for name in column_names)),
        workspace.table("curated"),
    )
    assert sorted(column(appended_df, "record_id")) == list(range(1, ROWS + 1))
    assert (
        max(column(appended_df.groupBy("_metadata.file_name").count(), "count"))
        < ROWS / 3
    )


def get_shuffle_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        get_shuffle_bytes(children.apply(index)) for index in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_curation_does_not_shuffle_repeated_strings_per_record(
    spark, workspace, monkeypatch
):
    row_count = 40_000
    original_expand_copies = curation.expand_copies
    shuffle_bytes = []

    def spy_expand_copies(counts_df):
        result = original_expand_copies(counts_df)
        shuffle_bytes.append(
            get_shuffle_bytes(counts_df._jdf.queryExecution().executedPlan())
        )
        return result

    def make_string_column(cardinality):
        return F.md5(F.pmod(F.hash("id"), F.lit(cardinality)).cast("string"))

    constant_cols = (
        F.lit("N/A").alias(name) for name in ("status", "reason", "delay_time")
    )
    records_df = spark.range(row_count, numPartitions=2).select(
        F.col("id").cast("string").alias("timedetails"),
        make_string_column(250).alias("line"),
        make_string_column(500).alias("route"),
        *constant_cols,
    )
    monkeypatch.setattr(curation, "expand_copies", spy_expand_copies)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        appended_counts = [
            curation.curate_records(
                spark, records_df, workspace.table("curated")
            ).count()
            for _ in range(2)
        ]
    assert appended_counts == [row_count, 0]
    assert (
        0 < shuffle_bytes[0] < 40 * row_count
        and 0 < shuffle_bytes[1] < 40 * 2 * row_count
    )
