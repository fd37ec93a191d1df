"""Write-audit-publish loads: a version is audited before it becomes visible, so bad data never replaces good data."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.cleaning import TimeParser, clean_source_rows
from linepulse.functions.times import parse_day_first
from linepulse.sources.catalog import (
    catalog_scan,
    create_or_alter_view,
    quote_table_name,
    table_exists,
    table_overwrite,
)
from linepulse.sources.inputs import Source, create_literal_df, read_source
from linepulse.sources.jdbc import JdbcConnection, JdbcTable

MAX_INVALID_RATIO = 0.1
REPORT_SCHEMA = "source_rows bigint, bad_times bigint, published boolean, target_rows bigint, target_mark bigint, version string"

log = logging.getLogger(__name__)


def audit_and_publish(
    spark: SparkSession,
    source: Source,
    target: str,
    parse_time: TimeParser = parse_day_first,
    max_bad_share: float = MAX_INVALID_RATIO,
) -> DataFrame:
    """Load a source into a new ``version`` table, and publish that table if it passes the audit.

    A version passes if it is non-empty and its ratio of invalid timestamps is at most ``max_bad_share``. ``target``
    is a view that is switched to the new version in one catalog operation; until then readers see the previous
    version. If the target is still a table, it becomes the first superseded version. Rejected and superseded versions
    are kept for inspection, and the caller is responsible for dropping them. Returns a one-row report.
    """
    version_table = quote_table_name(target, f"_{uuid.uuid4().hex[:12]}")
    table_overwrite(
        clean_source_rows(read_source(spark, source, "uid"), parse_time), version_table
    )
    row_count, invalid_count = (
        catalog_scan(spark, version_table)
        .agg(F.count("*"), F.count_if(F.isnull("timestamp")))
        .collect()[0]
    )
    audit_passed = row_count > 0 and invalid_count / row_count <= max_bad_share
    if audit_passed:
        create_or_alter_view(spark, target, version_table)
    else:
        log.warning(
            "Refused %s: %s of its %s rows have no valid time",
            version_table,
            invalid_count,
            row_count,
        )
    target_stats = (0, None)
    if table_exists(spark, target):
        target_stats = (
            catalog_scan(spark, target)
            .agg(F.count("*"), F.max("uid").cast("bigint"))
            .collect()[0]
        )
    return create_literal_df(
        spark,
        [(row_count, invalid_count, audit_passed, *target_stats, version_table)],
        REPORT_SCHEMA,
    )


def publish_query(
    spark: SparkSession,
    connection: JdbcConnection,
    sql: str,
    target: str,
    parse_time: TimeParser = parse_day_first,
    max_bad_share: float = MAX_INVALID_RATIO,
) -> DataFrame:
    """Push a SQL query down to the database and pass its result to ``audit_and_publish``."""
    return audit_and_publish(
        spark,
        JdbcTable(connection, f"({sql}) result_rows"),
        target,
        parse_time,
        max_bad_share,
    )
