"""Archive curated records that are past their retention date to a cold table partitioned by month.

A move first sets a pending-move property on the cold table, then appends to it, and only then rewrites the active
table. A record is therefore always in at least one table, and can be in both only while that property is set.
"""

import json
import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.times import month_start, parse_day_first, timestamp_literal
from linepulse.operators.columns import project_columns
from linepulse.operators.joins import anti_join_new_rows
from linepulse.sources.catalog import (
    catalog_scan,
    rebalance_for_write,
    create_if_missing,
    qualified_table_name,
    partition_filter,
    partition_values,
    set_table_properties,
    table_append_by_name,
    table_exists,
    get_table_property,
)
from linepulse.sources.restartable import (
    MIN_MARK_PROPERTY,
    get_committed_mark,
    read_with_uncommitted,
    recover_and_read,
    replace_rows,
)

COLD_MONTH_COLUMN = "cold_month"
PENDING_MOVE_PROPERTY = "linepulse.open_move"
# Set on the active table; lists the cold tables its records have been archived to.
COLD_TABLES_PROPERTY = "linepulse.retired_to"

log = logging.getLogger(__name__)


def _record_time() -> Column:
    return F.coalesce(parse_day_first("timedetails"), F.col("ingestion_timestamp"))


def _with_archive_columns(df: DataFrame, run: int) -> DataFrame:
    return df.withColumns(
        {
            "retired_in": F.lit(run).cast("int"),
            COLD_MONTH_COLUMN: month_start(_record_time()),
        }
    )


def _get_cold_tables(spark: SparkSession, active: str) -> list[str]:
    return json.loads(get_table_property(spark, active, COLD_TABLES_PROPERTY) or "[]")


def _move_to_cold_table(
    spark: SparkSession, active: str, cold: str, move_spec: dict, resumed: bool
) -> None:
    is_expired = _record_time() < timestamp_literal(
        datetime.fromisoformat(move_spec["cutoff"])
    )
    active_df = recover_and_read(spark, active)
    should_archive = (
        is_expired & (F.col("record_id") <= move_spec["mark"])
    ).eqNullSafe(True)
    expired_df = _with_archive_columns(
        active_df.filter(should_archive), move_spec["run"]
    )
    if months := partition_values(expired_df, COLD_MONTH_COLUMN):
        set_table_properties(
            spark, cold, {PENDING_MOVE_PROPERTY: json.dumps(move_spec)}
        )
        if resumed:
            archived_df = read_with_uncommitted(spark, cold).filter(
                partition_filter(COLD_MONTH_COLUMN, months)
            )
            expired_df = anti_join_new_rows(
                expired_df, archived_df, ["record_id"], null_safe=False
            )
        table_append_by_name(rebalance_for_write(expired_df, [COLD_MONTH_COLUMN]), cold)
        properties = {
            MIN_MARK_PROPERTY: move_spec["mark"],
            COLD_TABLES_PROPERTY: sorted(
                {*_get_cold_tables(spark, active), qualified_table_name(spark, cold)}
            ),
        }
        replace_rows(
            active_df.filter(~should_archive),
            active,
            {name: json.dumps(value) for name, value in properties.items()},
        )
    set_table_properties(spark, cold, {PENDING_MOVE_PROPERTY: ""})


def retire_old_records(
    spark: SparkSession, active: str, cold: str, cutoff: datetime, run: int
) -> DataFrame:
    """Move active records older than ``cutoff`` to the cold table, and return the result of ``read_all_records``.

    A record's timestamp is its ``timedetails``, or its ingestion timestamp if that is invalid. Archived records get
    the ``run`` number as ``retired_in`` and the first day of their month as ``cold_month``. The next run completes an
    interrupted one using the original run number and cutoff. Archived record IDs are never reused, and curation
    deduplicates against archived records for as long as they remain in the cold table.
    """
    create_if_missing(
        spark,
        cold,
        _with_archive_columns(recover_and_read(spark, active), run).schema,
        partition_by=COLD_MONTH_COLUMN,
    )
    if pending_move := get_table_property(spark, cold, PENDING_MOVE_PROPERTY):
        log.warning("Completing a stopped move from %s to %s", active, cold)
        _move_to_cold_table(spark, active, cold, json.loads(pending_move), resumed=True)
    # Rows that an interrupted curation left above the high-water mark stay in the active table, where its restart expects them.
    move_spec = {
        "cutoff": cutoff.isoformat(),
        "run": run,
        "mark": get_committed_mark(spark, active, "record_id"),
    }
    _move_to_cold_table(spark, active, cold, move_spec, resumed=False)
    return read_all_records(spark, active, cold)


def union_archived_records(
    df: DataFrame, active: str, batch_df: DataFrame | None = None
) -> DataFrame:
    """Union ``df`` with the active table's archived records, pruned to the months in ``batch_df`` if it is given.

    A record without a valid timestamp is partitioned by its ingestion month, which could be any month, so nothing is
    pruned if ``batch_df`` contains one.
    """
    spark = df.sparkSession
    for cold_table in _get_cold_tables(spark, active):
        if table_exists(spark, cold_table):
            archived_df = catalog_scan(spark, cold_table)
            if batch_df is not None:
                months = partition_values(
                    batch_df.select(
                        month_start(parse_day_first("timedetails")).alias(
                            COLD_MONTH_COLUMN
                        )
                    ),
                    COLD_MONTH_COLUMN,
                )
                archived_df = (
                    archived_df
                    if None in months
                    else archived_df.filter(partition_filter(COLD_MONTH_COLUMN, months))
                )
            df = df.unionByName(project_columns(archived_df, df.columns))
    return df


def read_all_records(spark: SparkSession, active: str, cold: str) -> DataFrame:
    """Return every active and archived record exactly once, even after an interrupted move."""
    active_df = recover_and_read(spark, active)
    archived_df = catalog_scan(spark, cold)
    if get_table_property(spark, cold, PENDING_MOVE_PROPERTY):
        archived_df = anti_join_new_rows(
            archived_df, active_df, ["record_id"], null_safe=False
        )
    return active_df.unionByName(archived_df, allowMissingColumns=True)
