"""Restartable writes to plain Parquet or Hive tables, safe to interrupt at any point and rerun.

These tables are not transactional, so an interrupted write can leave partial output. Each write therefore first
records a pending marker in a table property, which the catalog updates atomically, and clears it on success.
A run that finds a marker completes that write before anything else. Assumes a single writer per table.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators.marks import get_high_water_mark, filter_above_mark
from linepulse.sources.catalog import (
    catalog_scan,
    partition_filter,
    partition_columns,
    rewrite_table,
    set_table_properties,
    recover_table,
    get_table_property,
)

PENDING_APPEND_PROPERTY = "linepulse.open_append"
PENDING_INSERT_PROPERTY = "linepulse.open_insert"
# Set by jobs that delete rows, so that the high-water mark never decreases and deleted keys are not reused.
MIN_MARK_PROPERTY = "linepulse.lowest_mark"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendState:
    """The starting state of an append: the committed high-water mark and any uncommitted rows above it."""

    mark: int | None
    leftovers: DataFrame | None = None


def read_with_uncommitted(spark: SparkSession, table: str) -> DataFrame:
    """Read a table including an interrupted append's rows, even in partitions not yet registered in the catalog."""
    recover_table(spark, table)
    if partition_columns(spark, table):
        spark.catalog.recoverPartitions(table)
    return catalog_scan(spark, table)


def get_committed_mark(
    spark: SparkSession, table: str, key: str, reached: int | None = None
) -> int | None:
    """Return the largest committed key. Pass an already loaded mark as ``reached`` to skip scanning keys below it."""
    table_df = recover_and_read(spark, table)
    marker = get_table_property(spark, table, PENDING_APPEND_PROPERTY)
    return (
        _get_max_key(table_df, table, key, reached)
        if marker is None
        else json.loads(marker)
    )


def _get_max_key(
    table_df: DataFrame, table: str, key: str, reached: int | None
) -> int | None:
    min_mark = json.loads(
        get_table_property(table_df.sparkSession, table, MIN_MARK_PROPERTY) or "null"
    )
    scanned_mark = get_high_water_mark(filter_above_mark(table_df, key, reached), key)
    return max(
        (mark for mark in (min_mark, reached, scanned_mark) if mark is not None),
        default=None,
    )


@contextmanager
def guarded_append(
    spark: SparkSession,
    table: str,
    key: str,
    reached: int | None = None,
    up_to: int | None = None,
) -> Iterator[AppendState]:
    """Guard an incremental append of rows above the table's high-water mark, optionally bounded by ``up_to``.

    After an interruption, the largest key may exceed keys that were never written, so the mark stays at its recorded
    value until the block succeeds. Pass an already loaded mark as ``reached`` to skip scanning keys below it.
    """
    table_df = recover_and_read(spark, table)
    marker = get_table_property(spark, table, PENDING_APPEND_PROPERTY)
    if marker is None:
        state = AppendState(_get_max_key(table_df, table, key, reached))
        set_table_properties(
            spark, table, {PENDING_APPEND_PROPERTY: json.dumps(state.mark)}
        )
    else:
        mark = json.loads(marker)
        log.warning("Resuming a stopped append to %s above %s = %s", table, key, mark)
        state = AppendState(
            mark, filter_above_mark(read_with_uncommitted(spark, table), key, mark)
        )
    yield state
    # An interrupted append may have written rows above ``up_to``, leaving key gaps that still need to be filled.
    has_gaps = (
        marker
        and up_to is not None
        and not filter_above_mark(state.leftovers, key, up_to).isEmpty()
    )
    set_table_properties(
        spark, table, {PENDING_APPEND_PROPERTY: json.dumps(up_to) if has_gaps else ""}
    )


@contextmanager
def guarded_insert(spark: SparkSession, table: str) -> Iterator[DataFrame]:
    """Guard an insert of rows missing from a table. Yield all existing rows, including an interrupted attempt's."""
    interrupted = get_table_property(spark, table, PENDING_INSERT_PROPERTY)
    set_table_properties(spark, table, {PENDING_INSERT_PROPERTY: "true"})
    yield (
        read_with_uncommitted(spark, table)
        if interrupted
        else recover_and_read(spark, table)
    )
    set_table_properties(spark, table, {PENDING_INSERT_PROPERTY: ""})


def recover_and_read(spark: SparkSession, table: str) -> DataFrame:
    """Read a table after completing any interrupted replacement or rewrite."""
    recover_table(spark, table)
    return catalog_scan(spark, table)


def replace_rows(
    df: DataFrame, table: str, properties: Mapping[str, str] | None = None
) -> None:
    """Atomically replace a table's rows and set ``properties``. ``df`` may derive from ``recover_and_read`` on it."""
    rewrite_table(df, table, properties or {})


def update_partitions(
    spark: SparkSession,
    table: str,
    column: str,
    partitions: Sequence[str | None],
    transform: Callable[[DataFrame], DataFrame],
    properties: Mapping[str, str] | None = None,
) -> None:
    """Overwrite ``partitions`` with the result of applying ``transform`` to their rows, leaving other files unchanged.

    ``partitions`` comes from ``partition_values``. A partition for which ``transform`` returns no rows is truncated.
    ``properties`` are set atomically with the update: after a restart, either both have taken effect or neither has.
    """
    table_df = recover_and_read(spark, table)
    if partitions:
        rewrite_table(
            transform(table_df.filter(partition_filter(column, partitions))),
            table,
            properties or {},
            column,
            partitions,
        )
    elif properties:
        set_table_properties(spark, table, properties)
