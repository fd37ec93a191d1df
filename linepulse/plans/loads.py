"""Load jobs from the source databases and the live feed into the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.cleaning import TimeParser, clean_source_rows, normalize_messages
from linepulse.functions.times import parse_day_first, parse_year_first
from linepulse.functions.values import bucket_index
from linepulse.operators.joins import (
    anti_join_new_rows,
    broadcast_if_small,
    find_changed_rows,
)
from linepulse.operators.ordering import with_row_number
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import (
    catalog_scan,
    create_if_missing,
    select_table_columns,
    partition_values,
    recover_table,
    table_append_atomically,
    table_append_by_name,
    table_insert_by_position,
    table_overwrite,
)
from linepulse.sources.inputs import Source, read_key_range, read_source
from linepulse.sources.restartable import (
    get_committed_mark,
    guarded_append,
    recover_and_read,
    replace_rows,
    update_partitions,
)

ROUNDS_SCHEMA = "load_round int, first_key bigint, last_key bigint"

log = logging.getLogger(__name__)


def full_load(
    spark: SparkSession,
    source: Source,
    target: str,
    parse_time: TimeParser = parse_day_first,
    key: str = "uid",
    keys_per_block: int | None = None,
) -> DataFrame:
    """Overwrite the target's data and schema with a cleaned snapshot of the source, and return the target.

    With ``keys_per_block`` the target is partitioned by key range, using a column such as ``uid_div_1000000``.
    The other loads preserve that partitioning, so an upsert rewrites only the partitions it changes. A failed or
    interrupted run leaves either the complete previous snapshot or the complete new one.
    """
    cleaned_df = clean_source_rows(read_source(spark, source, key), parse_time)
    block_column = f"{key}_div_{keys_per_block}" if keys_per_block else None
    table_overwrite(
        _with_block_column(cleaned_df, key, block_column), target, block_column
    )
    return catalog_scan(spark, target)


def append_load(
    spark: SparkSession,
    source: Source,
    target: str,
    parse_time: TimeParser = parse_day_first,
    key: str = "uid",
) -> DataFrame:
    """Clean the entire source, append it to an existing table, and return that table.

    Only the target's columns are kept. A failed or interrupted run adds no rows. The load is not idempotent:
    rerunning it after a successful run appends duplicates.
    """
    cleaned_df = clean_source_rows(read_source(spark, source, key), parse_time)
    recover_table(spark, target)
    table_append_atomically(select_table_columns(cleaned_df, target), target)
    return catalog_scan(spark, target)


def incremental_load(
    spark: SparkSession,
    source: Source,
    target: str,
    parse_time: TimeParser = parse_year_first,
    key: str = "uid",
) -> DataFrame:
    """Append the cleaned source rows above the target's high-water mark (its maximum key), and return the target.

    A missing or empty target receives all rows. The next run completes an interrupted load without gaps or
    duplicates. Updates and late commits at or below the mark are not picked up; use ``upsert_increments`` for those.
    """
    _ensure_target_table(spark, source, target, parse_time)
    _append_above_mark(spark, source, target, parse_time, key)
    return catalog_scan(spark, target)


def catch_up_load(
    spark: SparkSession,
    source: Source,
    target: str,
    ledger: str,
    round_rows: int,
    parse_time: TimeParser = parse_year_first,
    key: str = "uid",
) -> DataFrame:
    """Load a backlog incrementally in rounds of ``round_rows`` rows, until none remain above the high-water mark.

    Each round's key range is written to the ``ledger`` table before it is loaded, so a restart resumes at the
    first round that ends above the target's high-water mark. Returns the ledger.
    """
    if round_rows < 1:
        raise ValueError("A round must hold at least one row.")
    _ensure_target_table(spark, source, target, parse_time)
    create_if_missing(spark, ledger, ROUNDS_SCHEMA)
    high_water_mark = get_committed_mark(spark, target, key)
    while True:
        rounds = sorted(set(catalog_scan(spark, ledger).collect()))
        for load_round, _, last_key in rounds:
            if high_water_mark is None or last_key > high_water_mark:
                log.info(
                    "Loading round %s into %s, up to %s = %s",
                    load_round,
                    target,
                    key,
                    last_key,
                )
                _append_above_mark(
                    spark, source, target, parse_time, key, high_water_mark, last_key
                )
                high_water_mark = last_key
        backlog_df = (
            read_key_range(spark, source, key, high_water_mark).select(key).dropna()
        )
        if backlog_df.isEmpty():
            return catalog_scan(spark, ledger)
        round_offset = rounds[-1].load_round if rounds else 0
        table_insert_by_position(
            _plan_rounds(backlog_df, key, round_rows, round_offset), ledger
        )


def upsert_increments(
    spark: SparkSession,
    source: Source,
    target: str,
    parse_time: TimeParser = parse_year_first,
    key: str = "uid",
) -> DataFrame:
    """Upsert the cleaned source into the target by key: insert new keys and update changed rows.

    Rows are never deleted, and nothing is written if there are no changes. Returns the key and ``outcome``
    (``inserted`` or ``updated``) of each upserted row.
    """
    _ensure_target_table(spark, source, target, parse_time)
    existing_df = recover_and_read(spark, target)
    block_column = _find_block_column(existing_df, key)
    incoming_df = _with_block_column(
        clean_source_rows(read_source(spark, source, key), parse_time),
        key,
        block_column,
    )
    changes_df = checkpoint(find_changed_rows(incoming_df, existing_df, key))

    def apply_changes(rows: DataFrame) -> DataFrame:
        unchanged_df = rows.join(
            broadcast_if_small(changes_df.select(key)), key, "left_anti"
        )
        return unchanged_df.unionByName(changes_df.drop("changed_columns"))

    if block_column:
        update_partitions(
            spark,
            target,
            block_column,
            partition_values(changes_df, block_column),
            apply_changes,
        )
    elif not changes_df.isEmpty():
        replace_rows(apply_changes(existing_df), target)
    outcome = F.when(F.col("changed_columns").isNull(), "inserted").otherwise("updated")
    return changes_df.select(key, outcome.alias("outcome"))


def normalize_live_feed(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Overwrite the target with the normalized feed messages that have a valid timestamp, and return it.

    The status array is reduced to its first status as cleaned text, and the timestamp is formatted as
    ``dd/MM/yyyy HH:mm:ss`` in UTC. All other columns pass through. A failed or interrupted run leaves either the
    complete previous table or the complete new one.
    """
    table_overwrite(normalize_messages(read_source(spark, source)), target)
    return catalog_scan(spark, target)


def _find_block_column(table: DataFrame, key: str) -> str | None:
    return next(
        (name for name in table.columns if name.startswith(f"{key}_div_")), None
    )


def _with_block_column(rows: DataFrame, key: str, block: str | None) -> DataFrame:
    return (
        rows.withColumn(block, bucket_index(key, int(block.rpartition("_")[2])))
        if block
        else rows
    )


def _ensure_target_table(
    spark: SparkSession, source: Source, target: str, parse_time: TimeParser
) -> None:
    if not recover_table(spark, target):
        create_if_missing(
            spark,
            target,
            clean_source_rows(read_source(spark, source), parse_time).schema,
        )


def _append_above_mark(
    spark: SparkSession,
    source: Source,
    target: str,
    parse_time: TimeParser,
    key: str,
    reached: int | None = None,
    up_to: int | None = None,
) -> None:
    with guarded_append(spark, target, key, reached, up_to) as append_state:
        pending_df = read_key_range(spark, source, key, append_state.mark, up_to)
        if append_state.leftovers is not None:
            pending_df = anti_join_new_rows(
                pending_df, append_state.leftovers, [key], null_safe=False
            )
        if not pending_df.isEmpty():
            block_column = _find_block_column(spark.table(target), key)
            table_append_by_name(
                _with_block_column(
                    clean_source_rows(pending_df, parse_time), key, block_column
                ),
                target,
            )


def _plan_rounds(
    backlog_df: DataFrame, key: str, round_rows: int, round_offset: int
) -> DataFrame:
    """Return each round's key range. The result is small, so it is coalesced to one file to be written atomically."""
    load_round = bucket_index(F.col("_position") - 1, round_rows) + round_offset + 1
    return (
        with_row_number(backlog_df, [key], "_position")
        .groupBy(load_round.cast("int").alias("load_round"))
        .agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"))
        .coalesce(1)
    )
