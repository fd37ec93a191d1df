"""Read and write warehouse tables in the Spark catalog, named ``database.table`` or by an unqualified name.

These tables are not transactional, so a table, or a subset of its partitions, is replaced in three steps. First, the
new rows are staged in the shared directory. Next, one atomic catalog update records their path in a table property (the
pending marker), which commits the write. Finally, the rows are copied in and the marker is cleared. Until then,
``catalog_scan`` reads them from the staging path, and the next writer finishes the copy first. A table that needs a new
definition is dropped in favour of an empty staging table that carries the marker and serves reads until it is renamed.

An atomic append records the name prefix of its files instead. While that marker is set, ``catalog_scan`` skips those
files, and the next writer rolls back their rows first.
"""

import json
import logging
import re
import secrets
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from linepulse.operators.columns import named, project_columns
from linepulse.scratch import staged_copy

PROPERTY_PREFIX = "linepulse."
PENDING_REPLACEMENT_PROPERTY = "linepulse.open_replacement"
PENDING_LOAD_PROPERTY = "linepulse.open_load"
STAGING_SUFFIX = "__successor"

_SESSION_LOCKS = WeakKeyDictionary()

log = logging.getLogger(__name__)


def quote_table_name(table: str, suffix: str = "") -> str:
    """Quote a table name for SQL, appending ``suffix`` to its last part if given."""
    parts = [
        quoted or unquoted
        for quoted, unquoted in re.findall(r"`((?:[^`]|``)+)`|([^.`]+)", table)
    ]
    return f"`{'`.`'.join(parts)}{suffix}`"


def qualified_table_name(spark: SparkSession, table: str) -> str:
    """Return an existing table's database-qualified name, which resolves regardless of the current database."""
    metadata = spark.catalog.getTable(table)
    return ".".join([*metadata.namespace, metadata.name])


def _resolve_table_name(spark: SparkSession, table: str) -> str | None:
    return next(
        filter(
            spark.catalog.tableExists, (table, quote_table_name(table, STAGING_SUFFIX))
        ),
        None,
    )


def _relation_type(spark: SparkSession, table: str) -> str:
    return (
        "VIEW"
        if spark.catalog.getTable(table).tableType in ("VIEW", "TEMPORARY")
        else "TABLE"
    )


def _drop_relation(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP {_relation_type(spark, table)} {quote_table_name(table)}")


def _rename_relation(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(
        f"ALTER {_relation_type(spark, table)} {quote_table_name(table)} RENAME TO {quote_table_name(name)}"
    )


def _create_table(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    partition_cols: Sequence[str],
    marker: str = "",
) -> None:
    if isinstance(schema, StructType):
        schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        ).toDDL()
    partition_clause = "".join(f"PARTITIONED BY (`{name}`) " for name in partition_cols)
    properties_clause = (
        f"TBLPROPERTIES ('{PENDING_REPLACEMENT_PROPERTY}' = :note)" if marker else ""
    )
    definition = f"({schema}) USING parquet {partition_clause}{properties_clause}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} {definition}",
        {"note": marker},
    )


@dataclass(frozen=True)
class _Replacement:
    """A pending overwrite of a table partitioned by ``partitions`` with the rows staged at ``path`` (empty if None).

    If ``column`` is set, only the partitions present in the staged rows and those in ``emptied`` are overwritten.
    ``properties`` are set on the table once the copy completes.
    """

    path: str | None
    partitions: Sequence[str] = ()
    column: str | None = None
    emptied: Sequence[str] = ()
    properties: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, marker: str) -> "_Replacement":
        return cls(**json.loads(marker))

    def note(self) -> str:
        return json.dumps(asdict(self))

    def staged_rows(self, table_df: DataFrame) -> DataFrame:
        return table_df.sparkSession.read.schema(table_df.schema).parquet(
            *([self.path] if self.path else [])
        )

    def applied_to(self, table_df: DataFrame) -> DataFrame:
        """Return the table's contents after the replacement, regardless of the copy's progress."""
        staged_df = self.staged_rows(table_df)
        if self.column is None:
            return staged_df
        is_replaced = partition_filter(
            self.column, [*partition_values(staged_df, self.column), *self.emptied]
        )
        return table_df.filter(~is_replaced.eqNullSafe(True)).union(staged_df)

    def copy_into(self, spark: SparkSession, table: str) -> None:
        """Copy the staged rows into the table and clear the pending marker. Idempotent."""
        staged_df = self.staged_rows(spark.table(table))
        if self.column is None:
            _overwrite_rows(staged_df, table, self.partitions)
        else:
            overwrite_partitions(staged_df, table, self.column, self.emptied)
        set_table_properties(
            spark, table, {**self.properties, PENDING_REPLACEMENT_PROPERTY: ""}
        )


def _has_file_prefix(df: DataFrame, prefix: str) -> Column:
    """Match rows whose file name starts with ``prefix``. Spark prunes files by it, except in Hive-only formats."""
    try:
        file_name = df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        file_name = F.substring_index(F.input_file_name(), "/", -1)
    return file_name.startswith(prefix)


def _rollback_load(spark: SparkSession, table: str, prefix: str) -> None:
    """Roll back an interrupted atomic append by rewriting the partitions it published rows to."""
    if partition_cols := partition_columns(spark, table):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    properties = {PENDING_LOAD_PROPERTY: ""}
    pending_df = df.filter(_has_file_prefix(df, prefix))
    committed_df = df.filter(~_has_file_prefix(df, prefix))
    if pending_df.isEmpty():
        set_table_properties(spark, table, properties)
        return
    log.warning("Taking the rows of a stopped append out of %s", table)
    if len(partition_cols) == 1 and None not in (
        affected := partition_values(pending_df, partition_cols[0])
    ):
        rewrite_table(
            committed_df.filter(partition_filter(partition_cols[0], affected)),
            table,
            properties,
            partition_cols[0],
            affected,
        )
    else:
        rewrite_table(committed_df, table, properties)


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table exists, even if only as a staging table that has not been renamed yet."""
    return _resolve_table_name(spark, table) is not None


def catalog_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a whole table with a refreshed file listing, never exposing a partial replacement or atomic append."""
    resolved_name = _resolve_table_name(spark, table) or table
    spark.catalog.refreshTable(resolved_name)
    df = spark.table(resolved_name)
    properties = _get_table_properties(spark, resolved_name)
    if prefix := properties.get(PENDING_LOAD_PROPERTY):
        df = df.filter(~_has_file_prefix(df, prefix))
    if marker := properties.get(PENDING_REPLACEMENT_PROPERTY):
        df = _Replacement.of(marker).applied_to(df)
    return df


def recover_table(spark: SparkSession, table: str) -> bool:
    """Complete a pending replacement or roll back an interrupted atomic append. Return whether the table exists."""
    resolved_name = _resolve_table_name(spark, table)
    if resolved_name is None:
        return False
    if resolved_name != table:
        _rename_relation(spark, resolved_name, table)
    properties = _get_table_properties(spark, table)
    if marker := properties.get(PENDING_REPLACEMENT_PROPERTY):
        log.info("Copying the staged rows into %s", table)
        _Replacement.of(marker).copy_into(spark, table)
    elif prefix := properties.get(PENDING_LOAD_PROPERTY):
        _rollback_load(spark, table, prefix)
    return True


def create_if_missing(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    partition_by: str | None = None,
) -> None:
    """Create an empty Parquet table if it is missing; otherwise recover it from any interrupted write."""
    if not recover_table(spark, table):
        _create_table(spark, table, schema, [partition_by] if partition_by else [])


def partition_columns(spark: SparkSession, table: str) -> Sequence[str]:
    """Return the names of a table's partition columns."""
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


def partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct values of a partition column as strings. The partition count bounds the result size."""
    return [
        row[0] for row in df.select(F.col(column).cast("string")).distinct().collect()
    ]


def partition_filter(column: str, values: Sequence[str | None]) -> Column:
    """Build a partition-pruning predicate for values returned by ``partition_values``."""
    predicate = (
        F.col(column)
        .cast("string")
        .isin([value for value in values if value is not None])
    )
    return predicate | F.col(column).isNull() if None in values else predicate


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits large partitions."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def table_overwrite(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Create a table, or overwrite its rows and schema. ``df`` may read from the same table.

    The write is atomic: a failure or interruption leaves either all old rows or all new rows, and a new table reads as
    empty until it is complete. An unpartitioned table with an unchanged schema keeps its definition; any other is
    recreated as Parquet. State that other jobs keep in table properties, such as a high-water mark, is discarded along
    with the old rows.
    """
    spark = df.sparkSession
    partition_cols = [partition_by] if partition_by else []
    resolved_name = _resolve_table_name(spark, table)
    if resolved_name is None:
        _create_table(
            spark,
            table,
            df.schema,
            partition_cols,
            _Replacement(None, partition_cols).note(),
        )
        _overwrite_rows(df, table, partition_cols)
        set_table_properties(spark, table, {PENDING_REPLACEMENT_PROPERTY: ""})
        return
    if _relation_type(spark, resolved_name) == "VIEW":
        raise ValueError(f"{table} is a view, whose rows cannot be replaced.")
    with staged_copy(df) as path:
        marker = _Replacement(path, partition_cols).note()
        if resolved_name != table:
            _rename_relation(spark, resolved_name, table)
        _drop_relation(spark, quote_table_name(table, STAGING_SUFFIX))
        table_cols = [
            (column.name, column.dataType, column.isPartition)
            for column in spark.catalog.listColumns(table)
        ]
        if not partition_cols and table_cols == [
            (*column, False) for column in df.dtypes
        ]:
            cleared_props = {
                key: ""
                for key in _get_table_properties(spark, table)
                if key.startswith(PROPERTY_PREFIX)
            }
            set_table_properties(
                spark, table, cleared_props | {PENDING_REPLACEMENT_PROPERTY: marker}
            )
        else:
            _create_table(
                spark,
                quote_table_name(table, STAGING_SUFFIX),
                df.schema,
                partition_cols,
                marker,
            )
            _drop_relation(spark, table)
        recover_table(spark, table)


def rewrite_table(
    df: DataFrame,
    table: str,
    properties: Mapping[str, str],
    column: str | None = None,
    affected_partitions: Sequence[str | None] = (),
) -> None:
    """Overwrite a whole table, or only the ``affected_partitions`` of ``column``, keeping the table definition.

    ``df`` may read from the table, which must have no pending replacement. ``properties`` are set after the copy.
    """
    spark = df.sparkSession
    table_df = spark.table(table)
    with staged_copy(
        df.select(*(named(name).cast(dtype) for name, dtype in table_df.dtypes))
    ) as path:
        staged_values = (
            partition_values(spark.read.schema(table_df.schema).parquet(path), column)
            if column
            else ()
        )
        if not set(staged_values) <= set(affected_partitions):
            raise ValueError(
                f"The new rows of {table} fall in partitions that were not read, and would replace them."
            )
        unstaged = list(set(affected_partitions) - set(staged_values))
        to_truncate = (
            partition_values(
                table_df.filter(partition_filter(column, unstaged)), column
            )
            if unstaged
            else []
        )
        if None in to_truncate:
            raise ValueError(
                f"Spark cannot empty the partition of {table} in which {column} is null."
            )
        partition_cols = [column] if column else partition_columns(spark, table)
        replacement = _Replacement(
            path, partition_cols, column, to_truncate, dict(properties)
        )
        set_table_properties(
            spark, table, {PENDING_REPLACEMENT_PROPERTY: replacement.note()}
        )
        replacement.copy_into(spark, table)


def create_or_alter_view(spark: SparkSession, view: str, table: str) -> None:
    """Point ``view`` at a table. An existing table with the view's name is kept as ``<view>_before_<random hex>``.

    An existing view is altered rather than replaced, because Spark would drop it first.
    """
    query = f"SELECT * FROM {quote_table_name(table)}"
    if not recover_table(spark, view):
        spark.sql(f"CREATE VIEW {quote_table_name(view)} AS {query}")
    elif _relation_type(spark, view) == "VIEW":
        spark.sql(f"ALTER VIEW {quote_table_name(view)} AS {query}")
    else:
        _drop_relation(spark, quote_table_name(view, STAGING_SUFFIX))
        spark.sql(f"CREATE VIEW {quote_table_name(view, STAGING_SUFFIX)} AS {query}")
        _rename_relation(
            spark, view, quote_table_name(view, f"_before_{secrets.token_hex(6)}")
        )
        recover_table(spark, view)


def _overwrite_rows(df: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Overwrite all rows of an existing table, keeping its schema and properties."""
    with (
        _partition_overwrite_mode(df.sparkSession, "static")
        if partition_cols
        else nullcontext()
    ):
        rebalance_for_write(
            select_table_columns(df, table), partition_cols
        ).write.insertInto(table, overwrite=True)


def overwrite_partitions(
    df: DataFrame, table: str, column: str, partitions_to_truncate: Sequence[str] = ()
) -> None:
    """Overwrite the partitions present in ``df`` and empty ``partitions_to_truncate``, leaving the rest unchanged."""
    spark = df.sparkSession
    aligned_df = select_table_columns(df, table)
    with _partition_overwrite_mode(spark, "dynamic"):
        rebalance_for_write(aligned_df, [column]).write.insertInto(
            table, overwrite=True
        )
    for value in partitions_to_truncate:
        truncate_sql = f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION (`{column}` = :value) SELECT * FROM {{nothing}}"
        with _partition_overwrite_mode(spark, "static"):
            spark.sql(
                truncate_sql,
                {"table": table, "value": value},
                nothing=aligned_df.drop(column).limit(0),
            )


def _append_isolated(df: DataFrame, table: str) -> None:
    """Append under a random application attempt ID.

    Hadoop commits every completed task file in the temporary directory for the write's attempt ID, including files
    left by a previously killed job.
    """
    with _temporary_conf(
        df.sparkSession,
        "mapreduce.job.application.attempt.id",
        str(secrets.randbelow(2**31)),
    ):
        df.write.insertInto(table)


def table_insert_by_position(df: DataFrame, table: str) -> None:
    """Append to an existing table by column position. Names are ignored, so order the columns first."""
    recover_table(df.sparkSession, table)
    _append_isolated(df, table)


def _align_by_name(df: DataFrame, table: str) -> DataFrame:
    spark = df.sparkSession
    create_if_missing(spark, table, df.schema)
    extra_cols = {name.lower() for name in df.columns} - {
        name.lower() for name in spark.table(table).columns
    }
    if extra_cols:
        raise ValueError(
            f"Table {table} has no column {', '.join(sorted(extra_cols))}."
        )
    return select_table_columns(df, table)


def table_append_by_name(df: DataFrame, table: str) -> None:
    """Append to a table of any format by column name, creating it if it is missing. The columns must match."""
    _append_isolated(_align_by_name(df, table), table)


def table_append_atomically(
    df: DataFrame, table: str, properties: Mapping[str, str] | None = None
) -> None:
    """Like ``table_append_by_name``, but a failed or interrupted write adds no rows, so no deduplication key is needed.

    Rows are written once and the table is not read. Only an interruption while Spark commits the files requires a
    rewrite. ``properties`` are set atomically with the append.
    """
    spark = df.sparkSession
    aligned_df = _align_by_name(df, table)
    prefix = f"part-{secrets.token_hex(8)}"
    set_table_properties(spark, table, {PENDING_LOAD_PROPERTY: prefix})
    with _temporary_conf(spark, "mapreduce.output.basename", prefix):
        _append_isolated(aligned_df, table)
    set_table_properties(
        spark, table, {**(properties or {}), PENDING_LOAD_PROPERTY: ""}
    )


def select_table_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns from ``df`` in table order. Raise if the table or a column is missing."""
    return project_columns(df, df.sparkSession.table(table).columns)


def _get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table}).collect()
    )


def get_table_property(spark: SparkSession, table: str, name: str) -> str | None:
    """Return the value of a table property, or None if it is unset or empty."""
    return _get_table_properties(spark, table).get(name) or None


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set multiple table properties in one atomic catalog update."""
    assignments, params = [], {"table": table}
    for i, (name, value) in enumerate(properties.items()):
        assignments.append(f":name{i} = :value{i}")
        params |= {f"name{i}": name, f"value{i}": value}
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ({', '.join(assignments)})",
        params,
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config for the duration of a write, because ``insertInto`` ignores writer options.

    A per-session lock serializes threads, since writing under another thread's config could delete or duplicate rows.
    """
    with _SESSION_LOCKS.setdefault(spark, threading.RLock()):
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def _partition_overwrite_mode(
    spark: SparkSession, mode: str
) -> AbstractContextManager[None]:
    return _temporary_conf(spark, "spark.sql.sources.partitionOverwriteMode", mode)
