"""Read and write relational database tables in parallel over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from linepulse.operators.marks import filter_key_range

STAGING_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcConnection:
    """Database connection settings. The URL and password may contain secrets and are excluded from ``repr``."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver_class: str | None = None
    max_connections: int = 8
    fetch_size: int = 10_000

    def credentials(self) -> dict[str, str]:
        """Return the user and password, omitting any that are unset."""
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    def options(self) -> dict[str, str]:
        """Return options for Spark's JDBC source. Timestamps without a time zone are read as ``TIMESTAMP_NTZ``."""
        options = {
            "url": self.url,
            "fetchsize": str(self.fetch_size),
            "preferTimestampNTZ": "true",
        }
        return (
            options
            | self.credentials()
            | ({"driver": self.driver_class} if self.driver_class else {})
        )


@dataclass(frozen=True)
class JdbcTable:
    """A database table used as a job's source or target. An integer ``key`` column enables parallel reads."""

    connection: JdbcConnection
    name: str
    key: str | None = None


def _read_jdbc(
    spark: SparkSession,
    connection: JdbcConnection,
    table: str,
    options: Mapping | None = None,
) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .options(**connection.options(), dbtable=table, **(options or {}))
        .load()
    )


def _get_dialect(spark: SparkSession, connection: JdbcConnection):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(connection.url)


def quote_column_names(
    spark: SparkSession, connection: JdbcConnection, table: str, columns: Sequence[str]
) -> list[str]:
    """Resolve column names against the table case-insensitively and quote them for the database's SQL dialect."""
    actual_names = {
        name.lower(): name for name in _read_jdbc(spark, connection, table).columns
    }
    dialect = _get_dialect(spark, connection)
    return [
        dialect.quoteIdentifier(actual_names.get(name.lower(), name))
        for name in columns
    ]


def jdbc_table_exists(
    spark: SparkSession, connection: JdbcConnection, table: str
) -> bool:
    """Return whether a table exists. Only a table-not-found error yields False; other errors propagate."""
    try:
        _read_jdbc(spark, connection, table)
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause is not None and not is_instance_of(
            spark.sparkContext._gateway, cause, "java.sql.SQLException"
        ):
            cause = cause.getCause()
        if cause is None or not _get_dialect(
            spark, connection
        ).isObjectNotFoundException(cause):
            raise
        return False
    return True


def jdbc_scan_table(
    spark: SparkSession,
    connection: JdbcConnection,
    table: str,
    key: str | None = None,
    above: int | None = None,
    up_to: int | None = None,
) -> DataFrame:
    """Read a database table, optionally only rows with ``above < key <= up_to``. The filter is pushed down.

    With a ``key``, the key range of the matching rows is split into ``max_connections`` partitions. The partition
    bounds only set the stride: rows outside them, and rows with a null key, are still read.
    """
    if key is None:
        return _read_jdbc(spark, connection, table)
    (column,) = quote_column_names(spark, connection, table, [key])
    predicates = [
        f"{column} {op} {int(bound)}"
        for op, bound in ((">", above), ("<=", up_to))
        if bound is not None
    ]
    where_clause = f"WHERE {' AND '.join(predicates)}" if predicates else ""
    bounds_query = f"SELECT MIN({column}) AS low_key, MAX({column}) AS high_key FROM {table} {where_clause}"
    low, high = jdbc_scan_query(spark, connection, bounds_query).collect()[0]
    options = {
        "lowerBound": int(low or 0),
        "upperBound": int(high or 0),
        "numPartitions": connection.max_connections,
    }
    return filter_key_range(
        _read_jdbc(spark, connection, table, {"partitionColumn": key, **options}),
        key,
        above,
        up_to,
    )


def jdbc_scan_query(
    spark: SparkSession, connection: JdbcConnection, sql: str, key: str | None = None
) -> DataFrame:
    """Push a query down to the database and read its result, in parallel if ``key`` is given."""
    return jdbc_scan_table(spark, connection, f"({sql}) result_rows", key)


def jdbc_append(
    df: DataFrame, connection: JdbcConnection, table: str, batch_size: int = 1000
) -> None:
    """Append to a database table by column name, creating it if it is missing. Each task commits independently."""
    df.write.format("jdbc").mode("append").options(
        **connection.options(),
        dbtable=table,
        batchsize=batch_size,
        numPartitions=connection.max_connections,
    ).save()


def jdbc_append_atomically(
    df: DataFrame, connection: JdbcConnection, table: str, batch_size: int = 1000
) -> None:
    """Append to a database table atomically.

    Tasks write to a new staging table, and a single ``INSERT ... SELECT`` copies it to the target. A task lost after
    its commit is rerun and writes duplicates, so the staged row count is checked first and a mismatch triggers a retry.
    """
    spark = df.sparkSession
    expected_count = df.count()
    for _ in range(STAGING_ATTEMPTS):
        with _staging_table(df, connection, table) as staging:
            jdbc_append(df, connection, staging, batch_size)
            staged_count = jdbc_scan_query(
                spark, connection, f"SELECT COUNT(*) AS staged FROM {staging}"
            ).collect()[0][0]
            if staged_count == expected_count:
                jdbc_append(df.limit(0), connection, table)
                target_cols = ", ".join(
                    quote_column_names(spark, connection, table, df.columns)
                )
                staging_cols = ", ".join(
                    quote_column_names(spark, connection, staging, df.columns)
                )
                _execute(
                    spark,
                    connection,
                    f"INSERT INTO {table} ({target_cols}) SELECT {staging_cols} FROM {staging}",
                )
                return
            log.warning(
                "Staged %s rows for %s instead of %s",
                staged_count,
                table,
                expected_count,
            )
    raise RuntimeError(
        f"Could not stage exactly {expected_count} rows for {table}; nothing was appended."
    )


@contextmanager
def _staging_table(
    df: DataFrame, connection: JdbcConnection, target: str
) -> Iterator[str]:
    """Create an empty staging table for ``df`` in the target's schema, yield its name, and drop it on exit."""
    schema, dot, _ = target.rpartition(".")
    staging = f"{schema}{dot}staging_{uuid.uuid4().hex[:20]}"
    jdbc_append(df.limit(0), connection, staging)
    try:
        yield staging
    finally:
        _execute(df.sparkSession, connection, f"DROP TABLE {staging}")


def _execute(spark: SparkSession, connection: JdbcConnection, statement: str) -> None:
    """Run one statement in its own transaction."""
    credentials = spark._jvm.java.util.Properties()
    for name, value in connection.credentials().items():
        credentials.setProperty(name, value)
    jvm_connection = spark._jvm.java.sql.DriverManager.getConnection(
        connection.url, credentials
    )
    try:
        jvm_connection.createStatement().executeUpdate(statement)
    finally:
        jvm_connection.close()
