"""A common interface for reading job inputs from any supported source."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from linepulse.operators.marks import filter_key_range
from linepulse.scratch import resolve_hadoop_path
from linepulse.sources.catalog import catalog_scan, table_exists
from linepulse.sources.jdbc import JdbcTable, jdbc_scan_table, jdbc_table_exists

# A DataFrame, a JDBC table, a Parquet path (any string containing a slash), or a warehouse table name.
Source = DataFrame | JdbcTable | str


def read_source(
    spark: SparkSession, source: Source, default_key: str | None = None
) -> DataFrame:
    """Read all rows of a source. A JDBC table with no key is partitioned on ``default_key`` if it has that column."""
    if isinstance(source, JdbcTable):
        key = source.key
        if key is None and default_key is not None:
            columns = jdbc_scan_table(spark, source.connection, source.name).columns
            key = next(
                (name for name in columns if name.lower() == default_key.lower()), None
            )
        return jdbc_scan_table(spark, source.connection, source.name, key)
    if isinstance(source, str):
        return (
            spark.read.parquet(source) if "/" in source else catalog_scan(spark, source)
        )
    return source


def read_key_range(
    spark: SparkSession,
    source: Source,
    key: str,
    above: int | None,
    up_to: int | None = None,
) -> DataFrame:
    """Read rows with ``above < key <= up_to``. The filter is pushed down to the files or the database."""
    if isinstance(source, JdbcTable):
        return jdbc_scan_table(spark, source.connection, source.name, key, above, up_to)
    return filter_key_range(read_source(spark, source), key, above, up_to)


def read_if_exists(spark: SparkSession, source: Source) -> DataFrame | None:
    """Like ``read_source``, but return None if the table or path does not exist. Other errors propagate."""
    if isinstance(source, JdbcTable):
        exists = jdbc_table_exists(spark, source.connection, source.name)
    elif isinstance(source, str) and "/" in source:
        file_system, path = resolve_hadoop_path(spark, source)
        exists = bool(file_system.globStatus(path))
    else:
        exists = isinstance(source, DataFrame) or table_exists(spark, source)
    return read_source(spark, source) if exists else None


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset in a directory of Parquet extracts."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from a directory of Parquet extracts."""
    return spark.read.parquet(dataset_path(data_dir, name))
