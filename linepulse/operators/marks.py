"""High-water marks, which track incremental load progress by a table's maximum integer key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.sources.catalog import catalog_scan, table_exists


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the number of rows as ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def high_water_mark(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the maximum key as ``high_mark``, which is null for an empty table."""
    return df.agg(F.max(key).alias("high_mark"))


def get_high_water_mark(df: DataFrame, key: str) -> int | None:
    """Collect the maximum key as an int, so that filters on it can be pushed down to a scan or a database."""
    mark = high_water_mark(df, key).collect()[0].high_mark
    return None if mark is None else int(mark)


def max_id_or_zero(spark: SparkSession, table: str, id_column: str) -> DataFrame:
    """Return a single row with the table's ``max_id``, or 0 if it is empty or missing. Other errors propagate."""
    if not table_exists(spark, table):
        return spark.range(1).select(F.lit(0).cast("bigint").alias("max_id"))
    return catalog_scan(spark, table).agg(
        F.coalesce(F.max(id_column), F.lit(0)).cast("bigint").alias("max_id")
    )


def filter_above_mark(df: DataFrame, key: str, mark: int | None) -> DataFrame:
    """Keep the rows whose key is strictly above the mark; all rows if there is no mark yet."""
    return df if mark is None else df.filter(F.col(key) > mark)


def filter_up_to_mark(df: DataFrame, key: str, mark: int | None) -> DataFrame:
    """Keep the rows whose key is at or below the mark; none if there is no mark yet."""
    return df.limit(0) if mark is None else df.filter(F.col(key) <= mark)


def filter_key_range(
    df: DataFrame, key: str, lower_bound: int | None, upper_bound: int | None
) -> DataFrame:
    """Keep the rows with ``lower_bound < key <= upper_bound``. A bound of None leaves that end unbounded."""
    filtered = filter_above_mark(df, key, lower_bound)
    return (
        filtered
        if upper_bound is None
        else filter_up_to_mark(filtered, key, upper_bound)
    )


def filter_to_batch_key_range(
    existing: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Keep the existing rows between the batch's minimum and maximum key, so that the scan can skip other files."""
    min_key, max_key = batch.agg(F.min(key), F.max(key)).collect()[0]
    return (
        existing.limit(0)
        if min_key is None
        else existing.filter(F.col(key).between(min_key, max_key))
    )
