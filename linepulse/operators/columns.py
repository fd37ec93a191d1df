"""Projections and filters. Columns that an operator does not reference pass through unchanged."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linepulse.functions.text import NOT_AVAILABLE


def named(name: str) -> Column:
    """Return the top-level column with this exact name, quoted so that dots are not parsed as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order. Raises an error if any is missing."""
    return df.select(*map(named, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using an old-to-new name mapping, ignoring missing columns."""
    return df.withColumnsRenamed(dict(mapping))


def map_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to each of the given columns, preserving column order."""
    return df.withColumns({name: func(named(name)) for name in columns})


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. Empty strings and ``N/A`` are kept."""
    for name in columns:
        df = df.filter(named(name).isNotNull())
    return df


def sentinel_to_null(
    df: DataFrame, sentinels: Iterable[str] = (NOT_AVAILABLE,)
) -> DataFrame:
    """Replace values that exactly match a sentinel with null in every top-level string column."""
    sentinels = list(sentinels)
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return map_columns(
        df, string_columns, lambda column: F.when(~column.isin(sentinels), column)
    )


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter below the projection it depends on, inlining the expression at every reference.
    Exploding a single-element array acts as an optimizer barrier that keeps the filter above the projection.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of the conditions that are true, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
