"""Shared test helpers."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linepulse.schemas import CURATED_SCHEMA, FEED_SCHEMA, LANDED_SCHEMA, SOURCE_COLUMNS
from tests.awkward import TABLE_SCHEMAS

SOURCE_SCHEMA = ", ".join(
    ["uid bigint", *(f"{name} string" for name in SOURCE_COLUMNS)]
)
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)
GOOD = "Good Service"
MINOR = "Minor Delays"
SEVERE = "Severe Delays"


def create_df(spark, schema, rows):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def at(text):
    return datetime.fromisoformat(text)


def landed_row(
    time,
    line="A",
    status=GOOD,
    reason="N/A",
    delay="N/A",
    route="X to Y",
    landed_at=at("2025-01-01"),
):
    return (time, line, status, reason, delay, route, landed_at)


def landed(spark, rows):
    return create_df(spark, LANDED_SCHEMA, rows)


def curated(spark, rows):
    return create_df(spark, CURATED_SCHEMA, rows)


def feed(spark, rows):
    return create_df(spark, FEED_SCHEMA, rows)


def source_rows(spark, uids, time="2024/03/05 10:07", status=GOOD):
    return create_df(
        spark,
        SOURCE_SCHEMA,
        [(uid, time, "A", status, "N/A", "3 min", "X to Y") for uid in uids],
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9) + 0.0
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to nine decimal places."""
    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def column(df, name):
    return [row[0] for row in df.select(name).collect()]


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the Parquet extracts in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(statement)
        return [description[0] for description in result.description], result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    expected_columns, expected_rows = run_sql(statement, data_dir)
    assert df.columns == expected_columns
    assert to_multiset(df) == to_multiset(expected_rows)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_while_writing(table, written=None, error=SimulatedCrash):
    """Simulate a crash partway through a write to ``table`` and assert that the block raises ``error``.

    Only rows matching ``written`` are committed. By default, about half of the rows are selected by hash.
    """
    original_insert_into = DataFrameWriter.insertInto

    def insert_partially(writer, name, overwrite=None):
        if name != table:
            return original_insert_into(writer, name, overwrite)
        df = writer._df
        original_insert_into(
            df.where(F.xxhash64(*df.columns) > 0 if written is None else written).write,
            name,
            overwrite,
        )
        raise SimulatedCrash

    with pytest.raises(error), patch.object(
        DataFrameWriter, "insertInto", insert_partially
    ):
        yield


def stopped_after_writing(table, error=SimulatedCrash):
    return stopped_while_writing(table, F.lit(True), error)


def run_with_crash_at(crash_step, job):
    """Run ``job`` and simulate a crash at the catalog change or table write with zero-based index ``crash_step``.

    An interrupted catalog change is not applied. An interrupted write commits about half of its rows, selected by
    hash. Return True if the job crashed, or False if it finished before reaching that step.
    """
    step_counter = count()
    original_sql = SparkSession.sql
    original_insert_into = DataFrameWriter.insertInto

    def patched_sql(spark, statement, *args, **kwargs):
        if (
            statement.startswith(("CREATE", "ALTER", "DROP", "INSERT"))
            and next(step_counter) == crash_step
        ):
            raise SimulatedCrash
        return original_sql(spark, statement, *args, **kwargs)

    def patched_insert_into(writer, name, overwrite=None):
        if next(step_counter) != crash_step:
            return original_insert_into(writer, name, overwrite)
        original_insert_into(
            writer._df.where(F.xxhash64(*writer._df.columns) > 0).write, name, overwrite
        )
        raise SimulatedCrash

    with patch.object(SparkSession, "sql", patched_sql), patch.object(
        DataFrameWriter, "insertInto", patched_insert_into
    ):
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def iter_crashed_tables(workspace, setup, job):
    """For each step of ``job``, yield a new table initialized by ``setup`` on which the job crashed at that step."""
    for step in count():
        table = workspace.table(f"t{step}")
        setup(table)
        if not run_with_crash_at(step, lambda: job(table)):
            assert step >= 3
            return
        yield table
