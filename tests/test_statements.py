"""Tests that every query with a reference SQL statement exactly matches DuckDB's result for that statement."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

PACKAGES = ("functions", "operators", "sources", "plans", "reports", "ml")


def _iter_queries_with_sql():
    for package in PACKAGES:
        queries_module, sql_module = (
            import_module(f"linepulse.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(queries_module).items():
            if getattr(
                query, "__module__", None
            ) == queries_module.__name__ and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


pytestmark = pytest.mark.parametrize(
    ("query", "statement"), list(_iter_queries_with_sql())
)


def test_matches_sql_on_sample_data(spark, small_data, query, statement):
    assert_matches_sql(query(spark, small_data), statement, small_data)


def test_matches_sql_on_edge_cases_across_many_partitions(
    spark, fragmented, awkward_data, query, statement
):
    assert_matches_sql(query(spark, awkward_data), statement, awkward_data)


def test_matches_sql_on_empty_tables(spark, empty_data, query, statement):
    assert_matches_sql(query(spark, empty_data), statement, empty_data)
