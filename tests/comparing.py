"""Helpers for comparing DataFrames with DuckDB query results over the same files."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import DataFrame

from starwright.sources.extracts import table_path
from starwright.sources.tables import ALL_TABLES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per source table in ``folder``."""
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        path = table_path(folder, spec)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sort_rows(connect(folder).sql(sql).fetchall())


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the query result. Only doubles are compared with a tolerance."""
    connection = connect(folder)
    actual = connection.from_arrow(df.toArrow())
    expected = connection.sql(sql)
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    actual_rows = actual.order("ALL").fetchall()
    expected_rows = expected.order("ALL").fetchall()
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
