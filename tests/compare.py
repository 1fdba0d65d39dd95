"""Helpers for comparing a DataFrame with a DuckDB query over the same input tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from launchboard.plans.cross_check import with_shared_relations
from launchboard.schemas import INPUT_TABLES

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(table)
    return connection


def query_shared_relations(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the cross-check SQL's shared relations and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_relations(sql)).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(result_df.collect(), expected.fetchall(), result_df.columns)


def assert_same_rows(actual: list, expected: list, columns: list[str]) -> None:
    """Assert that both lists contain the same rows, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert all(map(_values_match, left, right)), f"{columns}\n{left}\n{right}"
    assert len(actual) == len(expected)


def _sort_rows(rows: list) -> list[tuple]:
    def floats_last_key(row: tuple) -> list[str]:
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
