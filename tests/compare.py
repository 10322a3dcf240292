"""Helpers for comparing tables, ignoring row order and allowing a floating-point tolerance."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect(config={"memory_limit": "8GB"})
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(
            v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order. Each is a DataFrame or a collection of tuples."""
    left, right = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert _is_close(actual_row, expected_row), f"{actual_row}\n!=\n{expected_row}"


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``actual_df`` has the same columns and rows as DuckDB's result for ``query``."""
    with open_tables(folder) as connection:
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point noise does not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 1e-7:.5f}" for value in row if isinstance(value, float)
    ]
