"""Helpers for comparing results against DuckDB, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples with timestamps in naive UTC. Float columns come last in the sort key."""
    rows = [tuple(map(_normalize_value, row)) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[index] is not None, row[index]) for index in column_order]

    return sorted(rows, key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default), normalized and sorted by `sort_rows`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other


def assert_rows_equal(actual, expected) -> None:
    """Assert that two collections of rows are equal within float tolerance, ignoring order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that `df` has the same columns and rows as `sql` run on `data_dir`, and return the row count."""
    expected = database(data_dir).sql(sql)
    assert df.columns == expected.columns
    rows = collect_rows(df)
    assert_rows_equal(rows, expected.fetchall())
    return len(rows)
