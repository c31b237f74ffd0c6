"""Compare a DataFrame with expected rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickdock.sources.datasets import SCHEMAS, dataset_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(query))


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as timezone-aware datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (0,) if value is None or _is_float(value) else (1, value) for value in row
        ]
        return non_float_keys + [
            (1, value) if _is_float(value) else (0,) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_float(value: object) -> bool:
    return isinstance(value, float)


def _values_equal(actual: object, expected: object) -> bool:
    if _is_float(actual) and _is_float(expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[len(expected_rows):][:3]} != {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_sorted_tuples(expected))
