"""Assertion helpers that compare results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types, column order and rows as the DuckDB result of `sql`."""
    expected_table = run_sql(sql, data_dir)
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_same_rows(actual_table.to_pylist(), expected_table.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that DataFrame rows, dictionaries or tuples match in any order, within floating-point tolerance."""
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def _to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    rows = collect_as_dicts(rows) if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> str:
    if isinstance(value, datetime):
        return str(value.astimezone(UTC))
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
