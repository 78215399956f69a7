"""Helpers for comparing query results with DuckDB results or hard-coded expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jamcast.plans.catalog import with_shared_ctes
from jamcast.plans.inputs import TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement).arrow())


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its sorted rows."""
    return to_sorted_rows(run_sql(data_dir, with_shared_ctes(query)))


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> list:
    """Sort by exact values first, so that floating-point differences cannot reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return [exact_values, str(row)]


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has the expected rows, in any order and within floating-point tolerance."""
    actual = to_sorted_rows(result)
    expected = sorted(
        (tuple(map(_strip_timezone, row)) for row in expected), key=_row_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _cast_timestamps_to_numeric(table: pa.Table) -> pa.Table:
    """Cast timestamps to int64, since the last minute of year 9999 in a zone west of UTC overflows ``datetime``."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the result has the same columns, types and rows as ``expected``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(
        _cast_timestamps_to_numeric(actual),
        to_sorted_rows(_cast_timestamps_to_numeric(expected)),
    )
