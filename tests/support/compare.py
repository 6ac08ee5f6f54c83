"""Helpers for comparing results as multisets of rows, since duplicate alarms are meaningful."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cardwatch import schemas


def rows_of(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_non_null_fields(df: DataFrame) -> list[dict]:
    return [{k: v for k, v in row.items() if v is not None} for row in rows_of(df)]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for table_name in schemas.TABLES:
            conn.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row and column order."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: Mapping) -> tuple:
    exact, inexact = [], []
    for _, value in sorted(row.items()):
        if isinstance(value, float):
            inexact.append(f"{value + 0.0:.6e}")
        elif isinstance(value, Mapping):
            inexact.append(repr(_sort_key(value)))
        else:
            exact.append(
                repr(value.timestamp() if isinstance(value, datetime) else value)
            )
    return exact, inexact


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, Mapping) and isinstance(expected, Mapping):
        return actual.keys() == expected.keys() and all(
            _approx_equal(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
