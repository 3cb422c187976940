"""Helpers for comparing a DataFrame with the DuckDB result of the equivalent plain SQL query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermill.plain_sql import inline_dependencies
from ordermill.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB. It may reference the tables in ``data_dir`` and the plain SQL queries."""
    with connect(data_dir) as connection:
        return connection.sql(inline_dependencies(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> list:
    exact_first = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    return [
        repr(round(value, 5) + 0.0) if isinstance(value, float) else repr(value)
        for value in (*exact_first, *row)
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Doubles may differ by floating-point error, but never by a cent."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        assert df.dtypes == dtypes, f"{df.dtypes} instead of {dtypes}"
        assert_same_rows(collect_rows(df), result.fetchall())
