"""Helpers for normalising and comparing Spark and DuckDB results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from crossquote.plans.definitions import expand_statement
from crossquote.session import overridden


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating its metadata."""
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
    return stdout.getvalue()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the input tables and the library's views, and return its rows."""
    return connect(data_dir).execute(expand_statement(statement)).fetchall()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error can't change the order."""
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is None, row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        # The absolute tolerance allows one unit in the last place of a ratio rounded to nine decimals.
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1.01e-9)
    return actual == expected


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(list(expected))):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
