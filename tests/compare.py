"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_spark_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, query: str) -> list[tuple]:
    return _to_tuples(pa.table(connection.sql(query)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot misalign rows."""
    non_floats = [
        (i, str(value)) for i, value in enumerate(row) if not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert_same_rows(collect_spark_rows(df), expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        assert df.columns == connection.sql(query).columns
        assert_rows(df, fetch_sql_rows(connection, query))
