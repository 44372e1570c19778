"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(_rows(actual), _rows(expected))


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text, excluding the initial plan that AQE replaced."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("\n+- == Initial Plan ==")[0]


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*[column.to_pylist() for column in table.columns])


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding error rarely affects the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        repr(round(float(value), 7) + 0.0) for value in row if isinstance(value, float)
    ]
    return non_floats, floats, [value is None for value in row]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
