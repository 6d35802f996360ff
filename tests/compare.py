"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from cellarbook.sources.shop import SCHEMAS

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each shop table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in `data_dir` and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples. Timestamps are naive UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    values = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    )
    return sorted(zip(*values), key=_sort_key)


def get_single_row(df: DataFrame) -> dict[str, Any]:
    """Return the DataFrame's only row as a dict keyed by column name."""
    (row,) = rows(df)
    return dict(zip(df.columns, row))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same schema and rows as a DuckDB query over the tables in `data_dir`."""
    expected = connect_duckdb(data_dir).execute(sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ]
    expected_schema = [(column[0], str(column[1])) for column in expected.description]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_same_rows(rows(result), expected.fetchall())


def _normalize_value(value: Any) -> Any:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-7)
    return one == other


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    ]
