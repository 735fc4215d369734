"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldbrief.sources.tables import SCHEMAS


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a DuckDB query with the input tables at ``source`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    arrays = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in arrays)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with 1e-9 tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, sql: str, source: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that ``result``, without ``ignored_columns``, equals the query's non-empty output."""
    expected = run_sql(sql, source)
    actual = result.drop(*ignored_columns)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows_equal(actual, collect_rows(expected))


def utc_datetime(*parts: int) -> datetime.datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and isinstance(got, bool) == isinstance(wanted, bool)


def _sort_key(row: Sequence) -> tuple:
    def to_comparable(value: object) -> tuple:
        is_number = isinstance(value, float | int) and not math.isnan(value)
        return (0, round(value, 6), "") if is_number else (1, 0, repr(value))

    return tuple(map(to_comparable, row))
