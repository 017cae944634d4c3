"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = [
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    ]
    for mine, wanted in zip(actual_rows, expected_rows, strict=False):
        assert len(mine) == len(wanted) and all(
            map(_values_match, mine, wanted)
        ), f"{mine} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same columns and rows as the DuckDB query result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df, cursor.fetchall())


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit `check(name)` for each selected test using the fixture and yield the futures by name.

    One small job leaves most cores idle, so running several concurrently saves minutes.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def _values_match(mine: object, wanted: object) -> bool:
    if isinstance(mine, float) and isinstance(wanted, float | int):
        return math.isclose(mine, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(mine) is type(wanted) and mine == wanted


def _sort_key(row: tuple) -> list[tuple]:
    numeric_mask = [isinstance(value, float | int) for value in row]
    labels = [
        repr(value)
        for value, is_number in zip(row, numeric_mask, strict=True)
        if not is_number
    ]
    numbers = [
        round(value, 7)
        for value, is_number in zip(row, numeric_mask, strict=True)
        if is_number
    ]
    return [tuple(numeric_mask), tuple(labels), tuple(numbers)]
