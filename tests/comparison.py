"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from martwright.plans.job import Job, read_reference_sql


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(source_dir: str | Path, sql: str) -> list[tuple]:
    with connect_duckdb(source_dir) as connection:
        return connection.execute(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``df.collect()``, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order and floating-point rounding error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(
    job: Job, result_df: DataFrame, source_dir: str | Path
) -> None:
    """Assert that a job's columns and rows match its reference SQL and that its declared key is unique."""
    with connect_duckdb(source_dir) as connection:
        cursor = connection.execute(read_reference_sql(job))
        assert result_df.columns == [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    rows = result_df.collect()
    assert_same_rows(rows, expected)
    if job.key:
        assert len({tuple(row[name] for name in job.key) for row in rows}) == len(rows)


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        return (
            [repr(type(value)) for value in row],
            exact_values,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
