"""Helpers for comparing query results with each other and with their reference SQL."""

import inspect
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import tallymill

SQL_FILES = {
    path.stem: path
    for package in ("jobs", "plans", "streaming")
    for path in (Path(tallymill.__file__).parent / package).rglob("*.sql")
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `input_dir`."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(sql: str, input_dir: str) -> list[tuple]:
    return connect_duckdb(input_dir).sql(sql).fetchall()


def run_reference_sql(query_name: str, input_dir: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the rows."""
    return run_sql(SQL_FILES[query_name].read_text(encoding="utf-8"), input_dir)


def assert_matches_sql(result: DataFrame, query: Callable, input_dir: str) -> None:
    """Assert that the schema and rows match the same-named `.sql` file next to `query`."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    expected = connect_duckdb(input_dir).sql(sql_path.read_text(encoding="utf-8"))
    duckdb_types = (str(data_type).lower() for data_type in expected.types)
    assert result.dtypes == list(
        zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in duckdb_types))
    )
    expected_rows = expected.fetchall()
    assert expected_rows, "an empty result would prove nothing"
    assert_same_rows(result, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_close_counts(estimates: DataFrame, exact: Iterable) -> None:
    """Assert that the rows are equal, allowing the last column to differ by up to max(2, 5%)."""
    estimates, exact = _sort_rows(estimates), _sort_rows(exact)
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    for (*key, estimate), (*_, count) in zip(estimates, exact):
        assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count), key


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
