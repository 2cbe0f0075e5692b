"""Compare a Spark job's output with the result of an equivalent SQL query in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    )


def _are_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two row collections are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_are_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB result of `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.dtypes
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{result_df.dtypes} against {expected_types}"
        assert_same_rows(result_df.collect(), expected.fetchall())
