"""Helpers for inspecting Spark results and comparing them against DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def get_test_data_dir(scale_factor: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{base_dir}/{scale_factor}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def count_parquet_rows(directory: str) -> int:
    """Count the rows in all Parquet files under a local directory."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory.removeprefix("file:")).rglob("*.parquet")
    )


def final_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan, after adaptive query execution (AQE)."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row):
        exact_key = [
            (0, 0) if value is None else (1, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return got == wanted
