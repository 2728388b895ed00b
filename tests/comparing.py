"""Helpers for comparing results against reference SQL or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a source folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = result.toArrow(), run_sql(sql, folder)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for i, (value, expected_value) in enumerate(pairs):
                assert _values_match(value, expected_value), (
                    name,
                    expected_value,
                    actual.slice(i, 1).to_pylist(),
                )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sort_rows(tuple(row) for row in collected)


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected)
    return actual == expected
