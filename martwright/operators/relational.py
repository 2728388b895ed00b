"""Common DataFrame transformations: unions, pivots, time filters, value counts and diffs."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.keys import ColumnNames, names
from martwright.functions.text import deduplicate_column_names, quoted
from martwright.functions.times import timestamp_ntz_literal
from martwright.operators.ordering import with_row_number
from martwright.sources.scratch import materialize

MAX_PIVOT_COLUMNS = 1_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(
    tables: Mapping[str, DataFrame],
    exclude: Collection[str] = (),
    label: str = "source_table",
) -> DataFrame:
    """Union tables, dropping ``exclude`` columns and recording each row's source in ``label``."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*").drop(*exclude)
        for name, df in tables.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, filling missing columns with nulls."""
    present = set(df.columns)
    missing = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in present
    }
    return df.withColumns(missing).selectExpr(*map(quoted, schema.names))


def filter_time_window(
    df: DataFrame,
    time_col: str,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Filter to the time range ``[start, end)``. Both bounds are pushed down to the file scan."""
    if start is not None:
        df = df.filter(F.col(time_col) >= timestamp_ntz_literal(start))
    if end is not None:
        df = df.filter(F.col(time_col) < timestamp_ntz_literal(end))
    return df


def limit_in_dev(
    df: DataFrame, environment: str, enabled: bool, limit: int = 1_000
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows if enabled and in ``dev``; otherwise all rows."""
    return df.limit(limit) if enabled and environment == "dev" else df


def get_distinct_values(
    df: DataFrame, column: str, default: Sequence[Any] = ()
) -> list[Any]:
    """Return a lookup column's sorted, distinct, non-null values, or ``default`` if it has none.

    The values are intended as pivot columns, so more than ``MAX_PIVOT_COLUMNS`` raises an error.
    """
    distinct = df.select(column).dropna().distinct().orderBy(column)
    values = [row[0] for row in distinct.limit(MAX_PIVOT_COLUMNS + 1).collect()]
    if len(values) > MAX_PIVOT_COLUMNS:
        raise ValueError(f"{column} has more than {MAX_PIVOT_COLUMNS} distinct values")
    return values or list(default)


def pivot_sum(
    df: DataFrame,
    key: ColumnNames,
    pivot_col: str,
    measure: str,
    values: Sequence[Any],
    result_type: str,
) -> DataFrame:
    """Sum a measure per key into ``total_<measure>`` and one ``<value>_<measure>`` per pivot value.

    Unlike ``pivot``, a value that is missing for a key yields 0, and unlisted values still count
    towards the total.
    """
    amount = F.col(measure)
    exprs = [
        amount,
        *(F.when(F.col(pivot_col) == value, amount).otherwise(0) for value in values),
    ]
    output_cols = deduplicate_column_names(
        f"{label}_{measure}" for label in ("total", *values)
    )
    sums = [F.sum(expr).cast(result_type) for expr in exprs]
    return df.groupBy(*names(key)).agg(*sums).toDF(*names(key), *output_cols)


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Count rows per value. ``sort_position`` ranks by descending count, then value, nulls last."""
    counts = materialize(
        df.groupBy(column).agg(F.count("*").alias(count_col)), "value-counts"
    )
    return with_row_number(
        counts, [-F.col(count_col), F.isnull(column), column], "sort_position"
    )


def diff_rows(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("actual", "expected")
) -> DataFrame:
    """Return rows that occur more often on one side, with that ``side`` and its extra ``copies``.

    The comparison is type-aware and null-safe. Both directions share one shuffle, in which
    matching rows cancel out.
    """
    weighted = left.withColumn("_weight", F.lit(1)).unionByName(
        right.withColumn("_weight", F.lit(-1))
    )
    columns = [quoted(name) for name in left.columns]
    count_diff = F.col("_balance")
    return (
        weighted.groupBy(*columns)
        .agg(F.sum("_weight").alias("_balance"))
        .filter(count_diff != 0)
        .select(
            F.when(count_diff > 0, sides[0]).otherwise(sides[1]).alias("side"),
            *columns,
            F.abs(count_diff).alias("copies"),
        )
    )
