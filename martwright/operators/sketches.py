"""Approximate aggregations that scan once and shuffle mergeable sketches instead of values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pre-merge per-task sketches in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 64
MERGE_TASKS = 16

# A theta sketch of 2^14 hashes is exact up to that count, with a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14


def trailing_distinct(
    df: DataFrame, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Estimate daily (``on_day``) and rolling (``trailing``) distinct counts per date with data.

    ``rows`` holds the daily row count. The rolling estimate merges the daily sketches of the last
    ``days`` calendar days. Duplicates and row order don't affect the estimates.
    """
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    daily_sketches = (
        df.withColumn("merge_group", _merge_group_id())
        .groupBy(date_col, "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(value_col, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy(date_col)
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
    )
    is_same_day = F.col("offset") == 0
    return (
        daily_sketches.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add(date_col, "offset").alias(date_col))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("rows"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("sketch"))).alias(
                "on_day"
            ),
            F.theta_sketch_estimate(merged_sketch).alias("trailing"),
        )
        .filter(F.isnotnull("rows"))
    )


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return frequent non-null values, each with a count ``estimate`` out of the total ``rows``.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below
    half of that. The estimation error is less than ``min_support / 4`` times the row count.
    """
    # A frequent-items sketch that tracks n items has an error of at most 3.5 / n of the row count.
    max_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    # Group by a constant so that empty input returns no rows; it has no sketch to combine.
    summary = (
        df.filter(F.isnotnull(column))
        .withColumn("merge_group", _merge_group_id())
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .coalesce(MERGE_TASKS)
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .coalesce(1)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        summary.select("rows", F.inline(top_items))
        .filter(F.col("count") >= F.col("rows") * (0.75 * min_support))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"), "rows")
    )


def _merge_group_id() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS
