"""Compute exact integer percentiles from a histogram instead of sorting each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.keys import ColumnNames, names
from martwright.operators.keyed import join_by_key

BAND_BITS = 12


def percentile_of_histogram(
    histogram: DataFrame,
    group_cols: ColumnNames,
    value_col: str,
    percent: int,
    output_col: str,
) -> DataFrame:
    """Return the nearest-rank percentile of each group, for ``percent`` from 0 to 100.

    ``histogram`` has one row per group and value, with its frequency in ``count``. The search
    first finds the band of 4,096 consecutive values that contains the percentile, then the
    value within that band, so neither window grows with the row count. The histogram is
    read twice.
    """
    group_cols = names(group_cols)
    banded = histogram.withColumn(
        "_band", F.shiftright(F.col(value_col).cast("bigint"), BAND_BITS)
    )
    band_counts = banded.groupBy(*group_cols, "_band").agg(
        F.sum("count").alias("count")
    )

    window = Window.partitionBy(*group_cols)
    rank = F.call_function(
        "div", F.sum("count").over(window) * percent + 99, F.lit(100)
    )
    preceding_count = F.sum("count").over(window.orderBy("_band")) - F.col("count")
    target_bands = (
        band_counts.withColumn(
            "_rank_in_band", F.greatest(rank, F.lit(1)) - preceding_count
        )
        .filter(F.col("_rank_in_band").between(1, F.col("count")))
        .drop("count")
    )

    reaches_rank = F.sum("count").over(window.orderBy(value_col)) >= F.col(
        "_rank_in_band"
    )
    return (
        join_by_key(banded, target_bands, [*group_cols, "_band"])
        .withColumn("_reached", reaches_rank)
        .filter("_reached")
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias(output_col))
    )
