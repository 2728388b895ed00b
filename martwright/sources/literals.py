"""Query plan literals: collected aggregates, small DataFrames and date spines."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martwright.functions.times import period_start

# Values round-trip through JSON, where the default timestamp formats would drop microseconds.
LOSSLESS_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def collect_as_literals(df: DataFrame, *aggregates: Column) -> list[Column]:
    """Eagerly compute aggregates and return them as typed literals to enable file skipping."""
    agg_df = df.agg(*(expr.alias(f"value_{i}") for i, expr in enumerate(aggregates)))
    [[text]] = agg_df.select(F.to_json(F.struct("*"), LOSSLESS_JSON)).collect()
    return [
        F.from_json(F.lit(text), agg_df.schema, LOSSLESS_JSON)[name]
        for name in agg_df.columns
    ]


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    text = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(text), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Spark knows is empty, so joins with it are optimized away."""
    columns = [
        F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    ]
    return spark.range(0).select(*columns).limit(0)


def date_spine(
    spark: SparkSession, start: date, end: date, grain: str = "day", name: str = "date"
) -> DataFrame:
    """Return the start date of every period that overlaps ``[start, end)``."""
    first_period = period_start(F.lit(start), grain)
    step = F.expr("interval 3 months" if grain == "quarter" else f"interval 1 {grain}")
    periods = F.sequence(first_period, F.lit(max(start, end - timedelta(days=1))), step)
    return spark.range(0, int(start < end), numPartitions=1).select(
        F.explode(periods).alias(name)
    )
