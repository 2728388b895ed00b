"""Load monitoring: table profiles, missing batches and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.landing import (
    BATCH_DAY,
    LOAD_COLUMNS,
    summarize_loads,
    find_pending_days,
)
from martwright.operators.quantiles import percentile_of_histogram
from martwright.operators.relational import filter_time_window, union_tables
from martwright.plans.calendar import (
    FIRST_DATE,
    LAST_DELIVERED_DAY,
    TOMORROW,
    business_date,
)
from martwright.plans.declarations import RAW_TABLES
from martwright.plans.shop import Shop
from martwright.sources.scratch import materialize

# The product catalog is a one-time load; every other raw table expects a daily batch.
DAILY_TABLES = [name for name in RAW_TABLES if name != "raw_products"]


def raw_table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw table: row and column counts, batch days, last sync and incomplete rows."""
    shop = Shop(spark, source)
    profiles = {name: summarize_loads(shop.raw(name)) for name in RAW_TABLES}
    return union_tables(profiles, label="table_name")


def pending_batch_days(
    spark: SparkSession, source: str, through: int = LAST_DELIVERED_DAY
) -> DataFrame:
    """List each daily table's missing batch days and flag those that can be loaded next."""
    shop = Shop(spark, source)
    pending = {
        name: find_pending_days(shop.raw(name), through) for name in DAILY_TABLES
    }
    return union_tables(pending, label="table_name").select(
        "table_name",
        "batch_day",
        business_date("batch_day").alias("business_date"),
        "can_load",
    )


def activity_union(spark: SparkSession, source: str) -> DataFrame:
    """Union raw orders, payments and events, keeping all columns except load metadata."""
    shop = Shop(spark, source)
    tables = {
        name: shop.raw(name) for name in ("raw_orders", "raw_payments", "raw_events")
    }
    return union_tables(tables, exclude=LOAD_COLUMNS)


def late_event_profile(
    spark: SparkSession,
    source: str,
    start: date = FIRST_DATE,
    end: date = TOMORROW,
    lookback: int = 1,
) -> DataFrame:
    """Summarize load delays per event date and flag dates with delays over ``lookback`` days."""
    events = filter_time_window(
        Shop(spark, source).raw("raw_events"), "event_ts", start, end
    )
    batch_counts = events.groupBy(
        F.to_date("event_ts").alias("event_date"), BATCH_DAY
    ).count()
    delays = batch_counts.withColumn(
        "delay", F.datediff(business_date(BATCH_DAY), "event_date")
    )
    delays = materialize(delays, "delays")

    delay, count = F.col("delay"), F.col("count")
    totals = delays.groupBy("event_date").agg(
        F.sum(count).alias("events_count"),
        F.sum(F.when(delay > 0, count).otherwise(0)).alias("late_count"),
        F.sum(F.when(delay > lookback, count).otherwise(0)).alias(
            "beyond_lookback_count"
        ),
        F.max(delay).alias("max_delay_days"),
    )
    p99 = percentile_of_histogram(delays, "event_date", "delay", 99, "p99_delay_days")
    needs_backfill = F.col("beyond_lookback_count") > 0
    return totals.join(p99, "event_date").withColumn("needs_backfill", needs_backfill)
