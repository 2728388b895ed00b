"""The clickstream fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.daily_batches import ONE_DAY, DailyBatches
from martwright.operators.relational import filter_time_window
from martwright.plans.calendar import FIRST_DATE, TODAY
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse


def event_batches(warehouse: Warehouse) -> DailyBatches:
    """Return the batch loader for ``fct_events``: staged events partitioned by ``event_date``."""
    return DailyBatches(warehouse.table("fct_events"), event_time="event_ts")


def event_facts(events: DataFrame, begin: date, today: date) -> DataFrame:
    """Return the event fact rows from ``begin`` through ``today``, inclusive."""
    events_in_range = filter_time_window(events, "event_ts", begin, today + ONE_DAY)
    return events_in_range.withColumn("event_date", F.to_date("event_ts"))


def fct_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    begin: date = FIRST_DATE,
    today: date = TODAY,
) -> DataFrame:
    """Build the event fact table from ``begin`` through ``today`` in replaceable daily batches."""
    batches = event_batches(Warehouse(spark, target))
    batches.run(Shop(spark, source).events, begin, today, full_refresh=True)
    return batches.table.read()
