"""Incremental runs and backfills of the event fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.calendar import FIRST_DATE, TODAY, date_of
from martwright.plans.marts.events import event_batches
from martwright.plans.shop import Shop, ShopAsOfDay
from martwright.plans.warehouse import Warehouse

RUN_DAYS = (56, 57, 59, 60)


def fct_events_lookback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = RUN_DAYS,
    lookback: int = 1,
    begin: date = FIRST_DATE,
) -> DataFrame:
    """Update and return the event fact, using each load day in ``days`` as the run date.

    The first run builds every date from ``begin``. Later runs reprocess only the run date and the
    preceding ``lookback`` days.
    """
    batches = event_batches(Warehouse(spark, target))
    for day in days:
        batches.run(
            ShopAsOfDay(spark, source, day).events, begin, date_of(day), lookback
        )
    return batches.table.read()


def fct_events_catch_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = TODAY,
    begin: date = FIRST_DATE,
) -> DataFrame:
    """Backfill the dates that incremental runs left incomplete and return their row counts.

    If the target has no event fact table, the incremental runs are executed first to create it.
    """
    warehouse = Warehouse(spark, target)
    batches = event_batches(warehouse)
    if not batches.table.exists():
        fct_events_lookback(spark, source, warehouse.folder, begin=begin)
    return batches.catch_up(Shop(spark, source).events, begin, today)
