"""Load and repair raw orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import instant
from martwright.operators import upserts
from martwright.operators.keyed import earliest_per_key
from martwright.operators.landing import BATCH_DAY, SYNCED_AT, DailyLoader, reload_batch
from martwright.plans.calendar import LAST_DELIVERED_DAY, LATEST_RUN
from martwright.plans.declarations import ORDER_STATUSES
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.sources.literals import collect_as_literals


def order_loader(warehouse: Warehouse) -> DailyLoader:
    """Return the loader for the order change feed. Only status changes trigger updates."""
    return DailyLoader(
        warehouse.table("raw_orders"),
        key="id",
        sequence="sync_id",
        tracked=["status"],
        carried=["updated_at", SYNCED_AT],
    )


def orders_daily_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: Sequence[int] = (30, LAST_DELIVERED_DAY),
    reload: Sequence[int] = (LAST_DELIVERED_DAY,),
) -> DataFrame:
    """Load the order feed up to each day in ``through``, then load each ``reload`` day separately.

    Days already loaded are skipped for ``through`` and overwritten for ``reload``.
    """
    loader = order_loader(Warehouse(spark, target))
    feed = Shop(spark, source).raw("order_syncs")
    for day in through:
        loader.load_through(feed, day)
    for day in reload:
        loader.load_day(feed, day)
    return loader.read()


def reload_batch_day(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day: int = 30,
    synced_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Reload one batch day of raw orders using the earliest version of each order."""
    shop = Shop(spark, source)
    table = Warehouse(spark, target).seeded("raw_orders", shop.raw("raw_orders"))
    feed = shop.raw("order_syncs")
    in_batch = F.col(BATCH_DAY) == day
    # Records past the batch's highest sync_id cannot precede any record in it, so skip them.
    [max_sync_id] = collect_as_literals(feed.filter(in_batch), F.max("sync_id"))
    first_versions = earliest_per_key(
        feed.filter(F.col("sync_id") <= max_sync_id), "id", "sync_id"
    )
    reload_batch(
        table, first_versions.filter(in_batch).drop("sync_id"), "id", day, synced_at
    )
    return table.read()


def orders_update_delete_where(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    synced_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Delete orders with an unknown status, then clamp ``updated_at`` to at least ``ordered_at``."""
    table = Warehouse(spark, target).seeded(
        "raw_orders", Shop(spark, source).raw("raw_orders")
    )
    upserts.delete_where(table, ~F.lower("status").isin(*ORDER_STATUSES))
    upserts.update_where(
        table,
        F.col("updated_at") < F.col("ordered_at"),
        {"updated_at": F.col("ordered_at"), SYNCED_AT: instant(synced_at)},
    )
    return table.read()
