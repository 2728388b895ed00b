"""Load raw customers and apply address updates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import instant
from martwright.operators import upserts
from martwright.operators.landing import SYNCED_AT, DailyLoader
from martwright.plans.calendar import LAST_DELIVERED_DAY, LATEST_RUN
from martwright.plans.shop import Shop, get_latest_records
from martwright.plans.warehouse import Warehouse
from martwright.sources.scratch import materialize

TRACKED_ADDRESS_COLUMNS = ("address", "city")


def customer_loader(warehouse: Warehouse) -> DailyLoader:
    """Return the loader for :func:`get_customer_changes`. Only address changes trigger updates."""
    return DailyLoader(
        warehouse.table("raw_customers"),
        key="id",
        sequence="sync_id",
        tracked=TRACKED_ADDRESS_COLUMNS,
        carried=["updated_at", SYNCED_AT],
    )


def get_customer_changes(shop: Shop) -> DataFrame:
    """Return the customer change feed without deletes; loaded accounts are never removed."""
    return shop.raw("customer_syncs").filter("not _deleted").drop("_deleted")


def customers_daily_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through: Sequence[int] = (30, LAST_DELIVERED_DAY),
) -> DataFrame:
    """Load the customer feed up to each day in ``through``, skipping days already loaded."""
    loader = customer_loader(Warehouse(spark, target))
    changes = get_customer_changes(Shop(spark, source))
    for day in through:
        loader.load_through(changes, day)
    return loader.read()


def customer_moves_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    synced_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Update stored customers whose latest address differs. No rows are inserted or deleted."""
    shop = Shop(spark, source)
    table = Warehouse(spark, target).seeded("raw_customers", shop.raw("raw_customers"))
    feed = shop.raw("customer_syncs").select(
        "sync_id", "_deleted", "id", *TRACKED_ADDRESS_COLUMNS, "updated_at"
    )
    latest_addresses = (
        get_latest_records(feed).filter("not _deleted").drop("sync_id", "_deleted")
    )
    updates = materialize(latest_addresses, "homes").withColumn(
        SYNCED_AT, instant(synced_at)
    )
    upserts.apply_updates(table, updates, "id", tracked=TRACKED_ADDRESS_COLUMNS)
    return table.read()
