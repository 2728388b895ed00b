"""Replicas of the order and customer tables, updated from their change feeds.

Each replica is seeded from the raw table, then applies later changes using one of the incremental
strategies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import upserts
from martwright.operators.changes import filter_after_high_water_mark
from martwright.plans.calendar import LAST_LOADED_DAY
from martwright.plans.declarations import CUSTOMER_COLUMNS, ORDER_COLUMNS
from martwright.plans.shop import Shop, get_latest_records
from martwright.plans.warehouse import Warehouse
from martwright.sources.scratch import materialize


def build_delta(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest record per id, materialized for use in an upsert."""
    return materialize(
        get_latest_records(changes.select("sync_id", *columns)).drop("sync_id"), "delta"
    )


def orders_delete_insert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_through: int = LAST_LOADED_DAY,
) -> DataFrame:
    """Fully replace each order delivered after day ``loaded_through`` with its latest record."""
    shop = Shop(spark, source)
    table = Warehouse(spark, target).seeded(
        "orders", shop.raw("raw_orders").select(*ORDER_COLUMNS)
    )
    delta = build_delta(
        shop.delivered_after("order_syncs", loaded_through), ORDER_COLUMNS
    )
    upserts.delete_insert(table, delta, "id")
    return table.read()


def orders_append_past_mark(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append every order record updated after the high-water mark, without deduplicating by id."""
    shop = Shop(spark, source)
    orders = shop.raw("raw_orders").select(*ORDER_COLUMNS)
    table = Warehouse(spark, target).seeded("order_images", orders)
    changes = shop.raw("order_syncs").select(*ORDER_COLUMNS)
    upserts.append(
        table, filter_after_high_water_mark(changes, table.read(), "updated_at")
    )
    return table.read()


def customers_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_through: int = LAST_LOADED_DAY,
) -> DataFrame:
    """Upsert newly delivered addresses, preserving the other columns of existing customers."""
    shop = Shop(spark, source)
    customers = shop.raw("raw_customers").select(*CUSTOMER_COLUMNS)
    table = Warehouse(spark, target).seeded("customers", customers)
    changes = shop.delivered_after("customer_syncs", loaded_through).filter(
        "not _deleted"
    )
    delta = build_delta(
        changes, ["id", "address", "city", "country_code", "updated_at"]
    )
    upserts.merge(table, delta, "id")
    return table.read()
