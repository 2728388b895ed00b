"""The daily revenue rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.rollups import OnDefinitionChange, Rollup
from martwright.plans.marts.orders import build_order_facts
from martwright.plans.shop import IS_NOT_CANCELLED, Shop
from martwright.plans.warehouse import Warehouse

DAILY_REVENUE = Rollup(
    where=IS_NOT_CANCELLED,
    by={"order_date": "to_date(ordered_at)"},
    measures={
        "orders_count": "count(*)",
        "revenue": "sum(order_revenue)",
        "amount_paid": "sum(amount_paid)",
        "items_sold": "sum(item_count)",
    },
)


def update_daily_revenue(warehouse: Warehouse) -> None:
    """Incrementally update the rollup, recomputing only weeks that changed in ``fct_orders``."""
    rollup = warehouse.table("agg_daily_revenue")
    facts = warehouse.table("fct_orders")
    DAILY_REVENUE.update(rollup, facts, as_fact={"ordered_at": "order_date"})


def agg_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    on_change: str = OnDefinitionChange.APPLY,
) -> DataFrame:
    """Refresh the rollup of order count, revenue, payments and units per order date.

    Excludes cancelled orders and includes returned orders. Dates without orders have no row.
    """
    table = Warehouse(spark, target).table("agg_daily_revenue")
    DAILY_REVENUE.refresh(table, build_order_facts(Shop(spark, source)), on_change)
    return table.read()
