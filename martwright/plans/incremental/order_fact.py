"""Incremental updates of the order fact table, using a high-water mark on ``updated_at``.

This misses changes timestamped at or before the high-water mark, and order items or payments that
arrive without an update to their order. :func:`incremental_drift_audit` reports the resulting
drift; a full refresh corrects it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import timestamp_ntz_literal
from martwright.operators import upserts
from martwright.operators.changes import INITIAL_HIGH_WATER_MARK, get_high_water_mark
from martwright.operators.keyed import in_key_range
from martwright.operators.relational import diff_rows
from martwright.operators.schemas import OnSchemaChange
from martwright.plans.calendar import LAST_DELIVERED_DAY, LAST_LOADED_DAY
from martwright.plans.marts.orders import order_facts, build_order_facts, order_totals
from martwright.plans.marts.payments import payment_totals
from martwright.plans.shop import Shop, ShopAsOfDay
from martwright.plans.warehouse import Warehouse
from martwright.sources.scratch import materialized
from martwright.sources.tables import Properties, Table

log = logging.getLogger(__name__)

RUN_DAYS = (30, LAST_LOADED_DAY, LAST_DELIVERED_DAY)


def refresh_order_fact(table: Table, shop: Shop, full_refresh: bool = False) -> int:
    """Update the order fact table atomically and return the number of orders processed.

    The high-water mark is published with the data as a table property. It is recomputed from the
    rows only if another job has written to the table since.
    """
    if full_refresh or not table.exists():
        draft = table.stage(build_order_facts(shop))
        properties = _next_table_properties(table, draft.read())
        draft.publish(properties)
        return properties["orders_processed"]

    if table.properties.get("mark_of_version") == table.version:
        high_water_mark = timestamp_ntz_literal(table.properties["mark"])
    else:
        high_water_mark = get_high_water_mark(table.read(), "updated_at")
    with materialized(
        shop.orders_changed_after(high_water_mark), "changed-orders"
    ) as changed_orders:
        properties = _next_table_properties(table, changed_orders)
        if properties["orders_processed"]:
            delta = _build_changed_order_facts(shop, changed_orders)
            policy = OnSchemaChange.APPEND_NEW_COLUMNS
            upserts.delete_insert(table, delta, "order_id", policy, properties)
    return properties["orders_processed"]


def fct_orders_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = RUN_DAYS,
) -> DataFrame:
    """Update the order fact table once per load day in ``days`` and return it."""
    table = Warehouse(spark, target).table("fct_orders")
    for day in days:
        processed_count = refresh_order_fact(table, ShopAsOfDay(spark, source, day))
        log.info("the run after day %d processed %d orders", day, processed_count)
    return table.read()


def incremental_drift_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = RUN_DAYS,
) -> DataFrame:
    """Update the order fact for each of ``days``, then diff it against a full rebuild."""
    incremental = fct_orders_incremental(spark, source, target, days)
    rebuild = build_order_facts(ShopAsOfDay(spark, source, days[-1]))
    return diff_rows(incremental, rebuild, sides=("incremental", "rebuild")).drop(
        "copies"
    )


def _next_table_properties(table: Table, processed_orders: DataFrame) -> Properties:
    """Return the properties for the next table version.

    The processed orders are past the old high-water mark, so they alone determine the new one.
    """
    [[count, max_updated_at]] = processed_orders.selectExpr(
        "count(*)", "string(max(updated_at))"
    ).collect()
    high_water_mark = max_updated_at or str(INITIAL_HIGH_WATER_MARK)
    return {
        "orders_processed": count,
        "mark": high_water_mark,
        "mark_of_version": table.version + 1,
    }


def _build_changed_order_facts(shop: Shop, orders: DataFrame) -> DataFrame:
    """Build fact rows for ``orders`` without aggregating every other order's items and payments.

    Filtering on the id range enables file skipping. When ``orders`` is small, Spark also pushes
    the semi joins below the aggregations, to just after the scan.
    """
    key_range_filter = in_key_range(orders, "order_id")
    totals = order_totals(shop.items.filter(key_range_filter), shop.products)
    payments = payment_totals(shop.payments.filter(key_range_filter))
    totals, payments = (
        df.join(orders, "order_id", "left_semi") for df in (totals, payments)
    )
    return order_facts(orders, totals, payments)
