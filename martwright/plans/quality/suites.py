"""Data quality suites for each layer, and row count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.checks import Check
from martwright.operators.suites import compare_row_counts, run_checks, store_failures
from martwright.plans.calendar import FIRST_DATE, TODAY
from martwright.plans.declarations import LOOKUPS, RAW_TABLES
from martwright.plans.marts.customers import customer_values, with_quartiles
from martwright.plans.marts.events import event_facts
from martwright.plans.marts.orders import (
    order_facts,
    build_order_facts,
    order_item_facts,
    order_totals,
)
from martwright.plans.marts.payments import payment_totals
from martwright.plans.marts.products import product_dimension
from martwright.plans.marts.revenue import DAILY_REVENUE
from martwright.plans.quality.rules import MART_CHECKS, STAGING_CHECKS
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize

# Datasets whose row counts should match; the shop takes one payment per order.
ROW_COUNT_PAIRS = [
    ("raw_orders", "fct_orders"),
    ("raw_orders", "raw_payments"),
    ("raw_order_items", "fct_order_items"),
    ("raw_events", "fct_events"),
]


def staging_datasets(shop: Shop, checks: Sequence[Check]) -> dict[str, DataFrame]:
    """Return the lookups and staging datasets required by ``checks``."""
    required = {name for check in checks for name in check.reads}
    return {
        name: shop.raw(name) if name in LOOKUPS else shop.staged(name)
        for name in required
    }


def staging_check_suite(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all lookup and staging checks, and store the orders with an unknown status."""
    datasets = staging_datasets(Shop(spark, source), STAGING_CHECKS)
    store_failures(datasets, STAGING_CHECKS, Warehouse(spark, target).failures_folder)
    return run_checks(datasets, STAGING_CHECKS)


def mart_check_suite(
    spark: SparkSession, source: str, begin: date = FIRST_DATE, today: date = TODAY
) -> DataFrame:
    """Compute the marts from the source and run all mart checks, without publishing any tables."""
    shop = Shop(spark, source)
    orders = shop.orders
    items = shop.items
    products = shop.products
    # Materialize datasets that several checks read, so their joins are computed only once.
    payments = materialize(payment_totals(shop.payments), "order-payments")
    totals = order_totals(items, products)
    customer_ltv = customer_values(
        shop.customers, shop.raw("country_codes"), orders, payments
    )
    facts, customers = run_concurrently(
        spark,
        [
            lambda: materialize(order_facts(orders, totals, payments), "order-facts"),
            lambda: with_quartiles(
                customer_ltv.select("customer_id", "lifetime_value")
            ),
        ],
    )
    datasets = {
        "order_payments": payments,
        "dim_customers": customers,
        "dim_products": product_dimension(products),
        "fct_orders": facts,
        "fct_order_items": order_item_facts(items, orders, products),
        "fct_events": event_facts(shop.events, begin, today),
        "agg_daily_revenue": DAILY_REVENUE.of(facts),
    }
    return run_checks(datasets, MART_CHECKS)


def check_stored_marts(warehouse: Warehouse) -> DataFrame:
    """Run all mart checks against the warehouse's published tables."""
    required = {name for check in MART_CHECKS for name in check.reads}
    return run_checks(
        {name: warehouse.table(name).read() for name in required}, MART_CHECKS
    )


def check_equal_rowcount(
    spark: SparkSession, source: str, begin: date = FIRST_DATE, today: date = TODAY
) -> DataFrame:
    """Compare row counts across raw and fact tables to detect dropped or duplicated rows."""
    shop = Shop(spark, source)
    datasets = {name: shop.raw(name) for name in RAW_TABLES} | {
        "fct_orders": build_order_facts(shop),
        "fct_order_items": order_item_facts(shop.items, shop.orders, shop.products),
        "fct_events": event_facts(shop.events, begin, today),
    }
    return compare_row_counts(datasets, ROW_COUNT_PAIRS)
