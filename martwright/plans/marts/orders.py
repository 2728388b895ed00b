"""Sales fact tables at line item and order grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.keys import surrogate_key
from martwright.functions.money import MONEY, money_or_zero
from martwright.operators.keyed import join_by_key, disable_broadcast
from martwright.plans.marts.payments import payment_totals
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse


def line_revenue() -> Column:
    """Compute line item revenue at the price charged, which may differ from the list price."""
    return F.col("quantity") * F.col("unit_price")


def catalog_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Filter to line items with a matching product. Only these count as sales."""
    return items.join(products, "product_id", "left_semi")


def lines_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join line items to orders, splitting very large orders across partitions to limit skew."""
    return join_by_key(items, orders, "order_id", spread_by="order_item_id")


def order_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``order_revenue`` and ``item_count`` (in units) for each order with line items."""
    return (
        catalog_lines(items, products)
        .groupBy("order_id")
        .agg(
            F.sum(line_revenue()).alias("order_revenue"),
            F.sum("quantity").alias("item_count"),
        )
    )


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join :func:`order_totals` to orders, defaulting to 0 for orders without line items."""
    return orders.join(totals, "order_id", "left").withColumns(
        {
            "order_revenue": money_or_zero("order_revenue"),
            "item_count": F.zeroifnull("item_count"),
        }
    )


def order_facts(
    orders: DataFrame, totals: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Return every staged order with its revenue, units and amount paid.

    Line items and payments are pre-aggregated per order. This prevents join fan-out, reduces very
    large orders to one row before the shuffle, and lets both joins use the same partitioning.
    """
    amounts_paid = order_payments.select(
        "order_id", F.col("total_amount").alias("amount_paid")
    )
    orders_with_totals = with_totals(orders.drop("synced_at"), totals)
    joined = orders_with_totals.join(
        disable_broadcast(amounts_paid), "order_id", "left"
    )
    return joined.withColumn("amount_paid", money_or_zero("amount_paid"))


def build_order_facts(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Build facts for ``orders`` (default: all). Spark prunes joins whose columns are unused."""
    orders = shop.orders if orders is None else orders
    totals = order_totals(shop.items, shop.products)
    return order_facts(orders, totals, payment_totals(shop.payments))


def order_item_facts(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich line items with order and product details, dropping items missing either match."""
    return (
        lines_with_orders(items, orders)
        .join(products, "product_id")
        .select(
            surrogate_key("order_id", "product_id").alias("order_item_key"),
            "order_item_id",
            "order_id",
            "customer_id",
            "ordered_at",
            "product_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            line_revenue().cast(MONEY).alias("item_revenue"),
        )
    )


def fct_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fully refresh the order fact table, overwriting any existing data."""
    return Warehouse(spark, target).store(
        "fct_orders", build_order_facts(Shop(spark, source))
    )


def fct_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the line item fact table, with a surrogate key hashed from order and product IDs."""
    shop = Shop(spark, source)
    facts = order_item_facts(shop.items, shop.orders, shop.products)
    return Warehouse(spark, target).store("fct_order_items", facts)
