"""Full SCD Type 2 customer history, derived from the change feed, and queries over it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import sum_money
from martwright.operators.history import (
    VALID_FROM,
    VALID_TO,
    as_of,
    join_as_of,
    build_versions_from_feed,
    filter_by_min_versions,
)
from martwright.operators.keyed import latest_per_key
from martwright.plans.marts.customers import store_customer_dimension
from martwright.plans.marts.orders import order_totals, with_totals
from martwright.plans.shop import Shop
from martwright.plans.staging.datasets import clean
from martwright.sources.scratch import materialize

ADDRESS_COLUMNS = ("address", "city", "country_code")


def get_timestamped_changes(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the change records that are not deletes and have a non-null ``updated_at``."""
    valid_changes = feed.filter("not _deleted and updated_at is not null")
    return valid_changes.select("sync_id", "id", *columns, "updated_at")


def customer_history(shop: Shop, columns: Sequence[str]) -> DataFrame:
    """Return one version per customer ``id`` and ``updated_at``, with raw ``columns`` values."""
    changes = get_timestamped_changes(shop.raw("customer_syncs"), columns)
    return build_versions_from_feed(changes, "id", "updated_at", "sync_id").drop(
        "sync_id"
    )


def get_current_versions(shop: Shop, columns: Sequence[str]) -> DataFrame:
    """Return the record for each customer's current version without sorting the full history."""
    changes = get_timestamped_changes(shop.raw("customer_syncs"), columns)
    return latest_per_key(changes, "id", ["updated_at", "sync_id"]).drop("sync_id")


def customers_as_of(
    spark: SparkSession, source: str, moment: datetime = datetime(2026, 8, 1, 12)
) -> DataFrame:
    """Return each customer's version as of ``moment`` and whether it was later superseded."""
    history = customer_history(
        Shop(spark, source), ["first_name", "last_name", "email", *ADDRESS_COLUMNS]
    )
    return as_of(history, moment).withColumn("later_superseded", F.isnotnull(VALID_TO))


def customer_multi_version_history(
    spark: SparkSession, source: str, at_least: int = 2
) -> DataFrame:
    """Return the full address history of customers with ``at_least`` or more versions."""
    history = materialize(
        customer_history(Shop(spark, source), ["city", "address"]), "history"
    )
    return filter_by_min_versions(history, "id", at_least)


def orders_point_in_time_join(spark: SparkSession, source: str) -> DataFrame:
    """Join each order to the customer's address as of the time the order was placed."""
    shop = Shop(spark, source)
    return _join_customer_as_of_order(shop, shop.orders, ADDRESS_COLUMNS)


def dim_customers_from_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from the current versions so that it matches the history."""
    shop = Shop(spark, source)
    columns = [
        "first_name",
        "last_name",
        "email",
        *ADDRESS_COLUMNS,
        "created_at",
        "_synced_at",
    ]
    customers = clean("stg_customers", get_current_versions(shop, columns))
    return store_customer_dimension(shop, customers, target)


def revenue_by_region_as_was(spark: SparkSession, source: str) -> DataFrame:
    """Return daily revenue by the customer's region at order time and by their current region."""
    shop = Shop(spark, source)
    orders = shop.live_orders.filter(F.isnotnull("ordered_at"))
    orders_with_country = _join_customer_as_of_order(
        shop, orders, ["country_code"]
    ).drop(VALID_FROM, VALID_TO)
    # Pre-aggregate by customer and date so that high-volume customers don't skew the next join.
    customer_revenue = (
        with_totals(orders_with_country, order_totals(shop.items, shop.products))
        .groupBy(
            "customer_id", F.to_date("ordered_at").alias("order_date"), "country_code"
        )
        .agg(F.sum("order_revenue").alias("revenue"))
    )
    current_countries = get_current_versions(shop, ["country_code"])
    current_countries = current_countries.selectExpr(
        "id as customer_id", "country_code as country_now"
    )
    attributed_revenue = customer_revenue.join(
        current_countries, "customer_id", "left"
    ).selectExpr(
        "order_date",
        "stack(2, upper(country_code), revenue, null, upper(country_now), null, revenue)"
        " as (country_code, revenue_then, revenue_now)",
    )
    return (
        attributed_revenue.join(shop.raw("country_codes"), "country_code", "left")
        .groupBy("order_date", "region")
        .agg(*(sum_money(name).alias(name) for name in ("revenue_then", "revenue_now")))
    )


def _join_customer_as_of_order(
    shop: Shop, orders: DataFrame, columns: Sequence[str]
) -> DataFrame:
    history = customer_history(shop, columns).withColumnRenamed("id", "customer_id")
    order_keys = orders.select("order_id", "customer_id", "ordered_at")
    return join_as_of(
        order_keys, materialize(history, "history"), "customer_id", at="ordered_at"
    )
