"""The six staging datasets. Cleaning happens here once, without trimming or dropping rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.money import cents_to_dollars_sql
from martwright.functions.text import title_case_sql
from martwright.operators.relational import limit_in_dev, filter_time_window
from martwright.plans.declarations import SOURCES

DEVELOPMENT_EVENTS = 50_000


@dataclass(frozen=True)
class Staging:
    """A staging definition: the raw table, the alias for its ``id``, and other columns as SQL."""

    raw: str
    key: str
    columns: Sequence[str]

    @property
    def projection(self) -> list[str]:
        return [f"id as {self.key}", *self.columns]


STAGING = {
    "stg_customers": Staging(
        "raw_customers",
        "customer_id",
        [
            f"{title_case_sql('first_name')} as first_name",
            f"{title_case_sql('last_name')} as last_name",
            "lower(email) as email",
            "address",
            "city",
            "upper(country_code) as country_code",
            "created_at",
            "updated_at",
            "_synced_at as synced_at",
        ],
    ),
    "stg_products": Staging(
        "raw_products",
        "product_id",
        [
            "name as product_name",
            "category",
            f"{cents_to_dollars_sql('price_cents')} as price",
            "created_at",
        ],
    ),
    "stg_orders": Staging(
        "raw_orders",
        "order_id",
        [
            "customer_id",
            "lower(status) as status",
            "ordered_at",
            "updated_at",
            "_synced_at as synced_at",
        ],
    ),
    "stg_order_items": Staging(
        "raw_order_items",
        "order_item_id",
        [
            "order_id",
            "product_id",
            "quantity",
            f"{cents_to_dollars_sql('unit_price_cents')} as unit_price",
        ],
    ),
    "stg_payments": Staging(
        "raw_payments",
        "payment_id",
        [
            "order_id",
            "lower(payment_method) as payment_method",
            f"{cents_to_dollars_sql('amount_cents')} as amount",
            "paid_at",
        ],
    ),
    "stg_events": Staging(
        "raw_events", "event_id", ["customer_id", "event_type", "page", "event_ts"]
    ),
}


def clean(name: str, raw: DataFrame) -> DataFrame:
    """Apply the projection of staging dataset ``name`` to a raw batch or streaming DataFrame."""
    return raw.selectExpr(*STAGING[name].projection)


def staging_view(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Register and return staging dataset ``name`` as a view over the source's current rows."""
    staging = STAGING[name]
    return SOURCES[staging.raw].expose(spark, source, name, staging.projection)


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Stage customers with title-cased names, lowercase emails and uppercase country codes."""
    return staging_view(spark, source, "stg_customers")


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    """Stage products with list prices in dollars."""
    return staging_view(spark, source, "stg_products")


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stage orders with a lowercase status and the ``updated_at`` used by incremental jobs."""
    return staging_view(spark, source, "stg_orders")


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Stage order lines with the charged unit price in dollars."""
    return staging_view(spark, source, "stg_order_items")


def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    """Stage payments with a lowercase payment method and the amount in dollars."""
    return staging_view(spark, source, "stg_payments")


def stg_events(
    spark: SparkSession,
    source: str,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Stage clickstream events, including anonymous ones, optionally within ``[start, end)``."""
    return filter_time_window(
        staging_view(spark, source, "stg_events"), "event_ts", start, end
    )


def events_dev_cap(
    spark: SparkSession, source: str, environment: str = "dev", enabled: bool = True
) -> DataFrame:
    """Return at most 50,000 events to speed up dev runs, or all events in other environments."""
    events = clean("stg_events", SOURCES["raw_events"].read(spark, source))
    return limit_in_dev(events, environment, enabled, DEVELOPMENT_EVENTS)
