"""Readers for the shop's source data, either current or as of an earlier load day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.keyed import latest_per_key
from martwright.operators.landing import BATCH_DAY
from martwright.plans.declarations import LOOKUPS, SOURCES
from martwright.plans.staging.datasets import STAGING, clean
from martwright.sources.literals import collect_as_literals

# Orders that count toward business metrics. Includes returned orders; excludes null statuses.
IS_NOT_CANCELLED = "status <> 'cancelled'"
# Non-cancelled orders whose payment is not refunded.
IS_NOT_CANCELLED_OR_RETURNED = f"{IS_NOT_CANCELLED} and status <> 'returned'"


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the most recently synced record for each id in a change feed."""
    return latest_per_key(feed, "id", "sync_id")


class Shop:
    """Reads the declared tables of a source folder, raw or staged.

    A table's files are listed once, so all parts of a job see the same rows.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.source = spark, source
        self._opened: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Read a raw table, change feed or lookup table."""
        if name not in self._opened:
            self._opened[name] = SOURCES[name].read(self.spark, self.source)
        return self._opened[name]

    def staged(self, name: str) -> DataFrame:
        """Return a staging dataset by name. The properties below provide shortcuts."""
        return clean(name, self.raw(STAGING[name].raw))

    def delivered_after(self, feed: str, day: int) -> DataFrame:
        """Return the feed's records delivered after load day ``day``."""
        return self.raw(feed).filter(F.col(BATCH_DAY) > day)

    def orders_changed_after(self, watermark: Column) -> DataFrame:
        """Return the staged orders whose ``updated_at`` is strictly after ``watermark``."""
        return self.orders.filter(F.col("updated_at") > watermark)

    @property
    def customers(self) -> DataFrame:
        return self.staged("stg_customers")

    @property
    def products(self) -> DataFrame:
        return self.staged("stg_products")

    @property
    def orders(self) -> DataFrame:
        return self.staged("stg_orders")

    @property
    def live_orders(self) -> DataFrame:
        return self.orders.filter(IS_NOT_CANCELLED)

    @property
    def items(self) -> DataFrame:
        return self.staged("stg_order_items")

    @property
    def payments(self) -> DataFrame:
        return self.staged("stg_payments")

    @property
    def events(self) -> DataFrame:
        return self.staged("stg_events")


class ShopAsOfDay(Shop):
    """A point-in-time view of the source data as of the end of load day ``day``.

    Orders and customers are overwritten in place, so their past state is rebuilt from the change
    feeds. The product catalog and lookup tables are always read in full.
    """

    def __init__(self, spark: SparkSession, source: str, day: int):
        super().__init__(spark, source)
        self.day = day

    def raw(self, name: str) -> DataFrame:
        if name == "raw_orders":
            return self.last_images_of("order_syncs").drop("sync_id")
        if name == "raw_customers":
            customers = self.last_images_of("customer_syncs")
            return customers.filter("not _deleted").drop("sync_id", "_deleted")
        if name == "raw_products" or name in LOOKUPS:
            return super().raw(name)
        return super().raw(name).filter(F.col(BATCH_DAY) <= self.day)

    def last_images_of(self, feed: str) -> DataFrame:
        return get_latest_records(self.raw(feed))

    def orders_changed_after(self, watermark: Column) -> DataFrame:
        # Only a later sync can supersede a record, so everything before the first record past
        # the watermark can be filtered out before the shuffle.
        feed = self.raw("order_syncs")
        is_changed = F.col("updated_at") > watermark
        [min_sync_id] = collect_as_literals(feed.filter(is_changed), F.min("sync_id"))
        recent_syncs = feed.filter(F.col("sync_id") >= min_sync_id)
        return clean("stg_orders", get_latest_records(recent_syncs)).filter(is_changed)
