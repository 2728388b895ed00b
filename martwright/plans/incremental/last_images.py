"""Shop data as of a load day, maintained without deduplicating the full feeds every night."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators import upserts
from martwright.plans.shop import ShopAsOfDay, get_latest_records
from martwright.plans.warehouse import Warehouse
from martwright.sources.scratch import materialized


class IncrementalShop(ShopAsOfDay):
    """Stores the latest record of each order and customer in the warehouse, upserting new days.

    Previously processed days are assumed to be immutable. If they were corrected, set ``reread``
    to rebuild from the full feed. Rerunning an already processed day also triggers a rebuild.
    """

    def __init__(
        self, warehouse: Warehouse, source: str, day: int, reread: bool = False
    ):
        super().__init__(warehouse.spark, source, day)
        self._warehouse, self._reread = warehouse, reread
        self._current: dict[str, DataFrame] = {}
        self._locks = {"order_syncs": Lock(), "customer_syncs": Lock()}

    def last_images_of(self, feed: str) -> DataFrame:
        with self._locks[feed]:
            if feed not in self._current:
                self._current[feed] = self._caught_up(feed)
            return self._current[feed]

    def orders_changed_after(self, high_water_mark: Column) -> DataFrame:
        return self.orders.filter(F.col("updated_at") > high_water_mark)

    def _caught_up(self, feed: str) -> DataFrame:
        table = self._warehouse.table(f"last_{feed}")
        properties = {"of": self.source, "day": self.day}
        stored_properties = table.properties
        if (
            self._reread
            or stored_properties.get("of") != self.source
            or stored_properties["day"] >= self.day
        ):
            table.replace(super().last_images_of(feed), properties)
        else:
            latest_records = get_latest_records(
                self.delivered_after(feed, stored_properties["day"])
            )
            with materialized(latest_records, "delivered") as delta:
                upserts.keep_latest(table, delta, "id", "sync_id", properties)
        return table.read()
