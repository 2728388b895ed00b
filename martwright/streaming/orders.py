"""Streaming jobs for the order change feed. Stale late arrivals never overwrite newer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY
from martwright.operators import upserts
from martwright.operators.keyed import in_key_range, latest_per_key, semi_join
from martwright.plans.marts.orders import order_totals, with_totals
from martwright.plans.shop import IS_NOT_CANCELLED, Shop
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table
from martwright.streaming.runner import MicroBatch, Runner
from martwright.streaming.shop import StreamJob

VERSION_ORDER = ("updated_at", "sync_id")

_ROLLUP_SCHEMA = (
    f"order_date date, orders_count bigint, revenue {MONEY}, items_sold bigint"
)


def order_states(feed_df: DataFrame) -> DataFrame:
    """Standardize the order feed's columns, keeping ``sync_id`` as a tiebreaker."""
    return feed_df.select(
        F.col("id").alias("order_id"),
        "customer_id",
        F.lower("status").alias("status"),
        "ordered_at",
        *VERSION_ORDER,
    )


def maintain_latest_orders(feed_df: DataFrame, table: Table, runner: Runner) -> None:
    """Upsert the latest record for each order into ``table``."""
    orders_df = order_states(feed_df)
    table.create_if_absent(orders_df.schema)

    def upsert_batch(batch: MicroBatch) -> None:
        with materialized(
            latest_per_key(batch.rows, "order_id", VERSION_ORDER), "orders"
        ) as updates_df:
            upserts.keep_latest(table, updates_df, "order_id", VERSION_ORDER)

    runner.run(orders_df, upsert_batch)


def maintain_daily_revenue(
    feed_df: DataFrame,
    items_df: DataFrame,
    products_df: DataFrame,
    rollup: Table,
    contributions: Table,
    runner: Runner,
) -> None:
    """Incrementally maintain daily order counts, revenue and units sold.

    Each micro-batch aggregates the static line items of its own orders only. ``contributions``
    stores what each order adds to the rollup. When an order changes, its old contribution is
    subtracted and the new one added, so no date is ever recomputed. The rollup is published first,
    since its delta can only be computed from the old contributions.
    """
    orders_df = order_states(feed_df).drop("customer_id")
    rollup.create_if_absent(_ROLLUP_SCHEMA)
    contributions.create_if_absent(
        with_totals(orders_df, order_totals(items_df, products_df)).schema
    )
    # Totals may differ after a restart. Use them as tiebreakers so both tables pick the same row.
    order_by = (*VERSION_ORDER, "order_revenue", "item_count")

    def process_batch(batch: MicroBatch) -> None:
        in_range = in_key_range(batch.rows, "order_id")
        latest_df = latest_per_key(batch.rows, "order_id", VERSION_ORDER)
        lines_df = items_df.filter(in_range).join(
            latest_df.select("order_id"), "order_id", "left_semi"
        )
        totals_df = order_totals(lines_df, products_df)
        with materialized(with_totals(latest_df, totals_df), "orders") as updates_df:
            if not batch.is_in(rollup):
                before_df = semi_join(
                    contributions.read().filter(in_range), updates_df, "order_id"
                )
                after_df = latest_per_key(
                    before_df.unionByName(updates_df), "order_id", order_by
                )
                rollup.replace(
                    _adjust_rollup(rollup.read(), before_df, after_df), batch.receipt
                )
            upserts.keep_latest(contributions, updates_df, "order_id", order_by)

    runner.run(orders_df, process_batch)


def stream_order_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the change feed into the orders table, keeping the latest record for each order."""
    job = StreamJob(spark, source, target, "orders", interval)
    table = job.table("live_orders")
    maintain_latest_orders(job.raw("order_syncs"), table, job.runner)
    return table.read()


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily revenue, adjusting for cancellations and order date changes."""
    job = StreamJob(spark, source, target, "revenue", interval)
    shop = Shop(spark, source)
    rollup = job.table("live_revenue")
    contributions = job.table("live_revenue_orders")
    feed_df = job.raw("order_syncs")
    maintain_daily_revenue(
        feed_df, shop.items, shop.products, rollup, contributions, job.runner
    )
    return rollup.read()


def _adjust_rollup(
    rollup_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Subtract the contributions of ``before_df`` from the rollup and add those of ``after_df``."""
    combined_df = rollup_df.union(_rollup_contributions(before_df, -1)).union(
        _rollup_contributions(after_df, 1)
    )
    sums = [
        F.sum(name).alias(name) for name in ("orders_count", "revenue", "items_sold")
    ]
    return combined_df.groupBy("order_date").agg(*sums).filter("orders_count > 0")


def _rollup_contributions(orders_df: DataFrame, sign: int) -> DataFrame:
    """Return rollup deltas for non-cancelled orders. ``sign`` is 1 to add or -1 to retract."""
    return orders_df.filter(IS_NOT_CANCELLED).select(
        F.to_date("ordered_at").alias("order_date"),
        F.lit(sign).alias("orders_count"),
        (F.col("order_revenue") * sign).alias("revenue"),
        (F.col("item_count") * sign).alias("items_sold"),
    )
