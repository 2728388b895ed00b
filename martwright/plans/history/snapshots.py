"""SCD Type 2 snapshots, captured by comparing the shop's tables between runs.

Snapshots read raw rows so that later changes to cleaning logic cannot rewrite history. Each job
runs once per load day in ``days``, skipping days before the snapshot's latest run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.history import VALID_FROM, VALID_TO, current
from martwright.operators.relational import diff_rows, union_tables
from martwright.operators.snapshots import (
    CHANGED_AT,
    IS_DELETED,
    VERSION_ID,
    HardDeletes,
    Snapshot,
    last_run,
)
from martwright.plans.calendar import LAST_DELIVERED_DAY, run_time
from martwright.plans.declarations import CUSTOMER_COLUMNS, ORDER_COLUMNS
from martwright.plans.shop import Shop, ShopAsOfDay
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table

CUSTOMER_RUN_DAYS = (20, 40, LAST_DELIVERED_DAY)
ORDER_RUN_DAYS = (30, 31, LAST_DELIVERED_DAY)

CUSTOMER_TIMESTAMP_SNAPSHOT = Snapshot("id", updated_at="updated_at")
ORDER_STATUS_SNAPSHOT = Snapshot("id", compare=["status"])
ALL_COLUMNS_SNAPSHOT = Snapshot("id", compare="all", far_future=True)


def customer_rows(shop: Shop) -> DataFrame:
    """Return raw customers without the load metadata columns, which snapshots do not track."""
    return shop.raw("raw_customers").select(*CUSTOMER_COLUMNS)


def order_rows(shop: Shop) -> DataFrame:
    """Return raw orders without the load metadata columns."""
    return shop.raw("raw_orders").select(*ORDER_COLUMNS)


def snap_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = CUSTOMER_RUN_DAYS,
) -> DataFrame:
    """Snapshot customers for each load day in ``days``, detecting changes by ``updated_at``."""
    table = Warehouse(spark, target).table("snap_customers")
    return _capture_snapshots(
        CUSTOMER_TIMESTAMP_SNAPSHOT, table, customer_rows, source, days
    )


def snapshot_drift_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = CUSTOMER_RUN_DAYS,
) -> DataFrame:
    """Snapshot customers for each of ``days``, then diff the current versions against the source.

    The timestamp strategy misses edits that leave ``updated_at`` unchanged, and the versions of
    deleted accounts stay open.
    """
    current_versions = current(snap_customers(spark, source, target, days)).select(
        *CUSTOMER_COLUMNS
    )
    source_customers = customer_rows(ShopAsOfDay(spark, source, days[-1]))
    return diff_rows(
        current_versions, source_customers, sides=("history", "source")
    ).drop("copies")


def snap_order_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = ORDER_RUN_DAYS,
) -> DataFrame:
    """Snapshot order statuses for each load day in ``days``, timestamped with the run time."""
    table = Warehouse(spark, target).table("snap_order_status")
    return _capture_snapshots(ORDER_STATUS_SNAPSHOT, table, order_rows, source, days)


def snapshot_all_columns_sentinel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = CUSTOMER_RUN_DAYS,
) -> DataFrame:
    """Capture changes to any customer column; current versions end on 9999-12-31, not null."""
    table = Warehouse(spark, target).table("snap_customer_details")
    return _capture_snapshots(
        ALL_COLUMNS_SNAPSHOT, table, customer_rows, source, days
    ).drop(VERSION_ID, CHANGED_AT)


def snapshot_hard_deletes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = CUSTOMER_RUN_DAYS,
) -> DataFrame:
    """Snapshot customer addresses under each hard-delete ``policy`` and return all versions."""
    warehouse = Warehouse(spark, target)
    address_cols = ["address", "city"]
    tables = {
        policy.value: warehouse.table("snap_addresses", policy)
        for policy in HardDeletes
    }

    def capture(policy: str, addresses: DataFrame, day: int) -> None:
        if run_time(day) >= last_run(tables[policy]):
            snapshot = Snapshot("id", compare=address_cols, hard_deletes=policy)
            snapshot.capture(tables[policy], addresses, run_time(day))

    for day in days:
        addresses = customer_rows(ShopAsOfDay(spark, source, day)).select(
            "id", *address_cols
        )
        addresses = materialize(addresses, "homes")
        run_concurrently(
            spark, [partial(capture, policy, addresses, day) for policy in tables]
        )

    versions = union_tables(
        {policy: t.read() for policy, t in tables.items()}, label="policy"
    )
    return versions.fillna({IS_DELETED: False}).select(
        "policy", "id", *address_cols, IS_DELETED, VALID_FROM, VALID_TO
    )


def _capture_snapshots(
    snapshot: Snapshot,
    table: Table,
    read_rows: Callable[[Shop], DataFrame],
    source: str,
    days: Sequence[int],
) -> DataFrame:
    for day in days:
        if run_time(day) >= last_run(table):
            snapshot.capture(
                table, read_rows(ShopAsOfDay(table.spark, source, day)), run_time(day)
            )
    return table.read()
