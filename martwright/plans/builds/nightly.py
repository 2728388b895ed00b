"""Nightly incremental warehouse update for one load day, with or without data quality checks.

All state is kept in the stored tables. Each table is published atomically and every step is
idempotent, so an interrupted run can simply be rerun. A full refresh rebuilds the fact tables but
never the snapshots, whose history cannot be reconstructed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY, sum_money
from martwright.operators.relational import union_by_name
from martwright.operators.run_log import RunRecorder
from martwright.operators.suites import PASS
from martwright.plans.builds.datasets import PARENTS, Builder
from martwright.plans.builds.gate import QualityGate
from martwright.plans.calendar import FIRST_DATE, date_of, run_time
from martwright.plans.history.snapshots import (
    CUSTOMER_TIMESTAMP_SNAPSHOT,
    ORDER_STATUS_SNAPSHOT,
    customer_rows,
    order_rows,
)
from martwright.plans.incremental.last_images import IncrementalShop
from martwright.plans.incremental.order_fact import refresh_order_fact
from martwright.plans.marts.events import event_batches
from martwright.plans.marts.revenue import update_daily_revenue
from martwright.plans.quality.rules import with_severities
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.folders import Journal
from martwright.sources.literals import literal_rows

SNAPSHOTS = {
    "snap_customers": (CUSTOMER_TIMESTAMP_SNAPSHOT, customer_rows),
    "snap_order_status": (ORDER_STATUS_SNAPSHOT, order_rows),
}

# The monetary column, if any, that a checked run sums to report each dataset's total.
REPORTED_AMOUNTS = {
    "stg_products": "price",
    "dim_products": "price",
    "dim_customers": "lifetime_value",
    "order_payments": "total_amount",
    "fct_order_items": "item_revenue",
    "fct_orders": "order_revenue",
    "agg_daily_revenue": "revenue",
}


class DayOutOfOrder(ValueError):
    """Raised when the load day precedes the latest run, which would revert tables to older data."""


@dataclass(frozen=True)
class IncrementalBuilder(Builder):
    """Incrementally updates the two fact tables and the rollup, and rebuilds the other marts."""

    lookback: int = 1
    full_refresh: bool = False

    def build(self, name: str) -> int | None:
        """Build a dataset. For the order fact, return the number of orders processed."""
        if name == "fct_orders":
            return refresh_order_fact(
                self.warehouse.table(name), self.shop, self.full_refresh
            )
        if name == "fct_events":
            batches = event_batches(self.warehouse)
            batches.run(
                self.shop.events,
                self.begin,
                self.today,
                self.lookback,
                self.full_refresh,
            )
        elif name == "agg_daily_revenue":
            update_daily_revenue(self.warehouse)
        elif not self.is_view(name):
            super().build(name)
        return None


def get_latest_run_day(warehouse: Warehouse) -> int:
    """Return the load day of the latest started run, finished or not, or 0 if there is none."""
    return (_nightly_journal(warehouse).latest()[1] or {"day": 0})["day"]


def run_nightly(
    warehouse: Warehouse,
    shop: Shop,
    day: int,
    full_refresh: bool = False,
    begin: date = FIRST_DATE,
) -> None:
    """Update both facts, both snapshots and the rollup from the shop's data as of ``day``."""
    _record_run_start(warehouse, day)
    builder = IncrementalBuilder(
        shop, warehouse, date_of(day), begin, full_refresh=full_refresh
    )

    def update(*names: str) -> None:
        for name in names:
            with run.step(name) as step:
                step.rows = builder.build(name)

    with warehouse.logged_run("nightly") as run:
        fact_tasks = [
            partial(update, "fct_orders", "agg_daily_revenue"),
            partial(update, "fct_events"),
        ]
        snapshot_tasks = [
            partial(_capture_snapshot, builder, run, name, day) for name in SNAPSHOTS
        ]
        run_concurrently(warehouse.spark, fact_tasks + snapshot_tasks)


def run_checked_nightly(
    warehouse: Warehouse,
    shop: Shop,
    day: int,
    full_refresh: bool = False,
    begin: date = FIRST_DATE,
    severities: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update all seven marts and both snapshots, skipping datasets downstream of a failed check.

    Returns one row per dataset with its ``status``, check ``failures``, and current ``row_count``
    and ``total``, and appends these rows to ``nightly_outcomes``. Snapshots capture the raw rows
    regardless of check results. A skipped fact table catches up on the next run that builds it.
    See :func:`with_severities` for ``severities``.
    """
    checks = with_severities(severities or {})
    spark = warehouse.spark
    today = date_of(day)
    _record_run_start(warehouse, day)
    days_behind = (today - (event_batches(warehouse).last_stored() or today)).days
    builder = IncrementalBuilder(
        shop,
        warehouse,
        today,
        begin,
        lookup_methods=True,
        lookback=max(days_behind, 1),
        full_refresh=full_refresh,
    )
    with warehouse.logged_run("build") as run:
        gate = QualityGate(builder, run, checks)
        snapshot_tasks = [
            partial(_capture_snapshot, builder, run, name, day) for name in SNAPSHOTS
        ]
        run_concurrently(spark, [partial(gate.build, PARENTS), *snapshot_tasks])

        outcome_rows = [
            (day, o.dataset, o.status, o.failures) for o in gate.outcomes.values()
        ]
        outcome_rows += [(day, name, PASS, 0) for name in SNAPSHOTS]
        report = literal_rows(
            spark,
            outcome_rows,
            "load_day int, dataset string, status string, failures bigint",
        ).join(_summarize_datasets(builder), "dataset", "left")
        report = report.select(
            "load_day", "dataset", "status", "failures", "row_count", "total"
        )
        staged_report = warehouse.table("nightly_outcomes").stage(report, replacing=())
        staged_report.publish()
    return staged_report.read()


def warehouse_daily_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[int] = (58, 59, 60),
    full_refresh: bool = False,
    environment: str = "dev",
    begin: date = FIRST_DATE,
) -> DataFrame:
    """Run the nightly update for each load day in ``days`` and return the daily revenue rollup.

    Days before the warehouse's latest run are skipped.
    """
    warehouse = Warehouse(spark, target, environment)
    for day in days:
        if day >= get_latest_run_day(warehouse):
            shop = IncrementalShop(warehouse, source, day, reread=full_refresh)
            run_nightly(warehouse, shop, day, full_refresh, begin)
    return warehouse.table("agg_daily_revenue").read()


def _record_run_start(warehouse: Warehouse, day: int) -> None:
    if day < get_latest_run_day(warehouse):
        raise DayOutOfOrder(
            f"day {day} cannot be run after day {get_latest_run_day(warehouse)}"
        )
    _nightly_journal(warehouse).append({"day": day})


def _nightly_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.folder}/nights")


def _capture_snapshot(builder: Builder, run: RunRecorder, name: str, day: int) -> None:
    snapshot, read_rows = SNAPSHOTS[name]
    with run.step(name):
        snapshot.capture(
            builder.warehouse.table(name), read_rows(builder.shop), run_time(day)
        )


def _summarize_datasets(builder: Builder) -> DataFrame:
    """Return the ``row_count`` and ``total`` of every dataset built by this or an earlier run."""

    def summarize(name: str) -> DataFrame:
        amount_col = REPORTED_AMOUNTS.get(name)
        total = sum_money(amount_col) if amount_col else F.lit(None).cast(MONEY)
        metrics = builder.read(name).agg(F.lit(name), F.count("*"), total)
        return metrics.toDF("dataset", "row_count", "total")

    get_table = builder.warehouse.table
    return union_by_name(
        summarize(n)
        for n in PARENTS | SNAPSHOTS
        if builder.is_view(n) or get_table(n).exists()
    )
