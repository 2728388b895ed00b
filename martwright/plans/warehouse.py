"""Access to warehouse tables, and partition expressions for the large ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.text import quoted
from martwright.operators.history import BY_CLOSING_MONTH
from martwright.operators.landing import BATCH_DAY
from martwright.operators.run_log import RunRecorder, log_runs
from martwright.session import run_concurrently
from martwright.sources.folders import Folder
from martwright.sources.scratch import scratch_path
from martwright.sources.tables import Table

# Orders mostly change in the days after they are placed, so older partitions are rarely rewritten.
_BY_ORDER_WEEK = "trunc(date(ordered_at), 'week')"
_BY_OPENING_QUARTER = "trunc(date(created_at), 'quarter')"

PARTITIONS = {
    "raw_orders": BATCH_DAY,
    "raw_order_items": BATCH_DAY,
    "raw_payments": BATCH_DAY,
    "raw_events": BATCH_DAY,
    "raw_customers": f"{BATCH_DAY} div 7",
    "ingested_events": BATCH_DAY,
    "event_quarantine": BATCH_DAY,
    "orders": _BY_ORDER_WEEK,
    "customers": _BY_OPENING_QUARTER,
    "last_order_syncs": _BY_ORDER_WEEK,
    "last_customer_syncs": _BY_OPENING_QUARTER,
    "fct_orders": _BY_ORDER_WEEK,
    "fct_events": "event_date",
    "snap_customers": BY_CLOSING_MONTH,
    "snap_order_status": BY_CLOSING_MONTH,
    "snap_customer_details": BY_CLOSING_MONTH,
    "snap_addresses": BY_CLOSING_MONTH,
    "live_events": "event_date",
    "live_traffic": "trunc(date(hour_start), 'month')",
    "live_orders": _BY_ORDER_WEEK,
    "live_revenue_orders": _BY_ORDER_WEEK,
    "live_payment_matches": _BY_ORDER_WEEK,
    # Co-locate nearby ids, and cap the partition count at 1,024 even if the ids are sparse.
    "live_waiting_payments": "pmod(shiftright(order_id, 16), 1024)",
    "live_customer_history": BY_CLOSING_MONTH,
}


class Warehouse:
    """The tables stored under ``target``, which defaults to a new, empty scratch location.

    ``writer`` is recorded on every table published through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        environment: str = "dev",
        writer: str | None = None,
    ):
        self.spark = spark
        self.folder = (target or scratch_path(spark, "warehouse")).rstrip("/")
        self.environment = environment
        self.writer = writer

    @property
    def failures_folder(self) -> str:
        """The folder for rows that failed data quality checks."""
        return f"{self.folder}/check_failures"

    def stream_folder(self, name: str) -> str:
        """Return the folder where a stream checkpoints its progress."""
        return f"{self.folder}/streams/{name}"

    def table(self, name: str, variant: str | None = None) -> Table:
        """Return a table by name. Variants are separate tables with the same partitioning."""
        path = f"{self.folder}/{name}_{variant}" if variant else f"{self.folder}/{name}"
        return Table(self.spark, path, PARTITIONS.get(name), self.writer)

    def tables(self) -> dict[str, Table]:
        """Return all published tables, keyed by name."""
        candidates = {
            name: self.table(name) for name in Folder(self.spark, self.folder).names()
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def expose(self) -> None:
        """Register the currently published version of each table as a temporary view."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(quoted(name))

    def seeded(self, name: str, df: DataFrame) -> Table:
        """Return a table, initializing it from ``df`` if it doesn't exist yet."""
        table = self.table(name)
        if not table.exists():
            table.replace(df)
        return table

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored data."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    @contextmanager
    def logged_run(self, command: str) -> Iterator[RunRecorder]:
        """Yield a run recorder and log its step results and summary on exit, even on failure."""
        recorder = RunRecorder(command, self.environment)
        try:
            yield recorder
        finally:
            results = recorder.results(self.spark)
            run_concurrently(
                self.spark,
                [
                    lambda: self.table("run_results").append(results),
                    lambda: log_runs(self.table("run_log"), results),
                ],
            )
