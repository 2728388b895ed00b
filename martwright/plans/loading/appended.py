"""Ingestion of the append-only tables: order items, payments and events."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY, cents_to_dollars
from martwright.operators.landing import BATCH_DAY, GapInLoad
from martwright.operators.relational import union_by_name
from martwright.plans.calendar import FIRST_DATE, date_of
from martwright.plans.loading.events import classify_lines, malformed_lines, new_events
from martwright.plans.marts.events import event_batches
from martwright.plans.shop import Shop
from martwright.plans.staging.datasets import clean
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.literals import literal_rows
from martwright.sources.tables import Draft, publish_atomically

log = logging.getLogger(__name__)

APPENDED_TABLES = ("raw_order_items", "raw_payments", "raw_events")


@dataclass(frozen=True)
class AppendLoader:
    """Loads the shop's data into one partition per load day and updates the event fact table.

    Events come from ``raw_events`` and from text lines; malformed lines are quarantined. Each call
    publishes its rows and the list of loaded days atomically across all tables, so an interrupted
    call is safe to retry. ``call_id`` identifies the call in :meth:`summary`.
    """

    shop: Shop
    warehouse: Warehouse
    begin: date = FIRST_DATE

    def loaded_through(self) -> int:
        """Return the last loaded day, even if it had no rows. Loaded days are always contiguous."""
        return len(self._calls())

    def load_through(self, day: int, call_id: int | None = None) -> None:
        """Load every day up to and including ``day`` that is not loaded yet."""
        self._load(range(self.loaded_through() + 1, day + 1), call_id)

    def load_day(self, day: int, call_id: int | None = None) -> None:
        """Load the next day, or overwrite the partitions of an already loaded day."""
        if day < 1:
            raise ValueError("load days are counted from 1")
        if day > (next_day := self.loaded_through() + 1):
            raise GapInLoad(f"day {day} cannot be loaded before day {next_day}")
        self._load(range(day, day + 1), call_id)

    def summary(self) -> DataFrame:
        """Return the last call id, row count, total and fact row count per table and loaded day."""
        items, payments, events = (
            self.warehouse.table(name).read() for name in APPENDED_TABLES
        )
        fact = (
            self.warehouse.table("fct_events")
            .read()
            .selectExpr("event_id", "event_id as id")
        )
        table_measures = [
            (
                items,
                F.sum(F.col("quantity") * cents_to_dollars("unit_price_cents")).alias(
                    "total"
                ),
            ),
            (payments, F.sum(cents_to_dollars("amount_cents")).alias("total")),
            (events.join(fact, "id", "left"), F.count("event_id").alias("fact_rows")),
        ]
        metrics = union_by_name(
            df.groupBy(F.col(BATCH_DAY).alias("batch_day")).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                measure,
            )
            for name, (df, measure) in zip(APPENDED_TABLES, table_measures, strict=True)
        )
        loaded_days = literal_rows(
            self.warehouse.spark,
            [
                (name, *entry)
                for name in APPENDED_TABLES
                for entry in enumerate(self._calls(), 1)
            ],
            "table_name string, batch_day int, last_call int",
        )
        is_events_table = F.col("table_name") == "raw_events"
        return loaded_days.join(
            metrics, ["table_name", "batch_day"], "left"
        ).withColumns(
            {
                "row_count": F.zeroifnull("row_count"),
                "total": F.when(~is_events_table, F.zeroifnull("total")).cast(MONEY),
                "fact_rows": F.when(is_events_table, F.zeroifnull("fact_rows")),
            }
        )

    def _calls(self) -> list[int]:
        """Return the id of the call that last loaded each day, starting from day 1."""
        return self.warehouse.table("raw_events").properties.get("loaded_by", [])

    def _load(self, days: range, call_id: int | None) -> None:
        events = self.warehouse.table("raw_events")
        if days or not events.exists():
            call_ids = self._calls()
            call_ids[days.start - 1 : days.stop - 1] = len(days) * [
                call_id or max(call_ids, default=0) + 1
            ]
            incoming = self._deliveries(days).items()
            staging_tasks = [
                partial(self._stage, name, df, days) for name, df in incoming
            ]
            publish_atomically(
                run_concurrently(self.warehouse.spark, staging_tasks),
                {"loaded_by": call_ids},
            )
        batches = event_batches(self.warehouse)
        today = date_of(self.loaded_through())
        batches.follow(events, partial(clean, "stg_events"), self.begin, today)

    def _deliveries(self, days: range) -> dict[str, DataFrame]:
        day_filter = F.col(BATCH_DAY).between(days.start, days.stop - 1)
        incoming = {
            name: self.shop.raw(name).filter(day_filter) for name in APPENDED_TABLES
        }
        lines = self.shop.raw("event_lines")
        [[max_line_id]] = lines.filter(day_filter).agg(F.max("line_id")).collect()
        if max_line_id is None:
            return incoming | {"event_quarantine": lines.limit(0)}
        # A line can duplicate a line from any load day, but never one with a higher line_id.
        candidate_lines = lines.filter(F.col("line_id") <= max_line_id)
        classified_lines = classify_lines(
            candidate_lines, self.shop.raw("raw_events")
        ).filter(day_filter)
        return incoming | {
            "raw_events": incoming["raw_events"].unionByName(
                new_events(classified_lines)
            ),
            "event_quarantine": malformed_lines(classified_lines),
        }

    def _stage(self, name: str, df: DataFrame, days: range) -> Draft:
        table = self.warehouse.table(name)
        if table.partition_by != BATCH_DAY:
            raise ValueError(f"{table.path} must be partitioned by {BATCH_DAY}")
        table.create_if_absent(df.schema)
        return table.stage(df, replacing=days)


def append_tables_daily_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calls: Sequence[str] = ("through 30", "day 33", "through 63", "day 59"),
    begin: date = FIRST_DATE,
) -> DataFrame:
    """Load order items, payments and events by day, and return a summary of each loaded day.

    Each entry in ``calls`` loads either ``through`` a day or exactly one ``day``. A call that would
    leave a gap is rejected without changing any data; the remaining calls still run.
    """
    loader = AppendLoader(Shop(spark, source), Warehouse(spark, target), begin)
    actions = {"through": loader.load_through, "day": loader.load_day}
    for call_id, (action, day) in enumerate(map(str.split, calls), 1):
        try:
            actions[action](int(day), call_id)
        except GapInLoad as error:
            log.warning("call %d was refused: %s", call_id, error)
    return loader.summary()
