"""Incremental loading of a fact table, with one replaceable batch per event date.

However many dates a run covers, it reads the source once and writes them in one job. The dates
to reprocess depend on the run date, not on the data: a row that arrives after the lookback
window is only picked up by a backfill.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import dates_between
from martwright.operators.relational import (
    union_by_name,
    filter_time_window,
    union_tables,
)
from martwright.sources.literals import literal_rows
from martwright.sources.tables import Table

log = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)
STORED, FAILED = "stored", "failed"
# If this many dates from across a failed job's range also fail individually, assume an outage.
PROBED_DATES = 3


@dataclass(frozen=True)
class DailyBatches:
    """Maintains ``table``, partitioned by the date of the source's ``event_time``."""

    table: Table
    event_time: str

    def run(
        self,
        source_df: DataFrame,
        begin: date,
        today: date,
        lookback: int = 1,
        full_refresh: bool = False,
    ) -> None:
        """Reprocess ``today`` and the previous ``lookback`` days.

        The first run, or a full refresh, builds ``begin`` through ``today``.
        """
        if lookback < 0:
            raise ValueError("lookback cannot be negative")
        if self.table.exists() and not full_refresh:
            start = max(begin, today - lookback * ONE_DAY)
            self.replace_dates(source_df, dates_between(start, today + ONE_DAY))
        else:
            dates = dates_between(begin, today + ONE_DAY)
            self.table.replace(
                self._rows_of(source_df, dates),
                _build_attempt_properties({}, dates, STORED),
            )

    def backfill(self, source_df: DataFrame, start: date, end: date) -> None:
        """Overwrite the partitions from ``start`` (inclusive) to ``end`` (exclusive)."""
        if start >= end:
            raise ValueError(f"the range from {start} to {end} holds no date")
        self.replace_dates(source_df, dates_between(start, end))

    def replace_dates(self, source_df: DataFrame, dates: Sequence[date]) -> None:
        """Atomically overwrite these date partitions. A date without source rows is emptied."""
        properties = _build_attempt_properties(self._outcomes(), dates, STORED)
        self.table.replace_partitions(
            self._rows_of(source_df, dates), dates, properties
        )

    def catch_up(self, source_df: DataFrame, begin: date, today: date) -> DataFrame:
        """Overwrite only the dates whose stored and source row counts differ, and return them.

        In an append-only source those are exactly the dates that are missing late-arriving rows.
        The comparison reads one column and collects at most one row per date to the driver.
        """
        partition_column = self.table.partition_by
        dates = dates_between(begin, today + ONE_DAY)
        expected_df = self._rows_of(source_df, dates)
        self.table.create_if_absent(expected_df.schema)
        sides = {"stored_rows": self.table.read(dates), "source_rows": expected_df}
        count_exprs = (F.count_if(F.col("side") == side).alias(side) for side in sides)
        counts_df = (
            union_tables(sides, label="side")
            .groupBy(partition_column)
            .agg(*count_exprs)
        )
        stale_partitions = counts_df.filter("stored_rows <> source_rows").collect()
        if stale_partitions:
            self.replace_dates(
                source_df, [row[partition_column] for row in stale_partitions]
            )
        return literal_rows(
            self.table.spark, stale_partitions, counts_df.schema.simpleString()
        )

    def follow(
        self,
        raw_table: Table,
        clean: Callable[[DataFrame], DataFrame],
        begin: date,
        today: date,
    ) -> None:
        """Sync with a source table: process new dates and dates with added or removed rows.

        The source's folder list is committed with the fact table, so the next call recovers from
        an interrupted one.
        """
        source_df = clean(raw_table.read())
        partition_column = self.table.partition_by
        self.table.create_if_absent(self._rows_of(source_df, []).schema)
        dates = dates_between(begin, today + ONE_DAY)
        if changes := raw_table.changes_since(
            self.table.properties.get("source_folders", [])
        ):
            changed_dates_df = (
                self._rows_of(clean(union_by_name(changes)), dates)
                .select(partition_column)
                .distinct()
            )
            dates = sorted(
                {
                    *self.unfinished(begin, today),
                    *(row[0] for row in changed_dates_df.collect()),
                }
            )
        properties = _build_attempt_properties(self._outcomes(), dates, STORED) | {
            "source_folders": raw_table.folders
        }
        if dates:
            self.table.replace_partitions(
                self._rows_of(source_df, dates), dates, properties
            )

    def build_unfinished(
        self,
        source_df: DataFrame,
        begin: date,
        today: date,
        before_batch: Callable[[date], None] | None = None,
    ) -> list[date]:
        """Build the dates not yet stored, isolating failures, and return the failed dates.

        ``before_batch`` may raise to fail a date, for instance if its source data is incomplete.
        When the job itself fails, the dates are bisected to isolate the failing ones. If every
        probed date fails, an outage is assumed: the rest are not retried, and are returned too.
        """
        self.table.create_if_absent(self._rows_of(source_df, []).schema)
        ready_dates = []
        for day in self.unfinished(begin, today):
            try:
                if before_batch:
                    before_batch(day)
            except Exception as error:
                self._note_failure(day, error)
            else:
                ready_dates.append(day)
        if (
            ready_dates
            and not self._attempt(source_df, ready_dates)
            and len(ready_dates) > 1
        ):
            probe_dates = self._probes(ready_dates)
            if any([self._attempt(source_df, [day]) for day in probe_dates]):
                self._store_what_succeeds(
                    source_df, [day for day in ready_dates if day not in probe_dates]
                )
        return self.unfinished(begin, today)

    def unfinished(self, begin: date, today: date) -> list[date]:
        """Return the dates whose batch failed or was never attempted."""
        stored_dates = {
            day
            for day, outcome in self._outcomes().items()
            if outcome["status"] == STORED
        }
        return [
            day
            for day in dates_between(begin, today + ONE_DAY)
            if str(day) not in stored_dates
        ]

    def last_stored(self) -> date | None:
        """Return the latest date whose batch was stored, if any."""
        stored_dates = [
            day
            for day, outcome in self._outcomes().items()
            if outcome["status"] == STORED
        ]
        return date.fromisoformat(max(stored_dates)) if stored_dates else None

    def outcomes(self) -> DataFrame:
        """Return the latest ``status``, ``attempt`` number and ``error`` of each attempted date."""
        rows = [
            (day, o["status"], o["attempt"], o["error"])
            for day, o in self._outcomes().items()
        ]
        schema = (
            f"{self.table.partition_by} date, status string, attempt int, error string"
        )
        return literal_rows(self.table.spark, rows, schema)

    def _probes(self, dates: list[date]) -> list[date]:
        """Pick widely spaced dates, least attempted first so that bad ones can't block the rest."""
        attempts = {
            day: outcome["attempt"] for day, outcome in self._outcomes().items()
        }
        stride = math.ceil(len(dates) / PROBED_DATES)
        candidates = sorted(
            (attempts.get(str(day), 0), i % stride, day) for i, day in enumerate(dates)
        )
        return [day for *_, day in candidates[:PROBED_DATES]]

    def _store_what_succeeds(self, source_df: DataFrame, dates: list[date]) -> None:
        if dates and not self._attempt(source_df, dates) and len(dates) > 1:
            self._store_what_succeeds(source_df, dates[: len(dates) // 2])
            self._store_what_succeeds(source_df, dates[len(dates) // 2 :])

    def _attempt(self, source_df: DataFrame, dates: list[date]) -> bool:
        """Write the dates and return True on success. Only single-date failures are recorded."""
        try:
            self.replace_dates(source_df, dates)
        except (PySparkException, Py4JJavaError) as error:
            if len(dates) == 1:
                self._note_failure(dates[0], error)
            return False
        return True

    def _note_failure(self, day: date, error: Exception) -> None:
        message = str(error).partition("\n")[0]
        log.error("the batch of %s for %s failed: %s", day, self.table.path, message)
        self.table.set_properties(
            _build_attempt_properties(self._outcomes(), [day], FAILED, message)
        )

    def _outcomes(self) -> dict[str, Any]:
        return self.table.properties.get("batches", {})

    def _rows_of(self, source_df: DataFrame, dates: Sequence[date]) -> DataFrame:
        partition_column = self.table.partition_by
        df = source_df.withColumn(partition_column, F.to_date(self.event_time))
        if not dates:
            return df.limit(0)
        start, end = min(dates), max(dates) + ONE_DAY
        df = filter_time_window(df, self.event_time, start, end)
        excluded_dates = sorted(set(dates_between(start, end)) - set(dates))
        return (
            df.filter(~F.col(partition_column).isin(excluded_dates))
            if excluded_dates
            else df
        )


def _build_attempt_properties(
    previous_outcomes: dict[str, Any],
    dates: Sequence[date],
    status: str,
    error: str | None = None,
) -> dict[str, Any]:
    """Build the table properties that record a new attempt for each of these dates."""
    outcomes = dict(previous_outcomes)
    for day in map(str, dates):
        attempt = (
            previous_outcomes[day]["attempt"] + 1 if day in previous_outcomes else 1
        )
        outcomes[day] = {"status": status, "attempt": attempt, "error": error}
    return {"batches": outcomes}
