"""Load numbered daily batches into raw tables and report on load status.

Every raw row ends with two load metadata columns: its last sync timestamp, and the 1-based
batch day on which it was first delivered.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import ColumnNames, any_of, structs_differ
from martwright.functions.times import instant
from martwright.operators.keyed import in_key_range, anti_join
from martwright.operators.relational import conform_to_schema, union_by_name
from martwright.operators.upserts import read_matching_rows
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table

log = logging.getLogger(__name__)

SYNCED_AT, BATCH_DAY = "_synced_at", "_batch_day"
LOAD_COLUMNS = (SYNCED_AT, BATCH_DAY)

_LAST_SEEN = "_last_seen"


class GapInLoad(ValueError):
    """Raised when loading a day while an earlier day is still missing."""


@dataclass(frozen=True)
class DailyLoader:
    """Upserts a CDC feed of row images into a raw table, which may be seeded from an extract.

    A new key is inserted from its first image. If a key's last image differs in a ``tracked``
    column, the tracked and ``carried`` columns are updated from it. ``sequence`` orders a key's
    images. Each row stores the last sequence seen, so an incremental load reads only new days.

    The load watermark is committed atomically with the rows, so an interrupted load has no effect.
    """

    table: Table
    key: str
    sequence: str
    tracked: Sequence[str]
    carried: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the loaded rows without the internal sequence column."""
        return self.table.read().drop(_LAST_SEEN)

    def loaded_through(self) -> int:
        """Return the last loaded day, even if it was empty. Loaded days are always contiguous."""
        return self.table.properties.get("loaded_through", 0)

    def load_through(self, feed: DataFrame, day: int) -> None:
        """Load all pending days up to and including ``day``."""
        first_day = self.loaded_through() + 1
        images = self._images(feed, first_day, day)
        self.table.create_if_absent(images.schema)
        if first_day > day:
            log.info("%s already holds days 1 to %d", self.table.path, day)
            return
        changes = materialize(self._first_and_last(images), "delivered")
        self._land(changes, keys=changes, keep=F.lit(True), through=day)

    def load_day(self, feed: DataFrame, day: int) -> None:
        """Load the next day, or delete and reload a loaded day's rows with later updates applied."""
        last_day = self.loaded_through()
        if day < 1:
            raise ValueError("load days are counted from 1")
        if day > last_day + 1:
            raise GapInLoad(f"day {day} cannot be loaded before day {last_day + 1}")
        if day > last_day:
            self.load_through(feed, day)
            return
        in_batch = F.col(BATCH_DAY) == day
        keys = (
            union_by_name([self.table.read(), feed])
            .filter(in_batch)
            .select(self.key)
            .distinct()
        )
        keys = materialize(keys, "reloaded-keys")
        changes = self._first_and_last(self._images(feed, 1, last_day)).join(
            keys, self.key, "left_semi"
        )
        self._land(changes, keys=keys, keep=~in_batch, through=last_day)

    def _images(self, feed: DataFrame, first_day: int, last_day: int) -> DataFrame:
        """Return the feed's row images for an inclusive range of days, in the stored row format."""
        batch_df = feed.filter(F.col(BATCH_DAY).between(first_day, last_day))
        return batch_df.withColumn(_LAST_SEEN, F.col(self.sequence)).drop(self.sequence)

    def _first_and_last(self, images: DataFrame) -> DataFrame:
        row = F.struct(*images.columns)
        return images.groupBy(self.key).agg(
            F.min_by(row, _LAST_SEEN).alias("first"),
            F.max_by(row, _LAST_SEEN).alias("last"),
        )

    def _land(
        self, changes: DataFrame, keys: DataFrame, keep: Column, through: int
    ) -> None:
        """Rewrite partitions containing ``keys``, merging changes into rows that match ``keep``."""
        affected_partitions = self.table.partitions_of(
            read_matching_rows(self.table, keys, self.key)
        )
        schema = changes.schema["first"].dataType
        existing = conform_to_schema(
            self.table.read(affected_partitions).filter(keep), schema
        )
        joined = existing.select(self.key, F.struct("*").alias("stored")).join(
            changes, self.key, "full"
        )

        row = F.coalesce("stored", "first")
        last = F.col("last")
        is_newer = row[_LAST_SEEN].isNull() | (last[_LAST_SEEN] > row[_LAST_SEEN])
        has_changed = (
            last.isNotNull() & is_newer & structs_differ(row, last, self.tracked)
        )
        values = {name: row[name] for name in schema.names}
        for name in (*self.tracked, *self.carried):
            values[name] = F.when(has_changed, last[name]).otherwise(row[name])
        values[_LAST_SEEN] = F.greatest(row[_LAST_SEEN], last[_LAST_SEEN])

        merged = joined.select(*(value.alias(name) for name, value in values.items()))
        self.table.replace_partitions(
            merged, affected_partitions, {"loaded_through": through}
        )


def reload_batch(
    table: Table, df: DataFrame, key: ColumnNames, day: int, synced_at: datetime
) -> None:
    """Overwrite one batch day's partition with ``df``, skipping keys that exist in other days."""
    if table.partition_by != BATCH_DAY:
        raise ValueError(f"{table.path} must be partitioned by {BATCH_DAY}")
    df = materialize(df, "batch")
    batch_df = df.withColumns({SYNCED_AT: instant(synced_at), BATCH_DAY: F.lit(day)})
    table.create_if_absent(batch_df.schema)
    other_days = table.read().filter((F.col(BATCH_DAY) != day) & in_key_range(df, key))
    table.replace_partitions(
        anti_join(conform_to_schema(batch_df, table.schema), other_days, key), [day]
    )


def find_pending_days(df: DataFrame, through: int) -> DataFrame:
    """Return each empty ``batch_day`` up to ``through``; only the earliest has ``can_load`` set."""
    present = (
        df.select(BATCH_DAY).filter(F.col(BATCH_DAY).between(1, through)).distinct()
    )
    expected = F.when(F.lit(through >= 1), F.sequence(F.lit(1), F.lit(through)))
    missing = present.agg(
        F.array_except(expected, F.collect_set(BATCH_DAY)).alias("days")
    )
    exploded = missing.select(
        F.posexplode(F.sort_array("days")).alias("position", "batch_day")
    )
    return exploded.select("batch_day", (F.col("position") == 0).alias("can_load"))


def summarize_loads(df: DataFrame) -> DataFrame:
    """Return a one-row summary of a raw table: size, batch days, last sync and rows with nulls."""
    daily_stats = df.groupBy(BATCH_DAY).agg(
        F.count("*").alias("rows"),
        F.count_if(any_of(F.isnull(name) for name in df.columns)).alias("incomplete"),
        F.max(SYNCED_AT).alias(SYNCED_AT),
    )
    return daily_stats.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count(BATCH_DAY).alias("batch_days"),
        F.min(BATCH_DAY).alias("first_batch_day"),
        F.max(BATCH_DAY).alias("last_batch_day"),
        F.max(SYNCED_AT).alias("last_synced_at"),
        F.zeroifnull(F.sum("incomplete")).alias("rows_with_nulls"),
    )
