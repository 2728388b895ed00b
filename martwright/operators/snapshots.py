"""SCD Type 2 snapshots of source tables that are overwritten in place.

Each run compares the source with the current versions. Changes overwritten between two runs are
lost and the history cannot be rebuilt, so every run is validated before it is published.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.keys import (
    ColumnNames,
    any_of,
    structs_differ,
    names,
    surrogate_key,
)
from martwright.functions.times import timestamp_ntz_literal
from martwright.operators.history import (
    BY_CLOSING_MONTH,
    FAR_FUTURE,
    VALID_FROM,
    VALID_TO,
)
from martwright.operators.keyed import anti_join
from martwright.operators.relational import conform_to_schema, union_by_name
from martwright.operators.schemas import OnSchemaChange, evolve_schema
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table

VERSION_ID = "scd_id"
CHANGED_AT = "scd_updated_at"
IS_DELETED = "is_deleted"


class HardDeletes(StrEnum):
    """How to handle the current version of a key that was deleted from the source."""

    IGNORE = "ignore"
    INVALIDATE = "invalidate"
    NEW_RECORD = "new_record"


class SnapshotRejected(ValueError):
    """Raised when a run would corrupt the history. The stored history is left unchanged."""


@dataclass(frozen=True)
class Snapshot:
    """Change detection settings for a snapshot. Set exactly one of ``updated_at`` and ``compare``.

    updated_at    Timestamp column. A row has changed if this value increased, and the new version
                  is valid from that timestamp.
    compare       Columns to compare, or ``"all"``. A row has changed if any of them differs, and
                  the new version is valid from the run time.
    hard_deletes  Whether a deleted key's version stays open (``ignore``), is closed
                  (``invalidate``), or is superseded by a copy flagged ``is_deleted``
                  (``new_record``).
    far_future    Use 9999-12-31 instead of null as the end date of current versions.
    """

    key: ColumnNames
    updated_at: str | None = None
    compare: Sequence[str] | Literal["all"] | None = None
    hard_deletes: str = HardDeletes.IGNORE
    far_future: bool = False

    def __post_init__(self) -> None:
        if (self.updated_at is None) == (self.compare is None):
            raise ValueError("give exactly one of updated_at and compare")
        HardDeletes(self.hard_deletes)

    def capture(self, table: Table, source: DataFrame, run_at: datetime) -> None:
        """Snapshot the source and write the changes to the history table.

        New keys are appended. The partition of current versions is rewritten only if a version is
        closed, and a run with no changes writes no rows.

        Raises :class:`SnapshotRejected` if the source has null or duplicate keys, or if ``run_at``
        precedes the last run or would close a version at or before its start.
        """
        if table.partition_by != BY_CLOSING_MONTH:
            raise ValueError(f"{table.path} must be partitioned by {BY_CLOSING_MONTH}")
        if run_at < last_run(table):
            raise SnapshotRejected(
                f"a run at {run_at} cannot follow the one at {last_run(table)}"
            )
        properties = {"notation": self._notation(), "last_run": run_at.isoformat()}
        if not table.exists():
            staged = table.stage(self._first_versions(source, run_at))
            self._verify(staged.read())
            staged.publish(properties)
            return
        if table.properties.get("notation") != self._notation():
            raise SnapshotRejected(
                "the history marks open or deleted versions in another way"
            )

        current_partition = [
            FAR_FUTURE.date().replace(day=1) if self.far_future else None
        ]
        current_versions = table.read(current_partition)
        changes = self._changes(current_versions, table.read(), source, run_at)
        with materialized(changes, "versions") as changes:
            open_count, closed_count = self._verify(changes)
            if closed_count:
                versions = self._applied(current_versions, changes)
                table.replace_partitions(versions, current_partition, properties)
            elif open_count or changes.columns != current_versions.columns:
                table.append(changes, properties)
            else:
                table.set_properties(properties)

    def next_history(
        self, history: DataFrame | None, source: DataFrame, run_at: datetime
    ) -> DataFrame:
        """Return the full history after one more run, without validating or writing it."""
        if history is None:
            return self._first_versions(source, run_at)
        current_versions = history.filter(self._is_open())
        changes = self._changes(current_versions, history, source, run_at)
        return union_by_name(
            [self._applied(current_versions, changes), history.filter(~self._is_open())]
        )

    def _applied(self, current_versions: DataFrame, changes: DataFrame) -> DataFrame:
        return union_by_name([changes, anti_join(current_versions, changes, self.key)])

    def _first_versions(self, source: DataFrame, run_at: datetime) -> DataFrame:
        valid_from = (
            F.col(self.updated_at) if self.updated_at else timestamp_ntz_literal(run_at)
        )
        version = self._version(F.struct(*source.columns), valid_from)
        return source.select(version.alias("version")).select("version.*")

    def _changes(
        self,
        current_versions: DataFrame,
        history: DataFrame,
        source: DataFrame,
        run_at: datetime,
    ) -> DataFrame:
        """Return the versions this run closes or opens, plus those of any duplicate source key."""
        key = names(self.key)
        schema = evolve_schema(
            history.schema, source.schema, OnSchemaChange.APPEND_NEW_COLUMNS
        )
        source = conform_to_schema(source, schema).drop(*self._own_columns())
        is_duplicate = (F.count("*").over(Window.partitionBy(*key)) > 1).alias(
            "repeated"
        )
        joined = (
            conform_to_schema(current_versions, schema)
            .select(*key, F.struct(*source.columns, *self._own_columns()).alias("old"))
            .join(
                source.select(*key, F.struct("*").alias("new"), is_duplicate),
                key,
                "full",
            )
        )
        old = F.col("old")
        new = F.col("new")
        run_ts = timestamp_ntz_literal(run_at)

        valid_from = run_ts
        if self.updated_at:
            # Use the run time if a deleted key reappears with a timestamp from before its deletion.
            lower_bound = old[VALID_FROM]
            if self.hard_deletes == HardDeletes.INVALIDATE:
                last_end_times = history.groupBy(*key).agg(
                    F.max(VALID_TO).alias("last_end")
                )
                joined = joined.join(last_end_times, key, "left")
                lower_bound = F.when(old.isNull(), F.col("last_end")).otherwise(
                    lower_bound
                )
            is_in_order = lower_bound.isNull() | (new[self.updated_at] > lower_bound)
            valid_from = F.when(is_in_order, new[self.updated_at]).otherwise(run_ts)

        flags_deletes = self.hard_deletes == HardDeletes.NEW_RECORD
        was_deleted = (
            old[IS_DELETED].eqNullSafe(True) if flags_deletes else F.lit(False)
        )
        is_upsert = new.isNotNull() & (
            old.isNull() | was_deleted | self._changed(source.columns)
        )
        is_delete = (
            new.isNull() & ~was_deleted & F.lit(self.hard_deletes != HardDeletes.IGNORE)
        )

        valid_to = (
            F.when(is_upsert, valid_from)
            .when(is_delete, run_ts)
            .otherwise(old[VALID_TO])
        )
        next_version = F.when(is_upsert, self._version(new, valid_from))
        if flags_deletes:
            next_version = next_version.when(
                is_delete, self._version(old, run_ts, deleted=True)
            )
        versions = F.explode(
            F.array(old.withField(VALID_TO, valid_to), next_version)
        ).alias("version")
        affected = joined.filter(is_upsert | is_delete | F.col("repeated"))
        return (
            affected.select(versions).filter(F.isnotnull("version")).select("version.*")
        )

    def _changed(self, source_columns: list[str]) -> Column:
        old, new = F.col("old"), F.col("new")
        if self.updated_at:
            return new[self.updated_at] > old[self.updated_at]
        return structs_differ(
            old, new, source_columns if self.compare == "all" else self.compare
        )

    def _version(
        self, record: Column, valid_from: Column, deleted: bool = False
    ) -> Column:
        """Add SCD metadata to the ``record`` struct, making it current as of ``valid_from``."""
        metadata = {
            IS_DELETED: F.lit(deleted),
            VERSION_ID: surrogate_key(
                *(record[name] for name in names(self.key)), valid_from
            ),
            CHANGED_AT: valid_from,
            VALID_FROM: valid_from,
            VALID_TO: self._open_end(),
        }
        for name in self._own_columns():
            record = record.withField(name, metadata[name])
        return record

    def _own_columns(self) -> list[str]:
        """Return the names of the SCD metadata columns added to the source columns."""
        delete_flag = (
            [IS_DELETED] if self.hard_deletes == HardDeletes.NEW_RECORD else []
        )
        return [*delete_flag, VERSION_ID, CHANGED_AT, VALID_FROM, VALID_TO]

    def _notation(self) -> dict[str, bool]:
        """Return the settings that cannot change once the history table exists."""
        return {
            "far_future": self.far_future,
            IS_DELETED: IS_DELETED in self._own_columns(),
        }

    def _open_end(self) -> Column:
        return (
            timestamp_ntz_literal(FAR_FUTURE)
            if self.far_future
            else F.lit(None).cast("timestamp_ntz")
        )

    def _is_open(self) -> Column:
        return F.col(VALID_TO).eqNullSafe(self._open_end())

    def _verify(self, versions: DataFrame) -> tuple[int, int]:
        """Return the counts of open and closed versions, raising if any version is invalid."""
        key, is_open = names(self.key), self._is_open()
        counts_by_key = versions.groupBy(*key).agg(
            F.count_if(is_open).alias("open"),
            F.count_if(~is_open).alias("closed"),
            F.count_if(~is_open & (F.col(VALID_TO) <= F.col(VALID_FROM))).alias(
                "backwards"
            ),
        )
        checks = {
            "null keys": F.count_if(any_of(map(F.isnull, key))),
            "repeated keys": F.count_if(F.col("open") > 1),
            "versions that would close at or before their start": F.sum("backwards"),
        }
        [[open_count, closed_count, *error_counts]] = counts_by_key.agg(
            F.sum("open"), F.sum("closed"), *checks.values()
        ).collect()
        if errors := [
            f"{label}: {n}" for label, n in zip(checks, error_counts, strict=True) if n
        ]:
            raise SnapshotRejected("; ".join(errors))
        return open_count or 0, closed_count or 0


def last_run(table: Table) -> datetime:
    """Return the run time of the latest snapshot, or ``datetime.min`` if there is none."""
    return datetime.fromisoformat(
        table.properties.get("last_run", datetime.min.isoformat())
    )
