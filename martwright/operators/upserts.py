"""Inserts, updates and deletes on stored tables.

Each operation commits atomically and rewrites only the partitions that contain affected rows.
Those partitions are found by scanning only the key column, within the delta's key range.

The delta is read more than once, so materialize it if it is expensive to compute. This also gives
Spark its size, so a small delta can be broadcast without shuffling the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from martwright.functions.keys import ColumnNames, names
from martwright.operators import changes
from martwright.operators.keyed import in_key_range, semi_join, anti_join
from martwright.operators.relational import conform_to_schema
from martwright.operators.schemas import OnSchemaChange, evolve_schema
from martwright.sources.tables import Properties, Table


class DuplicateKey(ValueError):
    """Raised when a batch that requires unique keys contains a duplicate."""


def read_matching_rows(
    table: Table, delta: DataFrame, key: ColumnNames, spread_by: str | None = None
) -> DataFrame:
    """Return the existing rows whose key appears in the delta."""
    return semi_join(_read_candidate_rows(table, delta, key), delta, key, spread_by)


def append(
    table: Table, df: DataFrame, on_schema_change: str = OnSchemaChange.IGNORE
) -> None:
    """Append rows without checking for existing keys."""
    table.create_if_absent(df.schema)
    _write_delta(table, df, None, on_schema_change, None)


def append_missing(table: Table, df: DataFrame, key: ColumnNames) -> None:
    """Append only the rows whose key is not in the table yet, so reruns are idempotent."""
    table.append(
        anti_join(df, _read_candidate_rows(table, df, key), key)
        if table.exists()
        else df
    )


def delete_insert(
    table: Table,
    delta: DataFrame,
    key: ColumnNames,
    on_schema_change: str = OnSchemaChange.IGNORE,
    properties: Properties | None = None,
) -> None:
    """Delete the existing rows whose key appears in the delta, then insert the delta."""
    table.create_if_absent(delta.schema)
    _write_delta(table, delta, key, on_schema_change, properties)


def merge(table: Table, delta: DataFrame, key: ColumnNames) -> None:
    """Upsert the delta, updating only its columns in matched rows and inserting unmatched rows."""
    _require_unique(delta, key)
    table.create_if_absent(delta.schema)
    _rewrite_partitions(
        table,
        affected=read_matching_rows(table, delta, key),
        change=lambda existing: changes.merge(existing, delta, key),
    )


def keep_latest(
    table: Table,
    delta: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    properties: Properties | None = None,
) -> None:
    """Upsert, keeping the latest row per key even if deltas are replayed or arrive out of order."""
    table.create_if_absent(delta.schema)
    _rewrite_partitions(
        table,
        affected=read_matching_rows(table, delta, key),
        change=lambda existing: changes.upsert_latest(existing, delta, key, order_by),
        properties=properties,
    )


def apply_updates(
    table: Table, updates: DataFrame, key: ColumnNames, tracked: ColumnNames
) -> None:
    """Update matched rows in which a ``tracked`` column has changed. Never inserts."""
    _require_unique(updates, key)
    _rewrite_partitions(
        table,
        affected=changes.rows_to_update(
            _read_candidate_rows(table, updates, key), updates, key, tracked
        ),
        change=lambda existing: changes.apply_updates(existing, updates, key, tracked),
    )


def update_where(table: Table, condition: Column, values: Mapping[str, Column]) -> None:
    """Set ``values`` in the rows that match the condition."""
    _rewrite_partitions(
        table,
        affected=table.read().filter(condition),
        change=lambda existing: changes.update_where(existing, condition, values),
    )


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows that match the condition."""
    _rewrite_partitions(
        table,
        affected=table.read().filter(condition),
        change=lambda existing: changes.delete_where(existing, condition),
    )


def _read_candidate_rows(table: Table, delta: DataFrame, key: ColumnNames) -> DataFrame:
    """Read the table rows that fall within the delta's key range."""
    return (
        table.read().filter(in_key_range(delta, key))
        if table.has_files()
        else table.read()
    )


def _write_delta(
    table: Table,
    delta: DataFrame,
    key: ColumnNames | None,
    policy: str,
    properties: Properties | None,
) -> None:
    """Write a delta under a schema change policy: delete+insert by ``key`` if given, else append."""
    schema = evolve_schema(table.schema, delta.schema, policy)
    delta = conform_to_schema(delta, schema)

    def apply_delta(existing: DataFrame) -> DataFrame:
        existing = conform_to_schema(existing, schema)
        return (
            changes.delete_insert(existing, delta, key)
            if key
            else existing.unionByName(delta)
        )

    if set(table.schema.names) - set(schema.names):
        # Rewrite the whole table, or old files would restore a dropped column's values if the
        # column were ever added again.
        table.replace(apply_delta(table.read()), properties)
    elif key:
        _rewrite_partitions(
            table, read_matching_rows(table, delta, key), apply_delta, properties
        )
    else:
        table.append(delta, properties)


def _rewrite_partitions(
    table: Table,
    affected: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    properties: Properties | None = None,
) -> None:
    partitions = table.partitions_of(affected)
    table.replace_partitions(change(table.read(partitions)), partitions, properties)


def _require_unique(df: DataFrame, key: ColumnNames) -> None:
    duplicate = (
        df.groupBy(*names(key)).count().filter("count > 1").drop("count").first()
    )
    if duplicate is not None:
        raise DuplicateKey(f"the key {duplicate.asDict()} occurs more than once")
