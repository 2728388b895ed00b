"""Row-level changes as pure functions: each takes a table's rows and returns the updated rows.

:mod:`martwright.operators.upserts` applies them to stored tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import ColumnNames, structs_differ, names
from martwright.operators.keyed import join_by_key, latest_per_key, semi_join, anti_join
from martwright.operators.relational import conform_to_schema
from martwright.sources.literals import collect_as_literals

# The high-water mark of a table that has no change timestamp yet.
INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1)


def get_high_water_mark(target_df: DataFrame, column: str) -> Column:
    """Return the latest stored timestamp, collected eagerly so that scans can skip older files."""
    initial_mark = F.lit(str(INITIAL_HIGH_WATER_MARK)).cast(
        target_df.schema[column].dataType
    )
    return collect_as_literals(target_df, F.coalesce(F.max(column), initial_mark))[0]


def filter_after_high_water_mark(
    source_df: DataFrame, target_df: DataFrame, column: str
) -> DataFrame:
    """Return source rows strictly after the high-water mark. Null timestamps are excluded."""
    return source_df.filter(F.col(column) > get_high_water_mark(target_df, column))


def delete_insert(
    target_df: DataFrame, delta_df: DataFrame, key: ColumnNames
) -> DataFrame:
    """Delete the target rows whose key is in the delta, then insert the delta."""
    return anti_join(target_df, delta_df, key).unionByName(delta_df)


def merge(target_df: DataFrame, delta_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Update matched rows with the delta's values, including nulls, and insert unmatched rows.

    The delta must be unique by key. Columns missing from it are unchanged on update and null on
    insert.
    """
    inserts_df = conform_to_schema(
        anti_join(delta_df, target_df, key), target_df.schema
    )
    return apply_updates(target_df, delta_df, key).unionByName(inserts_df)


def upsert_latest(
    target_df: DataFrame, delta_df: DataFrame, key: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Upsert the delta, keeping the target row where it is later by ``order_by``."""
    latest_df = latest_per_key(
        semi_join(target_df, delta_df, key).unionByName(delta_df), key, order_by
    )
    return anti_join(target_df, delta_df, key).unionByName(latest_df)


def apply_updates(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: ColumnNames,
    tracked: ColumnNames | None = None,
) -> DataFrame:
    """Update matched rows that differ in a ``tracked`` column. Never inserts.

    ``updates_df`` must be unique by key and holds the columns to set, all tracked by default.
    """
    update_columns = [name for name in updates_df.columns if name not in names(key)]
    joined_df, should_update = _join_updates(
        target_df, updates_df, key, tracked or update_columns
    )
    update = F.col("_update")
    assignments = {
        name: F.when(should_update, update[name]).otherwise(F.col(name))
        for name in update_columns
    }
    return joined_df.withColumns(assignments).drop("_update")


def rows_to_update(
    target_df: DataFrame, updates_df: DataFrame, key: ColumnNames, tracked: ColumnNames
) -> DataFrame:
    """Return the target rows that :func:`apply_updates` would change."""
    joined_df, should_update = _join_updates(target_df, updates_df, key, tracked)
    return joined_df.filter(should_update).drop("_update")


def update_where(
    target_df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` where the condition is true, evaluating each on the original row."""
    return target_df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(target_df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where the condition is true. Rows where it is null are kept."""
    return target_df.filter(~F.coalesce(condition, F.lit(False)))


def _join_updates(
    target_df: DataFrame, updates_df: DataFrame, key: ColumnNames, tracked: ColumnNames
) -> tuple[DataFrame, Column]:
    update_structs_df = updates_df.select(*names(key), F.struct("*").alias("_update"))
    update = F.col("_update")
    should_update = update.isNotNull() & structs_differ(
        F.struct(*names(tracked)), update, tracked
    )
    return join_by_key(target_df, update_structs_df, key, "left"), should_update
