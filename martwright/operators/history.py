"""Build SCD Type 2 history from a change feed, and query it.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). An open version has
a null ``valid_to`` or, if the history is configured that way, a far-future date. Versions of one
key never overlap, but there may be gaps between them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.keys import ColumnNames, names
from martwright.functions.times import timestamp_ntz_literal
from martwright.operators.keyed import latest_per_key, semi_join
from martwright.operators.ordering import RangeSlices, with_next, with_previous
from martwright.operators.relational import union_by_name

VALID_FROM, VALID_TO = "valid_from", "valid_to"
FAR_FUTURE = datetime(9999, 12, 31)

# Open versions get their own partition, so versions closed long ago are not rewritten.
BY_CLOSING_MONTH = f"trunc(date({VALID_TO}), 'month')"


def is_open() -> Column:
    """Return a predicate for open versions, whose ``valid_to`` is null or ``FAR_FUTURE``."""
    return F.isnull(VALID_TO) | (F.col(VALID_TO) == timestamp_ntz_literal(FAR_FUTURE))


def current(history_df: DataFrame) -> DataFrame:
    """Return the open version of each key."""
    return history_df.filter(is_open())


def as_of(history_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at ``timestamp``. On a boundary, the newer version is returned."""
    at = timestamp_ntz_literal(timestamp)
    return history_df.filter(
        (F.col(VALID_FROM) <= at) & (F.isnull(VALID_TO) | (F.col(VALID_TO) > at))
    )


def filter_by_min_versions(
    history_df: DataFrame, key: ColumnNames, min_versions: int = 2
) -> DataFrame:
    """Return all versions of the keys that have at least ``min_versions`` versions.

    Pass a materialized history, as it is read more than once.
    """
    matching_keys_df = (
        history_df.groupBy(*names(key)).count().filter(F.col("count") >= min_versions)
    )
    return semi_join(history_df, matching_keys_df, key, spread_by=VALID_FROM)


def build_versions_from_feed(
    feed_df: DataFrame, key: ColumnNames, time_column: str, sequence_column: str
) -> DataFrame:
    """Build one version per key and change time, from the row with the highest ``sequence_column``.

    ``time_column`` becomes ``valid_from``; rows where it is null are ignored. Arrival order and
    duplicate rows don't affect the result.
    """
    changes_df = feed_df.filter(F.isnotnull(time_column)).withColumnRenamed(
        time_column, VALID_FROM
    )
    versions_df = latest_per_key(changes_df, [*names(key), VALID_FROM], sequence_column)
    return with_next(
        versions_df, key, VALID_FROM, {VALID_TO: VALID_FROM}, sample_from=changes_df
    )


def detect_value_changes(
    feed_df: DataFrame, key: ColumnNames, order_by: ColumnNames, tracked: ColumnNames
) -> DataFrame:
    """Return each key's first row, and rows whose ``tracked`` values differ from the previous row.

    Only the named columns are returned. Rows are deduplicated, and the comparison is null-safe.
    """
    selected_df = feed_df.select(*names(key), *names(order_by), *names(tracked))
    distinct_df = selected_df.distinct().withColumn(
        "_values", F.struct(*names(tracked))
    )
    lagged_df = with_previous(
        distinct_df, key, order_by, {"_before": "_values"}, sample_from=selected_df
    )
    return lagged_df.filter(~F.col("_values").eqNullSafe(F.col("_before"))).drop(
        "_values", "_before"
    )


def join_as_of(
    facts_df: DataFrame,
    history_df: DataFrame,
    key: ColumnNames,
    at: str,
    how: str = "left",
) -> DataFrame:
    """Join each fact to the version of its key that was valid at the fact's timestamp ``at``.

    A range join on the key compares every fact of a key with each of its versions, which is
    quadratic for a hot key. Instead, facts and versions are sorted into one timeline and
    range-partitioned into slices, and each fact takes the last preceding version. A version is
    replicated to every slice that it overlaps, which adds at most one row per slice.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    key = names(key)
    # The null tie-breaker sorts a version before facts with the same timestamp. Hashing the facts
    # lets slice boundaries fall between them, however many share that timestamp.
    versions_df = history_df.dropna(subset=[*key, VALID_FROM]).select(
        *key,
        F.col(VALID_FROM).alias("_time"),
        F.lit(None).cast("bigint").alias("_tie"),
        F.struct(*(name for name in history_df.columns if name not in key)).alias(
            "_version"
        ),
    )
    events_df = facts_df.select(
        *key,
        F.col(at).alias("_time"),
        F.xxhash64(*facts_df.columns).alias("_tie"),
        F.struct("*").alias("_fact"),
    )
    valid_to = F.col("_version")[VALID_TO]
    start_sort_key = [*key, F.lit(False), "_time", "_tie"]
    end_sort_key = [*key, valid_to.isNull(), valid_to, "_tie"]

    slices = RangeSlices(
        union_by_name([versions_df, events_df]), start_sort_key, len(key)
    )
    spans_df = slices.assign(
        slices.assign(versions_df, start_sort_key, "_first"), end_sort_key, "_last"
    )
    replicated_df = spans_df.withColumn(
        "_slice", F.explode(F.sequence("_first", "_last"))
    )
    timeline_df = union_by_name(
        [replicated_df, slices.assign(events_df, start_sort_key, "_slice")]
    )

    running_window = (
        Window.partitionBy(*key, "_slice")
        .orderBy("_time", "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    still_valid = valid_to.isNull() | (valid_to > F.col("_time"))
    joined_df = (
        timeline_df.withColumn(
            "_version", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter(F.isnotnull("_fact"))
        .select("_fact", F.when(still_valid, F.col("_version")).alias("_version"))
    )
    if how == "inner":
        joined_df = joined_df.filter(F.isnotnull("_version"))
    return joined_df.select("_fact.*", "_version.*")
