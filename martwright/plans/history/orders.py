"""Order status history and transitions, derived from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.times import seconds_between
from martwright.operators.history import (
    VALID_FROM,
    VALID_TO,
    detect_value_changes,
    filter_by_min_versions,
)
from martwright.operators.landing import BATCH_DAY
from martwright.operators.ordering import top_n_rows, with_next
from martwright.operators.quantiles import percentile_of_histogram
from martwright.plans.calendar import LAST_DELIVERED_DAY, business_date
from martwright.plans.shop import Shop, ShopAsOfDay
from martwright.sources.scratch import materialize

VERSION_ORDER = (VALID_FROM, "sync_id")


def get_status_changes(feed: DataFrame) -> DataFrame:
    """Return the first record of each interval in which an order's status stayed the same."""
    timestamped = feed.filter(F.isnotnull("updated_at")).withColumnRenamed(
        "updated_at", VALID_FROM
    )
    return materialize(
        detect_value_changes(timestamped, "id", VERSION_ORDER, "status"), "spells"
    )


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and the mean, median and maximum duration of each status transition."""
    feed = Shop(spark, source).raw("order_syncs").filter(F.isnotnull("status"))
    status_changes = get_status_changes(feed.withColumn("status", F.lower("status")))
    transitions = with_next(
        status_changes,
        "id",
        VERSION_ORDER,
        {"to_status": "status", VALID_TO: VALID_FROM},
    )
    durations = transitions.filter(F.isnotnull("to_status")).groupBy(
        F.col("status").alias("from_status"),
        "to_status",
        seconds_between(VALID_FROM, VALID_TO).alias("seconds"),
    )
    durations = materialize(durations.count(), "waits")

    transition_cols = ["from_status", "to_status"]
    total_seconds = F.sum(F.col("seconds").cast("decimal(18)") * F.col("count"))
    totals = durations.groupBy(*transition_cols).agg(
        F.sum("count").alias("transitions"),
        (total_seconds.cast("double") / F.sum("count")).alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = percentile_of_histogram(
        durations, transition_cols, "seconds", 50, "median_seconds"
    )
    return totals.join(medians, transition_cols).select(
        *transition_cols, "transitions", "mean_seconds", "median_seconds", "max_seconds"
    )


def order_lifecycle_preview(
    spark: SparkSession, source: str, at_least: int = 3, count: int = 12
) -> DataFrame:
    """Return the first ``count`` status versions among orders with ``at_least`` or more."""
    status_changes = get_status_changes(Shop(spark, source).raw("order_syncs"))
    eligible_versions = filter_by_min_versions(status_changes, "id", at_least)
    # Fetch one extra row to determine when the last returned version ends.
    top_rows = top_n_rows(
        eligible_versions, ["id", *VERSION_ORDER], count + 1, "sort_position"
    )
    valid_to = F.lead(VALID_FROM).over(
        Window.partitionBy("id").orderBy("sort_position")
    )
    versions = top_rows.select(
        "sort_position", "id", "status", VALID_FROM, valid_to.alias(VALID_TO)
    )
    return versions.filter(F.col("sort_position") <= count)


def order_backlog_daily(
    spark: SparkSession, source: str, through: int = LAST_DELIVERED_DAY
) -> DataFrame:
    """Count the orders in each status at the end of every load day up to ``through``.

    The feed is reduced to at most one row per order and day before the window is applied. Only
    distinct status intervals, not individual orders, are exploded into daily rows.
    """
    status_record = F.struct("sync_id", F.lower("status").alias("status"))
    daily_statuses = (
        ShopAsOfDay(spark, source, through)
        .raw("order_syncs")
        .groupBy("id", F.greatest(BATCH_DAY, F.lit(1)).alias("since"))
        .agg(F.max(status_record).alias("image"))
    )
    order_window = Window.partitionBy("id").orderBy("since")
    intervals = daily_statuses.select(
        F.max("image").over(order_window)["status"].alias("status"),
        "since",
        (F.lead("since", default=through + 1).over(order_window) - 1).alias("until"),
    )
    return (
        intervals.groupBy("status", "since", "until")
        .count()
        .withColumn("day", F.explode(F.sequence("since", "until")))
        .groupBy(business_date("day").alias("business_date"), "status")
        .agg(F.sum("count").alias("orders_count"))
    )
