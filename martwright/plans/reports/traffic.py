"""Clickstream reports: sessions, funnels, navigation and traffic estimates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import url_path
from martwright.operators.graphs import page_rank
from martwright.operators.ordering import with_previous
from martwright.operators.relational import filter_time_window
from martwright.operators.sequences import daily_funnel, sessionize
from martwright.operators.sketches import heavy_hitters, trailing_distinct
from martwright.plans.calendar import FIRST_DATE, TOMORROW
from martwright.plans.shop import Shop

# Inactivity timeout: a longer gap between consecutive events ends the session.
SESSION_GAP = timedelta(minutes=30)


def customer_sessions(
    spark: SparkSession, source: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return logged-in sessions with timing, event count, landing/exit pages and checkout flag."""
    event = F.struct("event_ts", "event_id", "page")
    measures = {
        "events_count": (F.sum, F.lit(1)),
        "landing_page": (F.min, event),
        "exit_page": (F.max, event),
        "checked_out": (F.max, F.col("event_type").eqNullSafe("checkout")),
    }
    sessions = sessionize(
        Shop(spark, source).events, "customer_id", "event_ts", gap, measures
    )
    return sessions.withColumns(
        {col: F.col(col)["page"] for col in ("landing_page", "exit_page")}
    )


def daily_checkout_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers per day who viewed a page, then added to the cart, then checked out."""
    event_type = F.col("event_type")
    steps = {
        "viewed": event_type == "page_view",
        "added": event_type == "add_to_cart",
        "checked_out": event_type == "checkout",
    }
    funnel = daily_funnel(Shop(spark, source).events, "customer_id", "event_ts", steps)
    return funnel.withColumnRenamed("date", "event_date")


def count_page_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count in-session transitions from one URL path (``source``) to another (``target``)."""
    valid = events.filter(
        "customer_id is not null and event_ts is not null and page is not null"
    )
    hits = valid.select(
        "customer_id", "event_ts", "event_id", url_path("page").alias("target")
    )
    transitions = with_previous(
        hits,
        "customer_id",
        ["event_ts", "event_id"],
        {"source": "target", "left_at": "event_ts"},
    )
    return (
        transitions.filter(F.col("source") != F.col("target"))
        .filter(F.col("event_ts") - F.col("left_at") <= F.lit(gap))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def page_navigation_rank(
    spark: SparkSession, source: str, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each URL path, weighted by customers' page transition counts."""
    ranks = page_rank(count_page_transitions(Shop(spark, source).events), damping)
    return ranks.withColumnsRenamed({"node": "path", "weight_in": "moves_in"})


def approx_active_customers(
    spark: SparkSession, source: str, start: date = FIRST_DATE, end: date = TOMORROW
) -> DataFrame:
    """Estimate distinct active customers per date and over a trailing 7-day window."""
    events = filter_time_window(Shop(spark, source).events, "event_ts", start, end)
    activity = events.filter(F.isnotnull("customer_id")).withColumn(
        "day", F.to_date("event_ts")
    )
    counts = trailing_distinct(activity, "day", "customer_id", days=7)
    return counts.toDF("event_date", "events_count", "customers_1d", "customers_7d")


def approx_top_pages(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Return the pages that receive at least ``share`` of all traffic, with estimated counts."""
    top_pages = heavy_hitters(Shop(spark, source).events, "page", share)
    return top_pages.select("page", F.col("estimate").alias("estimated_events"))
