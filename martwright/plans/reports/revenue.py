"""Reports on orders, revenue and payments over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.money import MONEY, sum_money
from martwright.functions.times import period_start
from martwright.operators.keyed import join_by_key
from martwright.operators.metrics import Metrics
from martwright.operators.relational import (
    union_by_name,
    filter_time_window,
    value_counts,
)
from martwright.plans.calendar import FIRST_DATE
from martwright.plans.marts.orders import build_order_facts
from martwright.plans.marts.revenue import DAILY_REVENUE
from martwright.plans.shop import IS_NOT_CANCELLED, Shop
from martwright.sources.literals import date_spine

ORDER_METRICS = Metrics(
    time="ordered_at",
    measures={**DAILY_REVENUE.measures, "buyers": "count(distinct customer_id)"},
)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def metric_revenue_by_region(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("region",),
    grains: Sequence[str] = ("day", "week", "month"),
    measures: Sequence[str] = ("orders_count", "revenue"),
) -> DataFrame:
    """Aggregate order metrics across all statuses by any order or customer location columns."""
    shop = Shop(spark, source)
    locations = shop.customers.select("customer_id", "city", "country_code")
    locations = locations.join(shop.raw("country_codes"), "country_code", "left")
    orders = join_by_key(
        shop.orders, locations, "customer_id", "left", spread_by="order_id"
    )
    return ORDER_METRICS.query(build_order_facts(shop, orders), by, grains, measures)


def daily_revenue_calendar(
    spark: SparkSession,
    source: str,
    start: date = FIRST_DATE,
    end: date = date(2026, 9, 1),
) -> DataFrame:
    """Compute revenue for every date in ``[start, end)``, with 7-day and running totals."""
    facts = build_order_facts(Shop(spark, source)).filter(IS_NOT_CANCELLED)
    orders_in_range = filter_time_window(facts, "ordered_at", start, end).select(
        F.to_date("ordered_at").alias("order_date"), "order_id", "order_revenue"
    )
    daily_revenue = (
        union_by_name(
            [orders_in_range, date_spine(spark, start, end, name="order_date")]
        )
        .groupBy("order_date")
        .agg(
            F.count("order_id").alias("orders_count"),
            sum_money("order_revenue").alias("revenue"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per date in the requested range.
    window = Window.orderBy("order_date")
    return daily_revenue.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(
                window.rowsBetween(-6, Window.currentRow)
            ),
            "revenue_to_date": F.sum("revenue").over(window),
        }
    )


def order_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count orders per status, most frequent first."""
    counts = value_counts(Shop(spark, source).orders, "status", "orders_count")
    return counts.withColumn("sort_position", F.col("sort_position").cast("int"))


def payment_fees_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute the gross amount, processing fee and net amount per payment date and method.

    The fee is rounded to cents once, on the daily total. It is null for methods not in the lookup.
    """
    shop = Shop(spark, source)
    totals = shop.payments.groupBy(
        F.to_date("paid_at").alias("paid_date"), "payment_method"
    ).agg(F.count("*").alias("payments_count"), sum_money("amount").alias("amount"))
    fee = F.expr("amount * fee_percent * 0.01BD").cast(MONEY)
    return totals.join(shop.raw("payment_methods"), "payment_method", "left").select(
        "paid_date",
        "payment_method",
        "display_name",
        "payments_count",
        "amount",
        fee.alias("fee"),
        (F.col("amount") - fee).alias("net_amount"),
    )


def approx_order_value_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the weekly median, 90th and 99th percentiles of the amount paid per order."""
    facts = (
        build_order_facts(Shop(spark, source))
        .filter(IS_NOT_CANCELLED)
        .filter(F.isnotnull("ordered_at"))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount_paid", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return facts.groupBy(period_start("ordered_at", "week").alias("week_start")).agg(
        F.count("*").alias("orders_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
