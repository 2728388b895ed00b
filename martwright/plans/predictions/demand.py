"""Forecast daily orders per product category.

The forecast is top-down. All categories share the same weekly seasonality and trend, which are
much less noisy in aggregate than per category. The total is then allocated by category share.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.relational import filter_time_window
from martwright.plans.calendar import FIRST_DATE, ONE_WEEK_AGO
from martwright.plans.shop import Shop
from martwright.sources.scratch import materialize

DAYS_PER_WEEK = 7


def category_demand_forecast(
    spark: SparkSession,
    source: str,
    start: date = FIRST_DATE,
    cut: date = ONE_WEEK_AGO,
    horizon_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Train on days before ``cut``; return forecast and actual orders for ``horizon_days`` ahead."""
    training_days = (cut - start).days
    if training_days < DAYS_PER_WEEK:
        raise ValueError("a forecast needs at least one week to learn from")
    demand = category_demand(
        Shop(spark, source), start, cut + timedelta(days=horizon_days)
    )
    demand = materialize(
        demand.withColumn("day", F.datediff("date", F.lit(start))), "demand"
    )
    training_data = demand.filter(F.col("day") < training_days)

    # Only one total per training date is collected to the driver.
    daily_totals = dict(training_data.groupBy("day").sum("orders").collect())
    series = [daily_totals.get(day, 0) for day in range(training_days)]
    total_forecast = forecast_weekly_series(series, horizon_days)

    # Weight recent days more heavily so that category shares track shifts in demand.
    weighted_total = sum(orders * (day + 1) for day, orders in daily_totals.items())
    share = F.sum(F.col("orders") * (F.col("day") + 1)) / max(weighted_total, 1)
    forecast = (
        training_data.groupBy("category")
        .agg(share.alias("share"))
        .select("*", F.posexplode(F.lit(total_forecast)).alias("ahead", "total"))
        .withColumn("date", F.date_add(F.lit(cut), "ahead"))
    )
    return forecast.join(demand, ["category", "date"], "left").select(
        "category",
        F.col("date").alias("forecast_date"),
        F.zeroifnull("orders").alias("actual_orders"),
        (F.col("share") * F.col("total")).alias("forecast_orders"),
    )


def category_demand(shop: Shop, start: date, end: date) -> DataFrame:
    """Count distinct non-cancelled orders per lowercased product ``category`` and ``date``."""
    categories = shop.products.select(
        "product_id", F.lower("category").alias("category")
    )
    return (
        shop.items.join(categories.filter(F.isnotnull("category")), "product_id")
        .select("order_id", "category")
        .distinct()
        .join(
            filter_time_window(shop.live_orders, "ordered_at", start, end), "order_id"
        )
        .groupBy("category", F.to_date("ordered_at").alias("date"))
        .agg(F.count("*").alias("orders"))
    )


def forecast_weekly_series(series: Sequence[float], horizon: int) -> list[float]:
    """Forecast a daily series as a seasonal weekday level multiplied by a linear trend.

    Levels, slope and intercept use medians for robustness to outliers such as promotions or
    closures. Slopes only compare matching weekdays (the seasonal Theil-Sen estimator), and the
    levels are then re-estimated from the detrended series.
    """
    days_by_weekday = [
        range(offset, len(series), DAYS_PER_WEEK) for offset in range(DAYS_PER_WEEK)
    ]
    levels = [median(series[day] for day in days) for days in days_by_weekday]
    deseasonalized = {
        day: y / levels[day % DAYS_PER_WEEK]
        for day, y in enumerate(series)
        if levels[day % DAYS_PER_WEEK]
    }
    if not deseasonalized:
        return [sum(series) / len(series)] * horizon

    slopes = [
        (deseasonalized[later_day] - deseasonalized[day]) / (later_day - day)
        for day in deseasonalized
        for later_day in range(day + DAYS_PER_WEEK, len(series), DAYS_PER_WEEK)
    ]
    slope = median(slopes or [0.0])
    intercept = median(value - slope * day for day, value in deseasonalized.items())
    trend = [max(intercept + slope * day, 0.0) for day in range(len(series) + horizon)]

    levels = [
        median([series[d] / trend[d] for d in days if trend[d]] or [0])
        for days in days_by_weekday
    ]
    return [
        levels[day % DAYS_PER_WEEK] * trend[day]
        for day in range(len(series), len(trend))
    ]
