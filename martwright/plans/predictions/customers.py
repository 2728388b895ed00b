"""Customer segmentation and repeat purchase scoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import money_or_zero
from martwright.operators.learning import fit_clusters, fit_logistic_regression
from martwright.operators.relational import filter_time_window
from martwright.plans.calendar import TOMORROW, TWO_WEEKS_AGO
from martwright.plans.marts.customers import aggregate_customer_orders
from martwright.plans.marts.payments import payment_totals
from martwright.plans.shop import IS_NOT_CANCELLED_OR_RETURNED, Shop
from martwright.sources.scratch import materialize


def customer_segments(
    spark: SparkSession, source: str, cut: date = TOMORROW, segments: int = 4
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend (RFM) before ``cut``; segment 1 spends most."""
    shop = Shop(spark, source)
    orders = filter_time_window(
        shop.orders.filter(IS_NOT_CANCELLED_OR_RETURNED), "ordered_at", end=cut
    )
    buyers = (
        aggregate_customer_orders(orders, payment_totals(shop.payments))
        .join(shop.customers, "customer_id", "left_semi")
        .select(
            "customer_id",
            F.datediff(F.lit(cut), F.to_date("most_recent_order_at")).alias(
                "recency_days"
            ),
            F.col("number_of_orders").alias("orders_count"),
            money_or_zero("lifetime_value").alias("amount_paid"),
        )
    )
    buyers = materialize(buyers, "buyers")
    # Log-transform the features so that a few outlier accounts don't form their own clusters.
    features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in ("amount_paid", "orders_count", "recency_days")
    ]
    return buyers.withColumn("segment", fit_clusters(buyers, features, segments))


def repeat_purchase_scores(
    spark: SparkSession,
    source: str,
    cut: date = TWO_WEEKS_AGO,
    horizon_days: int = 14,
    memory_days: int = 28,
) -> DataFrame:
    """Return each buyer's reorder probability and actual outcome for ``horizon_days`` from ``cut``.

    Training uses a cutoff one horizon earlier, so all training labels are known by ``cut``.
    Later orders only populate ``ordered_again``. Features use a lookback window of at most
    ``memory_days``. To keep them consistent between training and scoring, order history should
    cover the full lookback window before the training cutoff.
    """
    shop = Shop(spark, source)
    daily_orders = (
        filter_time_window(
            shop.live_orders, "ordered_at", end=cut + timedelta(days=horizon_days)
        )
        .groupBy("customer_id", F.to_date("ordered_at").alias("day"))
        .count()
        .join(shop.customers, "customer_id", "left_semi")
    )
    daily_orders = materialize(daily_orders, "daily-orders")
    features = [
        F.log1p(name)
        for name in ("orders_lately", "orders_remembered", "idle_days", "known_days")
    ]
    training_data = _build_customer_features(
        daily_orders, cut - timedelta(days=horizon_days), horizon_days, memory_days
    )
    score = fit_logistic_regression(training_data, features, F.col("ordered_again"))
    return _build_customer_features(
        daily_orders, cut, horizon_days, memory_days
    ).select("customer_id", "orders_before", "ordered_again", score.alias("score"))


def _build_customer_features(
    daily_orders: DataFrame, cut: date, horizon_days: int, memory_days: int
) -> DataFrame:
    """Build features and the ``ordered_again`` label for customers with orders before ``cut``."""
    days_ago = F.datediff(F.lit(cut), "day")
    is_before_cutoff = days_ago >= 1

    def count_orders(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    capped_age_days = F.when(
        is_before_cutoff, F.least(days_ago, F.lit(memory_days + 1))
    )
    features = daily_orders.groupBy("customer_id").agg(
        count_orders(is_before_cutoff).alias("orders_before"),
        count_orders(days_ago.between(1, memory_days // 2)).alias("orders_lately"),
        count_orders(days_ago.between(1, memory_days)).alias("orders_remembered"),
        F.min(capped_age_days).alias("idle_days"),
        F.max(capped_age_days).alias("known_days"),
        F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("ordered_again"),
    )
    return features.filter("orders_before > 0")
