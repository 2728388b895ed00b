"""Customer reports: cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.text import normalize_for_matching
from martwright.functions.times import period_start
from martwright.operators.graphs import connected_components, build_identity_edges
from martwright.plans.shop import Shop


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    shop = Shop(spark, source)
    # Each customer's set is bounded by the number of calendar weeks, regardless of order volume.
    buyers = (
        shop.live_orders.filter(F.isnotnull("ordered_at"))
        .groupBy("customer_id")
        .agg(F.collect_set(period_start("ordered_at", "week")).alias("weeks"))
        .join(shop.customers, "customer_id", "left_semi")
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        buyers.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked by a shared email or postal address, directly or transitively."""
    customers = Shop(spark, source).raw("raw_customers")
    match_keys = [
        [normalize_for_matching("email")],
        [normalize_for_matching("address"), normalize_for_matching("city")],
    ]
    components = connected_components(build_identity_edges(customers, "id", match_keys))
    return customers.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("customer_id"),
        F.coalesce("smallest", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
