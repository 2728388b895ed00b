"""Recommend products based on category affinity and product popularity.

The probability that a customer next buys a product is modelled as their affinity for its category
times the product's share of that category's purchases. Affinity comes from the customer's purchase
history, smoothed towards the global distribution::

    score = buyers * (customer purchases in category / category purchases + PRIOR / all purchases)

Within a category, products rank by buyer count alone. The same holds across all categories the
customer has never bought from. The top n new products therefore fall within the first
n + (products already purchased) positions of those rankings, so scoring only them is exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.keyed import join_by_key
from martwright.operators.ordering import with_row_number
from martwright.operators.relational import filter_time_window
from martwright.plans.calendar import TWO_WEEKS_AGO
from martwright.plans.marts.orders import lines_with_orders
from martwright.plans.shop import Shop
from martwright.sources.scratch import materialize

# Smoothing weight of the global prior, as an equivalent number of customer purchases.
PRIOR_PURCHASES = 2

_ALL_CATEGORIES = "all"


def product_recommendations(
    spark: SparkSession, source: str, cut: date = TWO_WEEKS_AGO, count: int = 5
) -> DataFrame:
    """Recommend the top ``count`` unpurchased products per buyer, using orders before ``cut``."""
    shop = Shop(spark, source)
    orders = filter_time_window(shop.live_orders, "ordered_at", end=cut)
    purchases = (
        lines_with_orders(shop.items, orders)
        .select("customer_id", "product_id")
        .distinct()
        .join(shop.customers, "customer_id", "left_semi")
        .join(shop.products.select("product_id", "category"), "product_id")
    )
    return recommend(purchases, count)


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Recommend products from distinct (``customer_id``, ``product_id``, ``category``) rows."""
    purchases = materialize(purchases, "purchases")
    category = F.concat_ws(":", F.lit("category"), F.lower("category"))
    category_purchases = purchases.withColumn(
        "shelf", F.explode(F.array(category, F.lit(_ALL_CATEGORIES)))
    )

    popularity = category_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    popularity_ordering = ["shelf", -F.col("buyers"), "product_id"]
    ranked_products = with_row_number(
        materialize(popularity, "popularity"), popularity_ordering, "place"
    )
    category_stats = ranked_products.groupBy("shelf").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("buyers").alias("sold"),
    )

    max_candidate_rank = F.least(F.col("first") + F.col("owned") + (count - 1), "last")
    affinity = F.when(
        F.col("shelf") != _ALL_CATEGORIES, F.col("owned") / F.col("sold")
    ).otherwise(0)
    purchase_counts = category_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    candidates = join_by_key(purchase_counts, category_stats, "shelf").select(
        "customer_id",
        (affinity + PRIOR_PURCHASES / max(purchases.count(), 1)).alias("taste"),
        F.explode(F.sequence("first", max_candidate_rank)).alias("place"),
    )

    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.join(ranked_products, "place")
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.col("taste") * F.col("buyers")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= count)
        .select("customer_id", "suggestion_rank", "product_id")
    )
