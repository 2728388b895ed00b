"""The product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.money import assign_tier
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse

# Minimum list price per tier, in dollars. Lower and null prices default to the budget tier.
TIER_MIN_PRICES = {"premium": 50, "standard": 15}
LOWEST_TIER = "budget"


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the dimension from staged products, adding ``price_tier``."""
    price_tier = assign_tier("price", TIER_MIN_PRICES, LOWEST_TIER).alias("price_tier")
    return products.select(
        "product_id", "product_name", "category", "price", price_tier, "created_at"
    )


def dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, with prices in dollars and price tiers."""
    dimension = product_dimension(Shop(spark, source).products)
    return Warehouse(spark, target).store("dim_products", dimension)
