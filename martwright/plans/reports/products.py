"""Product reports: top sellers, market basket analysis and page conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.money import sum_money
from martwright.operators.baskets import co_occurrence
from martwright.plans.marts.orders import catalog_lines, line_revenue, lines_with_orders
from martwright.plans.marts.products import product_dimension
from martwright.plans.shop import Shop

# Matches a product page or any of its subpages, capturing the product id.
PRODUCT_PAGE = r"\A/products/(0|-?[1-9][0-9]*+)(?:[/?]|\z)"


def baskets(shop: Shop) -> DataFrame:
    """Return the distinct (order, product) pairs of non-cancelled orders.

    Lines are deduplicated before the join to orders, so the catalog size bounds the rows per order.
    """
    lines = catalog_lines(shop.items, shop.products).select("order_id", "product_id")
    return lines.distinct().join(shop.live_orders, "order_id", "left_semi")


def category_top_products(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` products by revenue in each category and price tier."""
    shop = Shop(spark, source)
    sales = (
        lines_with_orders(shop.items, shop.live_orders)
        .groupBy("product_id")
        .agg(
            F.zeroifnull(F.sum("quantity")).alias("units"),
            sum_money(line_revenue()).alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    window = Window.partitionBy("category", "price_tier").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        sales.join(product_dimension(shop.products), "product_id")
        .withColumn("sales_rank", F.row_number().over(window))
        .filter(F.col("sales_rank") <= count)
        .select(
            "product_id",
            "category",
            "price_tier",
            "sales_rank",
            "units",
            "revenue",
            "buyers",
        )
    )


def product_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute page views, cart additions, viewers, orders and conversion rate per product."""
    shop = Shop(spark, source)
    is_view = F.col("event_type") == "page_view"
    is_cart_add = F.col("event_type") == "add_to_cart"
    product_id = (
        F.regexp_extract("page", PRODUCT_PAGE, 1).try_cast("bigint").alias("product_id")
    )
    engagement = (
        shop.events.filter((is_view | is_cart_add) & F.col("page").like("/products/%"))
        .groupBy(product_id)
        .agg(
            F.count_if(is_view).alias("views"),
            F.count_if(is_cart_add).alias("cart_adds"),
            F.count_distinct(F.when(is_view, F.col("customer_id"))).alias("viewers"),
        )
    )
    order_counts = (
        baskets(shop).groupBy("product_id").agg(F.count("*").alias("orders_count"))
    )
    return (
        shop.products.select("product_id")
        .join(engagement, "product_id", "left")
        .join(order_counts, "product_id", "left")
        .fillna(0)
        .withColumn("orders_per_view", F.try_divide("orders_count", "views"))
    )


def products_bought_together(
    spark: SparkSession, source: str, min_baskets: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    pairs = co_occurrence(
        baskets(Shop(spark, source)), "order_id", "product_id", min_baskets
    )
    return pairs.withColumnsRenamed({"a": "product_a", "b": "product_b"})
