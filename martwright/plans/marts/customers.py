"""The customer dimension: customer attributes, order history and lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY, money_or_zero
from martwright.operators.keyed import disable_broadcast
from martwright.operators.ordering import top_n_rows, ntile_for_position, with_ntile
from martwright.operators.publishing import ColumnSpec, SchemaContract
from martwright.plans.marts.payments import payment_totals
from martwright.plans.shop import IS_NOT_CANCELLED_OR_RETURNED, IS_NOT_CANCELLED, Shop
from martwright.plans.warehouse import Warehouse
from martwright.sources.scratch import materialize

QUARTILES = 4

CUSTOMER_CONTRACT = SchemaContract(
    description="Every customer account with its country, order history and spending.",
    columns=[
        ColumnSpec("customer_id", "bigint", "Identifies the account.", required=True),
        ColumnSpec("first_name", "string", "Given name, title-cased."),
        ColumnSpec("last_name", "string", "Family name, title-cased."),
        ColumnSpec("email", "string", "Email address in lower case."),
        ColumnSpec("city", "string", "Where the customer lives now."),
        ColumnSpec("country_code", "string", "Country code in upper case."),
        ColumnSpec(
            "country_name",
            "string",
            "From the country lookup; null for an unknown code.",
        ),
        ColumnSpec("region", "string", "The country's sales region."),
        ColumnSpec("customer_since", "timestamp_ntz", "When the account was opened."),
        ColumnSpec(
            "first_order_at", "timestamp_ntz", "Earliest order that wasn't cancelled."
        ),
        ColumnSpec(
            "most_recent_order_at",
            "timestamp_ntz",
            "Latest order that wasn't cancelled.",
        ),
        ColumnSpec("number_of_orders", "bigint", "Orders that weren't cancelled."),
        ColumnSpec(
            "lifetime_value",
            MONEY,
            "Dollars paid for orders not cancelled or returned.",
        ),
        ColumnSpec(
            "ltv_quartile", "int", "Quarter by lifetime value, from 1 (highest) to 4."
        ),
    ],
)


def aggregate_customer_orders(
    orders: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Aggregate non-cancelled orders per customer: first, latest, count and lifetime value."""
    return (
        orders.filter(IS_NOT_CANCELLED)
        .join(disable_broadcast(order_payments), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("most_recent_order_at"),
            F.count("*").alias("number_of_orders"),
            F.sum(
                F.when(F.expr(IS_NOT_CANCELLED_OR_RETURNED), F.col("total_amount"))
            ).alias("lifetime_value"),
        )
    )


def customer_values(
    customers: DataFrame,
    countries: DataFrame,
    orders: DataFrame,
    order_payments: DataFrame,
) -> DataFrame:
    """Build the dimension without ``ltv_quartile``, the only column that needs a global sort."""
    return (
        customers.join(countries, "country_code", "left")
        .join(aggregate_customer_orders(orders, order_payments), "customer_id", "left")
        .withColumns(
            {
                "customer_since": F.col("created_at"),
                "number_of_orders": F.zeroifnull("number_of_orders"),
                "lifetime_value": money_or_zero("lifetime_value"),
            }
        )
        .select(
            *(c.name for c in CUSTOMER_CONTRACT.columns if c.name != "ltv_quartile")
        )
    )


def with_quartiles(customer_metrics: DataFrame) -> DataFrame:
    """Add the exact ``ltv_quartile``, without sorting all customers in one task."""
    return with_ntile(
        materialize(customer_metrics, "customers"),
        QUARTILES,
        _lifetime_value_ordering(),
        "ltv_quartile",
    )


def customer_dimension(
    customers: DataFrame,
    countries: DataFrame,
    orders: DataFrame,
    order_payments: DataFrame,
) -> DataFrame:
    """Return one row per staged customer, using the ``CUSTOMER_CONTRACT`` schema."""
    return with_quartiles(customer_values(customers, countries, orders, order_payments))


def store_customer_dimension(
    shop: Shop, customers: DataFrame, target: str | None
) -> DataFrame:
    """Build the dimension from the given staged customers, overwrite the table and return it."""
    dimension = customer_dimension(
        customers, shop.raw("country_codes"), shop.orders, payment_totals(shop.payments)
    )
    table = Warehouse(shop.spark, target).table("dim_customers")
    CUSTOMER_CONTRACT.publish(table, dimension)
    return table.read()


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension, unless the result would violate its schema contract."""
    shop = Shop(spark, source)
    return store_customer_dimension(shop, shop.customers, target)


def top_customers(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by lifetime value.

    Quartiles are derived from rank and the total customer count, which avoids sorting the
    remaining customers.
    """
    shop = Shop(spark, source)
    customer_metrics = customer_values(
        shop.customers,
        shop.raw("country_codes"),
        shop.orders,
        payment_totals(shop.payments),
    )
    quartile = ntile_for_position(F.col("position"), shop.customers.count(), QUARTILES)
    return top_n_rows(
        customer_metrics, _lifetime_value_ordering(), count, "position"
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        "country_name",
        "number_of_orders",
        "lifetime_value",
        quartile.alias("ltv_quartile"),
    )


def _lifetime_value_ordering() -> list[Column]:
    """Order by lifetime value descending. ID breaks ties, since all non-buyers have a value of 0."""
    return [-F.col("lifetime_value"), F.col("customer_id")]
