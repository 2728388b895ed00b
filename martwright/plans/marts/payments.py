"""Payment amounts per order, in total and by payment method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY, sum_money
from martwright.functions.text import quoted
from martwright.operators.relational import get_distinct_values, pivot_sum
from martwright.plans.declarations import PAYMENT_METHODS
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse


def payment_pivot(
    payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Pivot payments by order into ``total_amount`` and a ``<method>_amount`` per listed method."""
    return pivot_sum(payments, "order_id", "payment_method", "amount", methods, MONEY)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return ``total_amount`` per order, without the breakdown by method."""
    return payment_pivot(payments, methods=())


def order_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's payments in total and by the five standard methods."""
    return payment_pivot(Shop(spark, source).payments)


def payments_pivot_by_lookup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pivot with one column per method in the lookup table, and return column totals.

    The lookup is read on every run, so a new method automatically adds a pivot column.
    """
    shop = Shop(spark, source)
    methods = get_distinct_values(
        shop.raw("payment_methods"), "payment_method", PAYMENT_METHODS
    )
    pivot = payment_pivot(shop.payments, methods)
    stored_pivot = Warehouse(spark, target).store("payments_by_method", pivot)
    amount_columns = zip(
        ["total", *methods], map(quoted, stored_pivot.columns[1:]), strict=True
    )
    totals = [
        F.struct(
            F.lit(position).alias("column_position"),
            F.lit(f"{label}_amount").alias("column_name"),
            sum_money(column).alias("column_sum"),
            F.count_if(F.col(column) != 0).alias("nonzero_orders"),
        )
        for position, (label, column) in enumerate(amount_columns)
    ]
    return stored_pivot.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
