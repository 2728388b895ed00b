"""Example-based unit tests that a gated build runs on a dataset's logic before using real data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martwright.functions.money import MONEY
from martwright.operators.relational import diff_rows
from martwright.plans.marts.payments import payment_pivot
from martwright.sources.literals import literal_rows


class ExampleFailed(RuntimeError):
    """Raised when a dataset's logic does not produce the expected rows for its example input."""


def verify_payment_pivot(spark: SparkSession) -> None:
    """Verify the payment pivot against example data.

    A split payment populates two method columns, an unused method is 0, and an unlisted method
    counts only toward the total.
    """
    payments = literal_rows(
        spark,
        [(7, "card", "12.40"), (7, "voucher", "5.10"), (8, "barter", "3.00")],
        "order_id bigint, payment_method string, amount decimal(16,2)",
    )
    expected = literal_rows(
        spark,
        [(7, "17.50", "12.40", "5.10"), (8, "3.00", "0", "0")],
        f"order_id bigint, total_amount {MONEY}, card_amount {MONEY}, voucher_amount {MONEY}",
    )
    if differences := diff_rows(
        payment_pivot(payments, ["card", "voucher"]), expected
    ).collect():
        raise ExampleFailed(f"the payment pivot fails its example: {differences}")


EXAMPLES = {"order_payments": verify_payment_pivot}
