"""Report rows that fail data quality checks so they can be corrected."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.checks import (
    AcceptedValues,
    Holds,
    NotNull,
    Positive,
    Severity,
)
from martwright.operators.relational import diff_rows, union_by_name
from martwright.operators.suites import failure_table, store_failures
from martwright.plans.calendar import TODAY
from martwright.plans.declarations import (
    EVENT_TYPES,
    ORDER_COLUMNS,
    ORDER_STATUSES,
    RAW_TABLES,
)
from martwright.plans.marts.orders import build_order_facts
from martwright.plans.marts.payments import payment_totals
from martwright.plans.quality import rules
from martwright.plans.quality.suites import staging_datasets
from martwright.plans.shop import Shop, get_latest_records
from martwright.plans.staging.datasets import STAGING
from martwright.plans.warehouse import Warehouse

# These rules run on raw tables so that failing rows are stored exactly as received.
RAW_ROW_RULES = [
    NotNull("raw_customers", "country_code", label="country_not_null"),
    NotNull("raw_orders", "customer_id", label="customer_not_null"),
    NotNull("raw_orders", "status", label="status_not_null"),
    Holds(
        "raw_orders",
        "status",
        f"lower(status) in {ORDER_STATUSES}",
        label="status_accepted",
    ),
    Holds(
        "raw_orders",
        "updated_at",
        "updated_at >= ordered_at",
        label="updated_after_ordered",
    ),
    Positive("raw_products", "price_cents", label="price_positive"),
    Positive("raw_order_items", "quantity", label="quantity_positive"),
    Positive("raw_payments", "amount_cents", label="amount_positive"),
    AcceptedValues(
        "raw_events",
        "event_type",
        EVENT_TYPES,
        label="event_type_accepted",
        severity=Severity.WARN,
    ),
]


def check_duplicate_emails(spark: SparkSession, source: str) -> DataFrame:
    """Return email addresses shared by multiple customers, ignoring case."""
    return rules.UNIQUE_EMAIL.violations(
        {"stg_customers": Shop(spark, source).customers}
    )


def check_orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """List raw rows that reference a missing customer, order, country or payment method."""
    datasets = staging_datasets(Shop(spark, source), rules.FOREIGN_KEY_CHECKS)
    return union_by_name(
        check.violations(datasets).select(
            F.lit(STAGING[check.dataset].raw).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col(STAGING[check.dataset].key).alias("row_id"),
            F.col(check.column).cast("string").alias("missing_value"),
        )
        for check in rules.FOREIGN_KEY_CHECKS
    )


def check_recent_orders(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    days: int = 30,
    limit: int = 100,
) -> DataFrame:
    """Return the first ``limit`` orders, by ID, with an unknown status in the last ``days`` days."""
    recent_filter = f"ordered_at > timestamp_ntz '{today - timedelta(days=days)}'"
    check = replace(
        rules.KNOWN_STATUS, where=recent_filter, limit=limit, order_by=["order_id"]
    )
    violations = check.violations({"stg_orders": Shop(spark, source).orders})
    return violations.select("order_id", "status", "ordered_at")


def check_order_amount_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per order and amount column whose value is out of range."""
    violations = [
        F.when(
            check.offends(),
            F.struct(
                F.lit(check.column).alias("column_name"),
                F.col(check.column).alias("found_value"),
            ),
        )
        for check in rules.AMOUNTS_IN_RANGE
    ]
    facts = build_order_facts(Shop(spark, source))
    return facts.select("order_id", F.inline(F.array(*violations))).filter(
        F.isnotnull("column_name")
    )


def check_payments_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Return paid orders whose payments differ from their revenue by more than one cent."""
    shop = Shop(spark, source)
    datasets = {
        "fct_orders": build_order_facts(shop),
        "order_payments": payment_totals(shop.payments),
    }
    return rules.PAID_IN_FULL.violations(datasets).withColumnRenamed(
        "other_value", "amount_paid"
    )


def check_row_rules_stored(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each row-level rule's violations to its own audit table, and list the stored rows."""
    shop = Shop(spark, source)
    folder = Warehouse(spark, target).failures_folder
    audit_rules = [replace(rule, store_failures=True) for rule in RAW_ROW_RULES]
    store_failures({name: shop.raw(name) for name in RAW_TABLES}, audit_rules, folder)
    return union_by_name(
        failure_table(spark, folder, rule)
        .read()
        .select(
            F.lit(rule.name).alias("rule_name"),
            F.col("id").alias("row_id"),
            F.lit(str(rule.severity)).alias("severity"),
        )
        for rule in audit_rules
    )


def orders_table_diff(spark: SparkSession, source: str) -> DataFrame:
    """Diff raw orders against the latest record for each order in the change feed."""
    shop = Shop(spark, source)
    expected = get_latest_records(
        shop.raw("order_syncs").select("sync_id", *ORDER_COLUMNS)
    )
    actual = shop.raw("raw_orders").select(*ORDER_COLUMNS)
    return diff_rows(actual, expected.drop("sync_id")).drop("copies")
