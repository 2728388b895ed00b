"""Data quality check definitions for all datasets."""

from __future__ import annotations

import fnmatch
from collections.abc import Mapping
from dataclasses import replace
from decimal import Decimal

from martwright.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Positive,
    Reconciles,
    Relationship,
    Severity,
    Unique,
)
from martwright.plans.declarations import EVENT_TYPES, ORDER_STATUSES
from martwright.plans.marts.customers import QUARTILES
from martwright.plans.marts.products import LOWEST_TIER, TIER_MIN_PRICES
from martwright.plans.staging.datasets import STAGING


def _key_checks(keys: dict[str, str]) -> list[Check]:
    return [
        check(dataset, key)
        for dataset, key in keys.items()
        for check in (Unique, NotNull)
    ]


LOOKUP_CHECKS = _key_checks(
    {"country_codes": "country_code", "payment_methods": "payment_method"}
)

UNIQUE_EMAIL = Unique("stg_customers", "email")
KNOWN_STATUS = AcceptedValues(
    "stg_orders", "status", ORDER_STATUSES, store_failures=True
)
FOREIGN_KEY_CHECKS = [
    Relationship("stg_customers", "country_code", "country_codes", "country_code"),
    Relationship(
        "stg_orders", "customer_id", "stg_customers", "customer_id", row_id="order_id"
    ),
    Relationship(
        "stg_order_items", "order_id", "stg_orders", "order_id", row_id="order_item_id"
    ),
    Relationship("stg_payments", "payment_method", "payment_methods", "payment_method"),
]

STAGING_CHECKS = [
    *LOOKUP_CHECKS,
    *_key_checks({name: staging.key for name, staging in STAGING.items()}),
    *FOREIGN_KEY_CHECKS,
    UNIQUE_EMAIL,
    KNOWN_STATUS,
    NotNull("stg_customers", "country_code"),
    NotNull("stg_orders", "customer_id"),
    NotNull("stg_orders", "status"),
    NotNull("stg_payments", "payment_method"),
    Positive("stg_products", "price"),
    Positive("stg_order_items", "quantity"),
    Positive("stg_payments", "amount"),
    # The site may introduce a new event type at any time, which must not fail the build.
    AcceptedValues("stg_events", "event_type", EVENT_TYPES, severity=Severity.WARN),
]

AMOUNTS_IN_RANGE = [
    AcceptedRange("fct_orders", "order_revenue", low=0),
    AcceptedRange("fct_orders", "amount_paid", low=0, high=10_000),
]
PAID_IN_FULL = Reconciles(
    "fct_orders",
    "order_revenue",
    "order_payments",
    "total_amount",
    "order_id",
    Decimal("0.01"),
)

MART_CHECKS = [
    *_key_checks(
        {
            "order_payments": "order_id",
            "dim_customers": "customer_id",
            "dim_products": "product_id",
            "fct_orders": "order_id",
            "fct_order_items": "order_item_key",
            "fct_events": "event_id",
            "agg_daily_revenue": "order_date",
        }
    ),
    AcceptedValues("dim_customers", "ltv_quartile", range(1, QUARTILES + 1)),
    AcceptedValues("dim_products", "price_tier", (*TIER_MIN_PRICES, LOWEST_TIER)),
    AcceptedValues("fct_orders", "status", ORDER_STATUSES),
    NotNull("fct_orders", "customer_id"),
    Relationship(
        "fct_orders", "customer_id", "dim_customers", "customer_id", row_id="order_id"
    ),
    *AMOUNTS_IN_RANGE,
    PAID_IN_FULL,
]

ALL_CHECKS = [*STAGING_CHECKS, *MART_CHECKS]


def with_severities(severities: Mapping[str, str]) -> list[Check]:
    """Return all checks, overriding the severity where ``dataset.column.name`` matches a pattern.

    Patterns are globs, and later ones take precedence: ``{"*": "warn", "stg_orders.*": "error"}``.
    """
    checks = {check.full_name: check for check in ALL_CHECKS}
    for pattern, severity in severities.items():
        if not (matched_names := fnmatch.filter(checks, pattern)):
            raise ValueError(f"no check is named like {pattern}")
        checks |= {
            name: replace(checks[name], severity=severity) for name in matched_names
        }
    return list(checks.values())
