"""Monetary expressions. Amounts stay decimals end to end and are never cast to float."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def cents_to_dollars_sql(column: str, scale: int = 2) -> str:
    """Return the SQL expression for :func:`cents_to_dollars`."""
    return f"cast({column} * 0.01BD as decimal(16,{scale}))"


def cents_to_dollars(column: str, scale: int = 2) -> Column:
    """Convert integer cents to dollars with ``scale`` decimals, rounding half away from zero."""
    return F.expr(cents_to_dollars_sql(column, scale))


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to the decimal type used for totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts in a group, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def assign_tier(
    column: str, thresholds: Mapping[str, int | Decimal], default: str
) -> Column:
    """Return the highest tier whose threshold is met, or ``default`` if null or below them all."""
    tier = F.lit(default)
    for name in sorted(thresholds, key=thresholds.get):
        tier = F.when(F.col(column) >= thresholds[name], name).otherwise(tier)
    return tier
