"""Date and time helpers.

Business timestamps are wall-clock values (``timestamp_ntz``). Several built-ins, including
``date_trunc``, convert them through the session time zone, which shifts values that fall in
daylight-saving gaps. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp_ntz_literal(moment: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def instant(moment: datetime) -> Column:
    """Return a timezone-aware timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate ``timestamp`` to the first date of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = F.to_date(timestamp)
    return day if grain == "day" else F.trunc(day, grain)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` value to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``, both ``timestamp_ntz``."""
    return (F.col(end) - F.col(start)).cast("bigint")


def dates_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]
