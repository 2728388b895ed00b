"""The shop's load calendar. Data is delivered once a day, and load days are numbered from 1.

Job results never depend on the wall clock. This module provides defaults for their date parameters.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_DATE = date(2026, 7, 1)

# The last load day in the raw tables and in the feeds, respectively.
LAST_LOADED_DAY = 60
LAST_DELIVERED_DAY = 63


def date_of(day: int) -> date:
    """Return the business date of a load day."""
    return FIRST_DATE + timedelta(days=day - 1)


def business_date(day_col: str) -> Column:
    """Convert a column of load days to business dates."""
    return F.date_add(F.lit(FIRST_DATE), F.col(day_col) - 1)


def run_time(day: int) -> datetime:
    """Return the run timestamp for a load day: midnight at the end of that day."""
    return datetime.combine(date_of(day + 1), time())


TODAY = date_of(LAST_LOADED_DAY)
TOMORROW = date_of(LAST_LOADED_DAY + 1)
ONE_WEEK_AGO = TOMORROW - timedelta(weeks=1)
TWO_WEEKS_AGO = TOMORROW - timedelta(weeks=2)
LATEST_RUN = run_time(LAST_DELIVERED_DAY)
