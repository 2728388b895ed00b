"""Source freshness checks, based on the age of the most recent sync."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import instant
from martwright.operators.landing import SYNCED_AT


@dataclass(frozen=True)
class Freshness:
    """Freshness thresholds for a source. A threshold of ``None`` is disabled."""

    warn_after: timedelta | None = None
    error_after: timedelta | None = None
    loaded_at: str = SYNCED_AT

    def assess(self, df: DataFrame, check_times: Sequence[datetime]) -> DataFrame:
        """Return ``checked_at``, ``max_loaded_at``, ``age_seconds`` and ``status`` per check time.

        The status is pass, warn or error. An age equal to a threshold does not exceed it, and an
        empty table exceeds every enabled threshold. The table is read once for all check times.
        """
        latest_load_df = df.agg(F.max(self.loaded_at).alias("max_loaded_at"))
        age_micros = F.unix_micros("checked_at") - F.unix_micros("max_loaded_at")
        status = (
            F.when(_older_than(self.error_after), "error")
            .when(_older_than(self.warn_after), "warn")
            .otherwise("pass")
        )
        return (
            latest_load_df.select(
                F.explode(F.array(*map(instant, check_times))).alias("checked_at"), "*"
            )
            .withColumn(
                "age_seconds",
                F.floor(age_micros.cast("decimal(20)") / 10**6).cast("bigint"),
            )
            .withColumn("status", status)
        )


def _older_than(threshold: timedelta | None) -> Column:
    if threshold is None:
        return F.lit(False)
    return F.isnull("age_seconds") | (
        F.col("age_seconds") > int(threshold.total_seconds())
    )
