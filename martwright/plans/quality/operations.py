"""Source freshness checks and reports on past pipeline runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.freshness import Freshness
from martwright.operators.ordering import top_n_rows
from martwright.operators.relational import union_tables
from martwright.operators.run_log import ERROR_STATUSES, RESULTS_SCHEMA, log_runs
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.sources.declared import Source

_DAILY = Freshness(warn_after=timedelta(hours=24))
_CRITICAL = Freshness(warn_after=timedelta(hours=24), error_after=timedelta(hours=72))

# The product catalog rarely changes, so it has no freshness threshold.
FRESHNESS = {
    "raw_customers": _DAILY,
    "raw_orders": _CRITICAL,
    "raw_order_items": _DAILY,
    "raw_payments": _DAILY,
    "raw_events": _CRITICAL,
}

# One day, three days, and three and a half days after the last load.
FRESHNESS_CHECK_TIMES = (
    datetime(2026, 8, 30, 23, tzinfo=UTC),
    datetime(2026, 9, 1, 23, tzinfo=UTC),
    datetime(2026, 9, 2, 12, tzinfo=UTC),
)

RUN_RESULTS = Source("run_results", RESULTS_SCHEMA)


def source_freshness(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    check_times: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Write and return the freshness report: each source's age and status at each check time."""
    shop = Shop(spark, source)
    results = {
        name: rule.assess(shop.raw(name), check_times)
        for name, rule in FRESHNESS.items()
    }
    report = union_tables(results, label="table_name")
    return Warehouse(spark, target).store("freshness_report", report)


def run_audit_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add a summary of each unlogged run in ``run_results`` to the audit log; return the log."""
    run_log = Warehouse(spark, target).table("run_log")
    log_runs(run_log, RUN_RESULTS.read(spark, source))
    return run_log.read()


def slowest_run_steps(spark: SparkSession, source: str, count: int = 15) -> DataFrame:
    """Return the top ``count`` steps by total execution time across all runs, to guide tuning."""
    # Sum as decimals with millisecond precision so the ranking doesn't depend on row order.
    seconds = F.col("execution_seconds").try_cast("decimal(28,3)")
    step_stats = (
        RUN_RESULTS.read(spark, source)
        .filter(seconds.isNotNull())
        .groupBy("node_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status").isin(*ERROR_STATUSES)).alias("failed_runs"),
            F.sum(seconds).alias("total_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )
    return top_n_rows(
        step_stats, [F.desc("total_seconds"), "node_name"], count, "sort_position"
    )
