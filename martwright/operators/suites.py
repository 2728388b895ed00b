"""Run suites of data quality checks and store their violations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martwright.functions.keys import any_of
from martwright.operators.checks import (
    Check,
    Datasets,
    Relationship,
    RowCheck,
    Severity,
    Unique,
)
from martwright.operators.grouping import aggregate_by_key
from martwright.operators.relational import union_by_name
from martwright.session import run_concurrently
from martwright.sources.literals import literal_rows
from martwright.sources.tables import Table

PASS, WARN, FAIL = "pass", "warn", "fail"

IndexedChecks = list[tuple[int, Check]]


def run_checks(datasets: Datasets, checks: Sequence[Check]) -> DataFrame:
    """Return a report with one row per check.

    The columns are ``dataset``, ``column_name``, ``check_name``, ``failures`` and ``status``.

    The suite runs as a single query. All row checks on a dataset share one scan. Uniqueness and
    relationship checks share a skew-resistant shuffle by value. Their columns are sampled eagerly,
    so the shuffle uses more tasks rather than larger ones as the datasets grow.
    """
    check_metadata = literal_rows(
        _session(datasets),
        [
            (i, c.dataset, c.column, c.name, c.severity, c.limit)
            for i, c in enumerate(checks)
        ],
        "check int, dataset string, column_name string, check_name string, "
        "severity string, cap bigint",
    )
    row_checks = []
    value_checks = []
    counts = [check_metadata.select("check", F.lit(0).alias("failures"))]
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_checks.append((index, check))
        elif isinstance(check, Relationship) or (
            isinstance(check, Unique) and not check.within
        ):
            value_checks.append((index, check))
        else:
            counts.append(
                check.violations(datasets).select(
                    *_single_failure_columns(F.lit(index))
                )
            )
    counts += [
        *_count_row_failures(datasets, row_checks),
        *_count_value_failures(datasets, value_checks),
    ]
    totals = (
        union_by_name(counts).groupBy("check").agg(F.sum("failures").alias("failures"))
    )
    status = (
        F.when(F.col("failures") == 0, PASS)
        .when(F.col("severity") == Severity.WARN.value, WARN)
        .otherwise(FAIL)
    )
    return totals.join(check_metadata, "check").select(
        "dataset",
        "column_name",
        "check_name",
        F.least("failures", "cap").alias("failures"),
        status.alias("status"),
    )


def failed_checks(report: DataFrame) -> list[Row]:
    """Return the report rows for failed checks. Warnings never fail a run."""
    return [row for row in report.collect() if row.status == FAIL]


def failure_table(spark: SparkSession, folder: str, check: Check) -> Table:
    """Return the audit table that holds a check's violations."""
    return Table(spark, f"{folder}/{check.full_name}")


def store_failures(datasets: Datasets, checks: Sequence[Check], folder: str) -> None:
    """Overwrite the audit table of each check with ``store_failures`` set, even if it passes."""
    spark = _session(datasets)

    def write_violations(check: Check) -> None:
        failure_table(spark, folder, check).replace(check.violations(datasets))

    run_concurrently(
        spark,
        (partial(write_violations, check) for check in checks if check.store_failures),
    )


def row_counts(datasets: Datasets) -> DataFrame:
    """Return one row per ``dataset`` with its ``row_count``."""
    return union_by_name(
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in datasets.items()
    )


def compare_row_counts(
    datasets: Datasets, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the row counts of each dataset pair, their difference, and whether they match."""
    counts = row_counts({name: datasets[name] for pair in pairs for name in pair})
    counts_by_name = F.map_from_entries(
        F.collect_list(F.struct("dataset", "row_count"))
    )
    pair_structs = [
        F.struct(F.lit(a).alias("left_name"), F.lit(b).alias("right_name"))
        for a, b in pairs
    ]
    return (
        counts.agg(counts_by_name.alias("counts"))
        .select("counts", F.inline(F.array(*pair_structs)))
        .selectExpr(
            "left_name",
            "right_name",
            "counts[left_name] as left_rows",
            "counts[right_name] as right_rows",
        )
        .withColumn("difference", F.col("left_rows") - F.col("right_rows"))
        .withColumn("passed", F.col("difference") == 0)
    )


def _count_row_failures(
    datasets: Datasets, checks: IndexedChecks
) -> Iterator[DataFrame]:
    checks_by_scope = defaultdict(list)
    for index, check in checks:
        checks_by_scope[check.dataset, check.where].append((index, check))
    for scope_checks in checks_by_scope.values():
        fail_conditions = {index: check.offends() for index, check in scope_checks}
        failed_indexes = F.array_compact(
            F.array(*(F.when(cond, i) for i, cond in fail_conditions.items()))
        )
        violations = (
            scope_checks[0][1].scope(datasets).filter(any_of(fail_conditions.values()))
        )
        yield violations.select(*_single_failure_columns(F.explode(failed_indexes)))


def _count_value_failures(datasets: Datasets, checks: IndexedChecks) -> list[DataFrame]:
    dfs_by_type = defaultdict(list)
    for index, check in checks:
        values = _select_check_values(
            check.scope(datasets), check.column, index, is_parent=False
        )
        if isinstance(check, Relationship):
            parents = check.parent_values(datasets)
            values = values.union(
                _select_check_values(parents, check.column, index, is_parent=True)
            )
        dfs_by_type[values.schema["value"].dataType].append(values)

    row_count = F.count_if(~F.col("is_parent"))
    has_parent = F.bool_or("is_parent")
    must_be_unique = F.col("check").isin(
        [i for i, check in checks if isinstance(check, Unique)]
    )
    failures = F.when(must_be_unique, (row_count > 1).cast("bigint")).when(
        ~has_parent, row_count
    )

    def count_failures(dfs: list[DataFrame]) -> DataFrame:
        failures_by_value = aggregate_by_key(
            dfs, "value", ["check"], [failures.alias("failures")]
        )
        return failures_by_value.filter("failures > 0").drop("value")

    return run_concurrently(
        _session(datasets),
        (partial(count_failures, dfs) for dfs in dfs_by_type.values()),
    )


def _select_check_values(
    df: DataFrame, column: str, check_index: int, is_parent: bool
) -> DataFrame:
    return df.filter(F.isnotnull(column)).select(
        F.lit(check_index).alias("check"),
        F.col(column).alias("value"),
        F.lit(is_parent).alias("is_parent"),
    )


def _single_failure_columns(check_index: Column) -> tuple[Column, Column]:
    return check_index.alias("check"), F.lit(1).alias("failures")


def _session(datasets: Datasets) -> SparkSession:
    return next(iter(datasets.values())).sparkSession
