"""Trial builds that test changed dataset definitions before release, isolated from production."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import row_digest
from martwright.functions.text import quoted
from martwright.operators.grouping import aggregate_by_key
from martwright.operators.relational import union_tables
from martwright.operators.suites import FAIL, PASS, WARN, run_checks
from martwright.plans.builds.datasets import LAYERS, PARENTS, Builder, with_descendants
from martwright.plans.calendar import FIRST_DATE, TODAY
from martwright.plans.quality.rules import ALL_CHECKS
from martwright.plans.shop import Shop
from martwright.plans.staging.datasets import STAGING
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.folders import Folder
from martwright.sources.literals import literal_rows

# Keyword arguments: ``released`` (the released definition's output) and each parent dataset.
Definition = Callable[..., DataFrame]

_REPORT_SCHEMA = (
    "dataset string, row_count bigint, rows_added bigint, rows_removed bigint, "
    "failures_before bigint, failures_after bigint, status string"
)


def run_trial_build(
    shop: Shop,
    production: Warehouse,
    trial: Warehouse,
    changes: Mapping[str, Definition],
    today: date = TODAY,
    begin: date = FIRST_DATE,
    lookup_methods: bool = True,
) -> DataFrame:
    """Build the changed and downstream datasets in ``trial`` and compare them with production.

    All other datasets are read from production, which is never written to. Failed checks do not
    stop the build. Returns one row per built dataset with its ``row_count``, the number of rows
    only in the trial (``rows_added``) or only in production (``rows_removed``), its check failures
    in both environments, and the ``status`` of its trial checks.
    """
    spark = shop.spark
    affected = with_descendants(changes)
    if Folder(spark, trial.folder).uri() == Folder(spark, production.folder).uri():
        raise ValueError("a trial needs another folder than production")
    builder = Builder(shop, trial, today, begin, lookup_methods=lookup_methods)

    def read_production(name: str) -> DataFrame:
        table = production.table(name)
        return (
            shop.staged(name)
            if name in STAGING and not table.exists()
            else table.read()
        )

    def read_trial(name: str) -> DataFrame:
        return trial.table(name).read() if name in affected else read_production(name)

    def build(name: str) -> None:
        df = builder.define(name, read_trial)
        if name in changes:
            df = changes[name](released=df, **{p: read_trial(p) for p in PARENTS[name]})
        trial.table(name).replace(df)

    def validate(read: Callable[[str], DataFrame]) -> list:
        checks = [check for check in ALL_CHECKS if check.dataset in affected]
        input_names = {name for check in checks for name in check.reads}
        return run_checks({name: read(name) for name in input_names}, checks).collect()

    for layer in LAYERS:
        run_concurrently(
            spark, [partial(build, name) for name in layer if name in affected]
        )
    diff_tasks = [
        partial(_count_row_differences, read_production(name), read_trial(name))
        for name in affected
    ]
    prod_results, trial_results, *diff_counts = run_concurrently(
        spark,
        [
            partial(validate, read_production),
            partial(validate, read_trial),
            *diff_tasks,
        ],
    )
    report = []
    for name, counts in zip(affected, diff_counts, strict=True):
        failures = [
            sum(r.failures for r in rows if r.dataset == name)
            for rows in (prod_results, trial_results)
        ]
        statuses = {row.status for row in trial_results if row.dataset == name}
        worst_status = next(
            (status for status in (FAIL, WARN) if status in statuses), PASS
        )
        report.append((name, *counts, *failures, worst_status))
    return literal_rows(spark, report, _REPORT_SCHEMA)


def _count_row_differences(old: DataFrame, new: DataFrame) -> list[int]:
    """Count all rows in ``new``, the rows only in ``new``, and the rows only in ``old``.

    Rows are shuffled as hashes, which are computed after aligning both sides to the same schema.
    """
    combined = union_tables({"old": old, "new": new}, label="_side")
    digest, unhashed_cols = row_digest(combined.schema.fields[1:])
    unhashed_cols, is_new = [quoted(name) for name in unhashed_cols], F.col("_is_new")
    hashed = combined.select(
        (F.col("_side") == "new").alias("_is_new"), digest.alias("_row"), *unhashed_cols
    )
    count_exprs = [F.count_if(~is_new).alias("_old"), F.count_if(is_new).alias("_new")]
    row_counts = aggregate_by_key(
        [hashed.filter(~is_new), hashed.filter(is_new)],
        "_row",
        unhashed_cols,
        count_exprs,
    )
    sum_exprs = [
        "sum(_new)",
        "sum(if(_old = 0, _new, 0))",
        "sum(if(_new = 0, _old, 0))",
    ]
    return [count or 0 for count in row_counts.selectExpr(*sum_exprs).collect()[0]]
