"""Full warehouse build gated by data quality checks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.keys import ColumnNames
from martwright.plans.builds.datasets import Builder, with_ancestors
from martwright.plans.builds.gate import (
    PASSING_STATUSES,
    OUTCOMES_SCHEMA,
    QualityGate,
    Outcome,
)
from martwright.plans.calendar import FIRST_DATE, TODAY
from martwright.plans.quality.rules import ALL_CHECKS
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.sources.literals import literal_rows


def warehouse_gated_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = TODAY,
    select: ColumnNames | None = None,
    retry: bool = False,
    environment: str = "dev",
    begin: date = FIRST_DATE,
) -> DataFrame:
    """Build and check each layer; return each dataset's status, failed check count and row count.

    Datasets downstream of a failure are skipped; see :class:`QualityGate`. The payment pivot takes
    its methods from the lookup table. With ``retry``, datasets that passed or only had warnings in
    the last gated build are not rebuilt.
    """
    warehouse = Warehouse(spark, target, environment)
    selected = with_ancestors(select)
    outcomes_table = warehouse.table("dataset_outcomes")
    previous_outcomes = (
        outcomes_table.read().collect() if retry and outcomes_table.exists() else []
    )
    reused_outcomes = [
        Outcome(*row) for row in previous_outcomes if row.status in PASSING_STATUSES
    ]
    builder = Builder(
        Shop(spark, source),
        warehouse,
        today,
        begin,
        store_staging=True,
        lookup_methods=True,
    )

    def write_outcomes(outcomes: Iterable[Outcome]) -> None:
        outcomes_table.replace(
            literal_rows(spark, map(astuple, outcomes), OUTCOMES_SCHEMA)
        )

    with warehouse.logged_run("build") as run:
        if outcomes_table.exists() and not retry:
            # Clear old outcomes so that, if this build is interrupted, a retry does not reuse
            # stale results for tables that were already replaced.
            write_outcomes([])
        gate = QualityGate(builder, run, ALL_CHECKS, reused_outcomes)
        gate.build(selected)
        write_outcomes(gate.outcomes.values())
    return outcomes_table.read().drop("failures")
