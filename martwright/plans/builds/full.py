"""Full warehouse build without a quality gate."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.keys import ColumnNames
from martwright.functions.money import MONEY, sum_money
from martwright.operators.relational import union_by_name
from martwright.operators.run_log import SKIPPED, RunRecorder
from martwright.plans.builds.datasets import LAYERS, Builder, with_ancestors
from martwright.plans.calendar import FIRST_DATE, TODAY
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.folders import Journal
from martwright.sources.literals import literal_rows

# The column summed for each mart's control total, used to reconcile with other systems.
CONTROL_AMOUNTS = {
    "dim_products": "price",
    "dim_customers": "lifetime_value",
    "order_payments": "total_amount",
    "fct_order_items": "item_revenue",
    "fct_orders": "amount_paid",
    "fct_events": None,
    "agg_daily_revenue": "revenue",
}


def warehouse_full_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date = TODAY,
    select: ColumnNames | None = None,
    resume: bool = True,
    environment: str = "dev",
    begin: date = FIRST_DATE,
    lookup_methods: bool = False,
) -> DataFrame:
    """Build all datasets, or those in ``select`` and their ancestors, and return control totals.

    If ``resume`` is set and the last build had the same arguments but was interrupted, only its
    unfinished datasets are built. Tables are tagged with the build ID, so a table that another job
    has written since counts as unfinished. See :class:`Builder` for ``begin`` and
    ``lookup_methods``.
    """
    folder = Warehouse(spark, target).folder
    selected = with_ancestors(select)
    journal = Journal(spark, f"{folder}/builds")
    build_args = [source, str(begin), str(today), lookup_methods, sorted(selected)]
    if not resume or (journal.latest()[1] or {}).get("request") != build_args:
        journal.append({"request": build_args, "id": uuid.uuid4().hex})
    warehouse = Warehouse(spark, folder, environment, writer=journal.latest()[1]["id"])
    builder = Builder(
        Shop(spark, source), warehouse, today, begin, lookup_methods=lookup_methods
    )

    def build_dataset(name: str, run: RunRecorder) -> None:
        if warehouse.table(name).written_by == warehouse.writer:
            run.record(name, SKIPPED)
            return
        with run.step(name):
            builder.build(name)

    with warehouse.logged_run("run") as run:
        for layer in LAYERS:
            run_concurrently(
                spark,
                [
                    partial(build_dataset, name, run)
                    for name in layer
                    if name in selected
                ],
            )
        journal.append({"finished": True})
    return control_totals(warehouse, selected)


def control_totals(warehouse: Warehouse, datasets: Collection[str]) -> DataFrame:
    """Return the ``row_count`` and ``total`` of each given mart, computed from its stored table."""
    totals = [
        literal_rows(
            warehouse.spark, [], f"dataset string, row_count bigint, total {MONEY}"
        )
    ]
    for name, amount_column in CONTROL_AMOUNTS.items():
        if name in datasets:
            aggregates = [F.lit(name).alias("dataset"), F.count("*").alias("row_count")]
            aggregates += (
                [sum_money(amount_column).alias("total")] if amount_column else []
            )
            totals.append(warehouse.table(name).read().agg(*aggregates))
    return union_by_name(totals)
