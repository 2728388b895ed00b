from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from martwright.plans.builds import datasets, examples
from martwright.plans.builds.full import CONTROL_AMOUNTS, warehouse_full_build
from martwright.plans.builds.gated import warehouse_gated_build
from martwright.plans.builds.nightly import (
    DayOutOfOrder,
    run_checked_nightly,
    run_nightly,
    warehouse_daily_cycle,
)
from martwright.plans.builds.trial import run_trial_build
from martwright.plans.incremental.event_fact import fct_events_lookback
from martwright.plans.incremental.last_images import IncrementalShop
from martwright.plans.incremental.order_fact import (
    incremental_drift_audit,
    refresh_order_fact,
)
from martwright.plans.marts.orders import fct_orders
from martwright.plans.marts.revenue import update_daily_revenue
from martwright.plans.quality.suites import check_equal_rowcount
from martwright.plans.shop import Shop, ShopAsOfDay
from martwright.plans.warehouse import Warehouse
from tests.comparing import rows
from tests.shops import SYNCED, at, valid_tables, write_shop
from tests.stopping import stop_before_publishing

SALES = ["stg_order_items", "stg_orders", "stg_products"]
PARENTS = {
    **dict.fromkeys(
        ["country_codes", "payment_methods", "stg_customers", "stg_payments"], []
    ),
    **dict.fromkeys(["stg_events", *SALES], []),
    "order_payments": ["stg_payments", "payment_methods"],
    "dim_products": ["stg_products"],
    "fct_events": ["stg_events"],
    "fct_order_items": SALES,
    "fct_orders": [*SALES, "order_payments"],
    "dim_customers": ["stg_customers", "country_codes", "stg_orders", "order_payments"],
    "agg_daily_revenue": ["fct_orders"],
}


def non_passing_statuses(outcomes) -> dict[str, str]:
    return dict(rows(outcomes.filter("status != 'pass'"), "dataset", "status"))


def versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.table(name).version for name in PARENTS}


def rebuilt_since(old_versions: dict[str, int], warehouse: Warehouse) -> set[str]:
    return {
        name
        for name, version in versions(warehouse).items()
        if version > old_versions[name]
    }


def test_select_rebuilds_only_selection_and_upstream_on_each_run(
    spark, tidy_shop, target
):
    for _ in range(2):
        totals = warehouse_full_build(
            spark, tidy_shop, target, select=["order_payments"]
        )
    assert rows(totals) == [("order_payments", 2, Decimal("58.00"))]
    built_versions = {
        name: n for name, n in versions(Warehouse(spark, target)).items() if n
    }
    assert built_versions == {"order_payments": 2, "payment_methods": 2}


def test_failure_blocks_only_downstream_datasets_until_retry(
    spark, tidy_shop, tmp_path, target
):
    warehouse = Warehouse(spark, target)
    tables = valid_tables()
    original_rows = rows(warehouse.store("dim_customers", spark.range(1)))
    tables["raw_orders"].append((12, 1, "teleported", at(1), at(1)))
    tables["raw_events"].append((302, 1, "wave", "/", at(1)))
    outcomes = warehouse_gated_build(
        spark, write_shop(tmp_path / "faulty", **tables), target
    )

    blocked = {"fct_order_items", "fct_orders", "dim_customers", "agg_daily_revenue"}
    assert non_passing_statuses(outcomes) == dict.fromkeys(blocked, "skipped") | {
        "stg_orders": "fail",
        "stg_events": "warn",
    }
    assert rows(warehouse.table("dim_customers").read()) == original_rows
    failures_table = warehouse.table("check_failures/stg_orders.status.accepted_values")
    assert rows(failures_table.read(), "order_id") == [(12,)]
    assert warehouse.table("check_outcomes").read().count() == 52

    old_versions = versions(warehouse)
    outcomes = warehouse_gated_build(spark, tidy_shop, target, retry=True)
    assert rebuilt_since(old_versions, warehouse) == blocked | {"stg_orders"}
    assert outcomes.filter("status in ('pass', 'warn')").count() == len(PARENTS)
    assert failures_table.read().isEmpty()
    assert rows(warehouse.table("run_log").read(), "error_count") == [(0,), (1,)]


def test_pivot_is_not_built_when_its_unit_test_fails(
    spark, tidy_shop, target, monkeypatch
):
    pivot = examples.payment_pivot
    monkeypatch.setattr(
        examples, "payment_pivot", lambda df, methods: pivot(df.limit(1), methods)
    )
    outcomes = warehouse_gated_build(
        spark, tidy_shop, target, select=["order_payments"]
    )
    assert ("order_payments", "error", None, None) in rows(outcomes)
    assert not Warehouse(spark, target).table("order_payments").exists()


def test_incremental_runs_process_only_changes_and_match_full_rebuild(
    spark, tidy_shop, target
):
    table = Warehouse(spark, target).table("fct_orders")
    processed = [
        refresh_order_fact(table, ShopAsOfDay(spark, tidy_shop, day))
        for day in (1, 2, 2)
    ]
    assert processed == [2, 1, 0]
    assert incremental_drift_audit(spark, tidy_shop, target, days=[2]).isEmpty()


def test_nightly_run_recovers_from_failure_and_full_refresh_preserves_history(
    spark, tidy_shop, target
):
    get_table = Warehouse(spark, target).table
    warehouse_daily_cycle(spark, tidy_shop, target, days=[1])
    with stop_before_publishing("agg_daily_revenue"):
        warehouse_daily_cycle(spark, tidy_shop, target, days=[2])
    for full_refresh in (False, True):
        rollup = warehouse_daily_cycle(spark, tidy_shop, target, [1, 2], full_refresh)
        assert rows(rollup, "orders_count", "revenue") == [(1, Decimal("18.00"))]
        assert rows(get_table("fct_events").read(), "event_id") == [(300,), (301,)]
        assert rows(get_table("snap_customers").read(), "city") == [
            ("Orb",),
            ("Tov",),
            ("Vel",),
        ]
        assert rows(get_table("snap_order_status").read(), "id") == [
            (10,),
            (10,),
            (11,),
        ]
    assert rows(get_table("run_log").read(), "error_count") == [(0,), (0,), (0,), (1,)]
    with pytest.raises(DayOutOfOrder):
        run_nightly(Warehouse(spark, target), ShopAsOfDay(spark, tidy_shop, 1), 1)


def test_declared_dataset_dependencies():
    assert {
        name: list(parents) for name, parents in datasets.PARENTS.items()
    } == PARENTS


def test_check_runs_when_referenced_table_is_not_selected(spark, tmp_path, target):
    tables = valid_tables()
    tables["raw_orders"].append((12, 404, "placed", at(1), at(1)))
    source = write_shop(tmp_path, **tables)
    for options in ({"select": ["fct_orders"]}, {"retry": True}):
        statuses = non_passing_statuses(
            warehouse_gated_build(spark, source, target, **options)
        )
        assert (statuses["stg_orders"], statuses["fct_orders"]) == ("fail", "skipped")


def test_retry_validates_reused_datasets_against_rebuilt_ones(spark, tmp_path, target):
    tables = valid_tables()
    tables["raw_customers"][1] = (
        2,
        "bo",
        "lund",
        "ada@shop.example",
        "2 Elm Row",
        "Vel",
        "QA",
    )
    outcomes = warehouse_gated_build(spark, write_shop(tmp_path, **tables), target)
    assert non_passing_statuses(outcomes) == {
        "stg_customers": "fail",
        "dim_customers": "skipped",
    }
    pivot = Warehouse(spark, target).table("order_payments")
    assert pivot.schema.names == ["order_id", "total_amount", "pix_amount"]

    del tables["raw_customers"][1]
    repaired_source = write_shop(tmp_path, **tables)
    statuses = non_passing_statuses(
        warehouse_gated_build(spark, repaired_source, target, retry=True)
    )
    assert (statuses["stg_orders"], statuses["agg_daily_revenue"]) == (
        "fail",
        "skipped",
    )


def test_earlier_begin_date_includes_june_event(spark, tmp_path):
    source = write_shop(tmp_path, raw_events=[(1, 1, "search", "/", at(-5))])
    begin_date = date(2026, 6, 1)
    jobs = [
        (warehouse_full_build, {"select": "fct_events"}),
        (warehouse_gated_build, {"select": "fct_events"}),
        (warehouse_daily_cycle, {"days": [1]}),
        (fct_events_lookback, {"days": [1]}),
    ]
    for job, options in jobs:
        warehouse = Warehouse(spark)
        job(spark, source, warehouse.folder, begin=begin_date, **options)
        assert warehouse.table("fct_events").read().count() == 1
    assert (
        check_equal_rowcount(spark, source, begin=begin_date)
        .filter("not passed")
        .isEmpty()
    )


def test_watermark_and_rollup_skip_unchanged_partitions(spark, tmp_path, target):
    initial_orders = [
        (n, n, 1, "placed", at(day), at(day)) for n, day in enumerate([1, 20])
    ]
    updated_order = (2, 1, 1, "placed", at(40), at(40), SYNCED, 2)
    source = write_shop(tmp_path, order_syncs=[*initial_orders, updated_order])
    warehouse = Warehouse(spark, target)
    fact_table = warehouse.table("fct_orders")
    refresh_order_fact(fact_table, ShopAsOfDay(spark, source, 1))
    update_daily_revenue(warehouse)
    assert refresh_order_fact(fact_table, ShopAsOfDay(spark, source, 2)) == 1

    # Deliberately corrupt the first week's partition so that any scan of it fails.
    [unchanged_file] = fact_table.read_between(
        "ordered_at", at(1).date(), at(2).date()
    ).inputFiles()
    Path(unchanged_file.removeprefix("file:")).write_text("not Parquet")
    assert refresh_order_fact(fact_table, ShopAsOfDay(spark, source, 2)) == 0
    update_daily_revenue(warehouse)
    rollup = warehouse.table("agg_daily_revenue").read()
    assert rows(rollup, "order_date") == [(at(1).date(),), (at(40).date(),)]


def test_watermark_is_invalidated_when_another_job_writes_fact_table(
    spark, tidy_shop, target
):
    table = Warehouse(spark, target).table("fct_orders")
    refresh_order_fact(table, ShopAsOfDay(spark, tidy_shop, 2))
    fct_orders(spark, tidy_shop, target)
    assert refresh_order_fact(table, ShopAsOfDay(spark, tidy_shop, 2)) == 1


def test_nightly_run_needs_only_current_day_of_cdc_feed(spark, tmp_path, target):
    feed = valid_tables()["order_syncs"]
    warehouse = Warehouse(spark, target)
    day1_shop = IncrementalShop(warehouse, write_shop(tmp_path, order_syncs=feed), 1)
    assert rows(day1_shop.orders, "status") == [("completed",), ("placed",)]
    day2_shop = IncrementalShop(
        warehouse, write_shop(tmp_path, order_syncs=feed[2:]), 2
    )
    assert rows(day2_shop.orders, "status") == [("cancelled",), ("completed",)]


def test_checked_nightly_blocks_on_failure_then_catches_up_to_match_full_build(
    spark, tmp_path, target
):
    warehouse = Warehouse(spark, target)
    tables = valid_tables()

    def run_day(day: int):
        return run_checked_nightly(
            warehouse, Shop(spark, write_shop(tmp_path, **tables)), day
        )

    assert non_passing_statuses(run_day(1)) == {}
    tables["raw_orders"].append((12, 1, "teleported", at(2), at(2)))
    tables["raw_events"].append((302, 1, "wave", "/", at(2)))
    report = run_day(2)
    blocked = ["fct_order_items", "fct_orders", "dim_customers", "agg_daily_revenue"]
    failed = {"stg_orders": "fail", "stg_events": "warn"}
    assert non_passing_statuses(report) == dict.fromkeys(blocked, "skipped") | failed
    row_counts = dict(rows(report, "dataset", "row_count"))
    assert (
        len(row_counts),
        row_counts["fct_orders"],
        row_counts["snap_order_status"],
    ) == (17, 2, 3)

    tables["raw_orders"][-1] = (12, 1, "placed", at(2), at(3))
    tables["raw_events"].append((303, 1, "search", "/", at(3)))
    with stop_before_publishing("nightly_outcomes"):
        run_day(6)
    assert non_passing_statuses(run_day(6)) == {"stg_events": "warn"}
    rebuilt = Warehouse(spark)
    warehouse_full_build(spark, str(tmp_path), rebuilt.folder, lookup_methods=True)
    for name in CONTROL_AMOUNTS:
        assert rows(warehouse.table(name).read()) == rows(rebuilt.table(name).read())
    assert warehouse.table("snap_order_status").read().count() == 4


def test_trial_build_writes_only_modified_and_downstream_datasets(
    spark, tidy_shop, target
):
    warehouse_full_build(spark, tidy_shop, target)
    shop = Shop(spark, tidy_shop)
    production = Warehouse(spark, target)
    trial = Warehouse(spark)
    old_versions = versions(production)
    changes = {
        "fct_orders": lambda released, **_: released.replace("placed", "new", "status")
    }
    assert rows(run_trial_build(shop, production, trial, changes)) == [
        ("agg_daily_revenue", 1, 0, 0, 0, 0, "pass"),
        ("fct_orders", 2, 1, 1, 0, 1, "fail"),
    ]
    assert set(trial.tables()) == {"fct_orders", "agg_daily_revenue"}
    assert versions(production) == old_versions
    with pytest.raises(ValueError, match="another folder"):
        run_trial_build(shop, production, Warehouse(spark, f"file:{target}/"), changes)
