"""Tests that checks and comparisons scale by adding tasks while task size stays bounded."""

from __future__ import annotations

import pytest

from martwright.operators import grouping
from martwright.operators.checks import Relationship, Unique
from martwright.operators.suites import run_checks
from martwright.plans.builds.gated import warehouse_gated_build
from martwright.plans.builds.nightly import run_checked_nightly
from martwright.plans.builds.trial import _count_row_differences
from martwright.plans.marts.customers import aggregate_customer_orders
from martwright.plans.marts.orders import order_facts
from martwright.plans.marts.payments import payment_pivot
from martwright.plans.quality.rules import PAID_IN_FULL
from martwright.plans.quality.suites import mart_check_suite, staging_check_suite
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.sources.tables import CODEC_SETTING
from tests.comparing import final_plan, rows
from tests.measuring import measured_shuffles
from tests.shops import at, valid_tables, write_shop

TASK_ROWS = 2_000


@pytest.fixture(autouse=True)
def small_tasks_and_few_partitions(monkeypatch, configure):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", TASK_ROWS)
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def large_catalog_shop(tmp_path_factory):
    """Write an otherwise valid shop with 20,000 extra products, one of them duplicated."""
    tables = valid_tables()
    tables["raw_products"] += [
        (i, "Mug", "mugs", 100, at(1)) for i in (1000, *range(1000, 21_000))
    ]
    return write_shop(tmp_path_factory.mktemp("catalog"), **tables)


@pytest.fixture
def stored_pivot(spark, new_table):
    """Store a payment pivot of 5,000 orders at $10 each, small enough for Spark to broadcast."""
    payment_exprs = ["id as order_id", "'pix' as payment_method", "10.00 as amount"]
    table = new_table()
    table.replace(payment_pivot(spark.range(5_000).selectExpr(*payment_exprs)))
    return table.read()


@pytest.mark.parametrize("count", [12_000, 48_000])
def test_checks_on_skewed_data_are_exact_with_bounded_task_size(spark, count):
    key_expr = "case id % 3 when 0 then -1 when 1 then id else id - 1 end"
    df = spark.range(0, count, 1, 4).selectExpr(
        f"{key_expr} as n", f"string({key_expr}) as text"
    )
    datasets = {"t": df, "parent": spark.range(3, count)}
    suite = [
        Unique("t", "n"),
        Unique("t", "text"),
        Relationship("t", "n", "parent", "id"),
    ]
    with measured_shuffles(spark) as shuffles:
        assert rows(
            run_checks(datasets, suite), "column_name", "check_name", "failures"
        ) == [
            ("n", "relationships", count // 3 + 2),
            ("n", "unique", count // 3 + 1),
            ("text", "unique", count // 3 + 1),
        ]
    assert 0 < shuffles.most_rows_in_a_task < 1.5 * TASK_ROWS


def test_mart_checks_have_bounded_task_size(spark, large_catalog_shop):
    with measured_shuffles(spark) as shuffles:
        report = mart_check_suite(spark, large_catalog_shop).filter("failures > 0")
        assert rows(report) == [("dim_products", "product_id", "unique", 1, "fail")]
    assert 0 < shuffles.most_rows_in_a_task < 1.5 * TASK_ROWS


def test_row_diff_shuffles_few_bytes_per_wide_row(spark):
    exprs = ["id", *(f"sha2(string(id * {n}), 512) as text_{n}" for n in (1, 7))]
    old = spark.range(0, 10_000).selectExpr(*exprs)
    new = spark.range(30, 10_020).selectExpr(*exprs)
    with measured_shuffles(spark) as shuffles:
        assert _count_row_differences(old, new) == [9_990, 20, 30]
    assert 0 < shuffles.bytes_written < 40 * 20_000


@pytest.mark.parametrize(
    ("old", "new", "equal"),
    [
        ("string(null) a, 'x' b", "'x' a, string(null) b", False),
        ("int(null) a, 1 b", "1 a, int(null) b", False),
        ("string(null) a", "'' a", False),
        ("'x|1:y' a, 'z' b", "'x' a, 'y|1:z' b", False),
        ("'x' a", "'x ' a", False),
        # Same local wall-clock time, before and after daylight saving time ends.
        (
            "timestamp'2026-11-01 05:30:00Z' a",
            "timestamp'2026-11-01 06:30:00Z' a",
            False,
        ),
        ("array('x, y') `a.b`", "array('x', 'y') `a.b`", False),
        ("double('0.0') a, double('NaN') b", "double('-0.0') a, double('NaN') b", True),
        ("'x' collate utf8_lcase a", "'X' collate utf8_lcase a", True),
        ("1 a, 1.5 b", "1L a, 1.50 b, string(null) c", True),
    ],
)
def test_row_diff_compares_by_value(spark, old, new, equal):
    old = spark.sql(f"select {old} from range(2)")
    new = spark.sql(f"select {new} from range(3)")
    assert _count_row_differences(old, new) == ([3, 0, 0] if equal else [3, 3, 2])


@pytest.mark.parametrize("partition_by", [None, "id % 2"])
def test_compression_defaults_to_zstd_unless_session_overrides(
    spark, new_table, configure, partition_by
):
    def write_and_get_codecs() -> set[str]:
        table = new_table(partition_by)
        table.replace(spark.range(4))
        return {file.split(".")[-2] for file in table.read().inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    configure({CODEC_SETTING: "snappy"})
    assert write_and_get_codecs() == {"snappy"}


def test_checked_nightly_has_bounded_task_size(spark, large_catalog_shop, target):
    with measured_shuffles(spark) as shuffles:
        report = run_checked_nightly(
            Warehouse(spark, target), Shop(spark, large_catalog_shop), 1
        )
    assert rows(report.filter("failures > 0"), "dataset", "failures") == [
        ("stg_products", 1)
    ]
    assert 0 < shuffles.most_rows_in_a_task < 1.5 * TASK_ROWS


def test_staging_checks_have_bounded_task_size(spark, large_catalog_shop):
    with measured_shuffles(spark) as shuffles:
        report = staging_check_suite(spark, large_catalog_shop).filter("failures > 0")
        assert rows(report) == [("stg_products", "product_id", "unique", 1, "fail")]
    assert 0 < shuffles.most_rows_in_a_task < 1.5 * TASK_ROWS


def test_gated_build_has_bounded_task_size(spark, large_catalog_shop):
    with measured_shuffles(spark) as shuffles:
        failed_df = warehouse_gated_build(spark, large_catalog_shop).filter(
            "status = 'fail'"
        )
    assert rows(failed_df, "dataset", "failed_checks") == [("stg_products", 1)]
    assert 0 < shuffles.most_rows_in_a_task < 1.5 * TASK_ROWS


def test_customer_aggregation_does_not_broadcast_payments(spark, stored_pivot):
    orders = spark.range(5_001).selectExpr(
        "id as order_id",
        "id % 2 as customer_id",
        "'placed' as status",
        "id as ordered_at",
    )
    summary_df = aggregate_customer_orders(orders, stored_pivot)
    assert rows(summary_df) == [
        (0, 0, 5_000, 2_501, 25_000),
        (1, 1, 4_999, 2_500, 25_000),
    ]
    assert "Broadcast" not in final_plan(summary_df)


def test_reconciliation_does_not_broadcast_either_side(spark, stored_pivot):
    orders = spark.range(5_001).selectExpr(
        "id as order_id", "if(id = 7, 11, 10) as order_revenue"
    )
    violations_df = PAID_IN_FULL.violations(
        {"fct_orders": orders, "order_payments": stored_pivot}
    )
    assert rows(violations_df) == [(7, 11, 10)]
    assert "Broadcast" not in final_plan(violations_df)


def test_order_fact_does_not_broadcast_payments(spark, stored_pivot):
    orders = spark.range(5_001).toDF("order_id")
    totals = orders.distinct().selectExpr(
        "order_id", "10.00 as order_revenue", "1 as item_count"
    )
    counts_df = order_facts(orders, totals, stored_pivot).groupBy("amount_paid").count()
    assert dict(rows(counts_df)) == {0: 1, 10: 5_000}
    assert "Broadcast" not in final_plan(counts_df)
