"""Tests for physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright.operators.keyed import HotKeys, join_by_key
from martwright.operators.suites import run_checks
from martwright.plans.history.customers import orders_point_in_time_join
from martwright.plans.marts.customers import customer_dimension, top_customers
from martwright.plans.marts.orders import build_order_facts
from martwright.plans.marts.payments import payment_totals
from martwright.plans.quality.rules import STAGING_CHECKS
from martwright.plans.quality.suites import staging_datasets
from martwright.plans.reports.revenue import daily_revenue_calendar
from martwright.plans.shop import Shop
from tests.comparing import final_plan, rows


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def shop(spark, tidy_shop):
    return Shop(spark, tidy_shop)


def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "xxhash64(id) n"
    )
    min_df = df.groupBy("key").agg(F.min("n").alias("least"))
    counts_df = (
        join_by_key(df, min_df, "key").filter("n > least").groupBy("key").count()
    )
    assert "skew=true" in final_plan(counts_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_without_aqe_and_preserves_results(
    spark, configure, how
):
    configure({"spark.sql.adaptive.enabled": "false"})
    key_expr = "case id % 3 when 0 then 0 when 1 then null else id end as key"
    left_df = spark.range(0, 9000, 1, 4).selectExpr("id", key_expr)
    right_df = spark.range(0, 9000, 2).selectExpr("id as key", "-id as value")
    salted_df = join_by_key(left_df, right_df, "key", how, spread_by="id")
    assert rows(salted_df) == rows(join_by_key(left_df, right_df, "key", how))
    partition_sizes = [
        n for _, n in rows(salted_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("partitions", [200, 2_000])
def test_replicates_only_hot_keys_in_proportion_to_frequency(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    df = spark.range(0, 600_000, 1, 4)
    keys = spark.range(-2, 200_000).toDF("key")
    assert not HotKeys.scan(df.selectExpr("id div 3 as key"), "key")
    key_expr = (
        "case when id % 3 = 0 then -1 when id % 30 = 1 then -2 else id div 3 end as key"
    )
    replicas = (
        HotKeys.scan(df.selectExpr(key_expr), "key")
        .copy(keys, "key")
        .groupBy("key")
        .count()
    )
    [(_, warm_count), (_, hot_count)] = rows(replicas.filter("count > 1"))
    assert hot_count >= partitions / 3 and hot_count / warm_count == pytest.approx(
        10, rel=0.1
    )


def test_order_fact_shuffles_each_input_by_order_id_once(shop):
    assert (
        final_plan(build_order_facts(shop)).count("Exchange hashpartitioning(order_id")
        == 3
    )


def test_unused_joins_are_eliminated(spark, tidy_shop):
    assert "amount_cents" not in final_plan(daily_revenue_calendar(spark, tidy_shop))


def test_customer_quartiles_avoid_single_partition(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    countries = shop.raw("country_codes")
    payments = payment_totals(shop.payments)
    dimension = customer_dimension(shop.customers, countries, shop.orders, payments)
    assert "SinglePartition" not in final_plan(dimension)


def test_top_customers_avoids_global_sort(spark, tidy_shop):
    plan = final_plan(top_customers(spark, tidy_shop, count=1))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_point_in_time_join_uses_one_shuffle_and_no_join_operator(spark, sample_shop):
    plan = final_plan(orders_point_in_time_join(spark, sample_shop))
    assert "Join" not in plan and "Python" not in plan and plan.count("Exchange") == 1


def test_staging_checks_share_shuffles(shop):
    plan = final_plan(
        run_checks(staging_datasets(shop, STAGING_CHECKS), STAGING_CHECKS)
    )
    assert plan.count("Exchange") <= 4
