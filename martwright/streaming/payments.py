"""Streaming jobs that validate payments and match them to orders."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY, sum_money
from martwright.operators import upserts
from martwright.operators.checks import NotNull, Positive, Relationship
from martwright.operators.keyed import join_by_key, semi_join, anti_join
from martwright.operators.relational import union_by_name
from martwright.plans.shop import Shop
from martwright.session import run_concurrently
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table
from martwright.streaming.runner import MicroBatch, Runner
from martwright.streaming.shop import StreamJob

PAYMENT_WINDOW = timedelta(hours=2)

ROW_CHECKS = (
    NotNull("stg_payments", "payment_method"),
    Positive("stg_payments", "amount"),
)

_MATCHES_SCHEMA = (
    f"order_id bigint, ordered_at timestamp_ntz, payments_in_time bigint, amount_in_time {MONEY}, "
    "overdue boolean"
)


def validate_and_route_payments(
    payments: DataFrame,
    methods: DataFrame,
    clean: Table,
    quarantine: Table,
    runner: Runner,
) -> None:
    """Append valid payments to ``clean`` and the rest to ``quarantine`` with ``failed_checks``."""
    known_methods = methods.select("payment_method", F.lit(True).alias("listed"))
    violations = {check.name: check.offends() for check in ROW_CHECKS}
    violations[Relationship.kind] = F.isnotnull("payment_method") & F.isnull("listed")
    failed_checks = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )
    checked_df = payments.join(known_methods, "payment_method", "left").select(
        *payments.columns, F.nullif(failed_checks, F.lit("")).alias("failed_checks")
    )
    clean.create_if_absent(payments.schema)
    quarantine.create_if_absent(checked_df.schema)

    def route_batch(batch: MicroBatch) -> None:
        destinations = [
            (clean, batch.rows.filter("failed_checks is null").drop("failed_checks")),
            (quarantine, batch.rows.filter("failed_checks is not null")),
        ]
        pending = [(table, df) for table, df in destinations if not batch.is_in(table)]
        run_concurrently(
            clean.spark,
            (partial(table.append, df, batch.receipt) for table, df in pending),
        )

    runner.run(checked_df, route_batch)


def maintain_payment_matches(
    orders: DataFrame,
    payments: DataFrame,
    matches: Table,
    pending: Table,
    runner: Runner,
    payment_window: timedelta = PAYMENT_WINDOW,
) -> None:
    """Maintain per-order totals of the payments made within ``payment_window`` after ordering.

    Either side may arrive arbitrarily late. Payments whose order has not arrived are buffered in
    ``pending``; the rest are aggregated into their order's totals and not retained. Each
    micro-batch appends to ``pending`` and rewrites only the partitions it removes payments from.
    That table is committed last, so a failure between the two commits cannot lose a payment.
    """
    payments = payments.filter("order_id is not null and paid_at is not null")
    payments = payments.select("payment_id", "order_id", "paid_at", "amount")
    matches.create_if_absent(_MATCHES_SCHEMA)
    pending.create_if_absent(payments.schema)

    def match_batch(batch: MicroBatch) -> None:
        if batch.is_in(pending):
            return
        new_payments = batch.rows.filter("paid_at is not null").select(
            *payments.columns
        )
        new_orders = batch.rows.filter("paid_at is null").select(
            "order_id", "ordered_at"
        )
        affected_partitions = set()
        if pending.has_files():
            candidates = pending.read(pending.partitions_of(new_orders))
            affected_partitions = pending.partitions_of(
                semi_join(candidates, new_orders, "order_id")
            )
        unmatched = pending.read(affected_partitions).unionByName(new_payments)
        keys = batch.rows.select("order_id").distinct()
        existing_matches = upserts.read_matching_rows(matches, keys, "order_id")
        totals = _with_payments(existing_matches, new_orders, unmatched, payment_window)
        with materialized(totals, "matches") as updated:
            if not batch.is_in(matches):
                upserts.delete_insert(
                    matches, updated, "order_id", properties=batch.receipt
                )
            still_unmatched = anti_join(
                unmatched, updated, "order_id", spread_by="payment_id"
            )
            pending.replace_partitions(
                still_unmatched, affected_partitions, batch.receipt
            )

    runner.run(
        union_by_name([orders.select("order_id", "ordered_at"), payments]), match_batch
    )


def stream_payment_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate the payment stream and return every payment labelled with its destination."""
    job = StreamJob(spark, source, target, "payment_checks", interval)
    tables = {
        "clean": job.table("live_payments"),
        "quarantine": job.table("payment_quarantine"),
    }
    methods = Shop(spark, source).raw("payment_methods")
    validate_and_route_payments(
        job.staged("stg_payments"), methods, *tables.values(), job.runner
    )
    routed_df = union_by_name(
        t.read().withColumn("destination", F.lit(name)) for name, t in tables.items()
    )
    return routed_df.select(
        "payment_id",
        "order_id",
        "payment_method",
        "amount",
        "failed_checks",
        "destination",
    )


def stream_order_payment_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match the order and payment streams to flag orders not paid within two hours."""
    job = StreamJob(spark, source, target, "payment_matches", interval)
    matches = job.table("live_payment_matches")
    pending = job.table("live_waiting_payments")
    orders = job.raw("raw_orders", "id", "ordered_at").withColumnRenamed(
        "id", "order_id"
    )
    maintain_payment_matches(
        orders, job.staged("stg_payments"), matches, pending, job.runner
    )
    return matches.read()


def _with_payments(
    existing_matches: DataFrame,
    new_orders: DataFrame,
    payments: DataFrame,
    payment_window: timedelta,
) -> DataFrame:
    """Return totals for existing and new orders, updated with the on-time ``payments``."""
    orders = union_by_name(
        [existing_matches.select(*new_orders.columns), new_orders]
    ).groupBy("order_id")
    orders = orders.agg(F.min("ordered_at").alias("ordered_at"))
    payment_delay = F.col("paid_at") - F.col("ordered_at")
    on_time_payments = (
        join_by_key(payments, orders, "order_id", spread_by="payment_id")
        .filter(payment_delay.between(F.lit(timedelta(0)), F.lit(payment_window)))
        .selectExpr("order_id", "1L as payments_in_time", "amount as amount_in_time")
    )
    return (
        union_by_name([existing_matches.drop("overdue"), new_orders, on_time_payments])
        .groupBy("order_id")
        .agg(
            F.min("ordered_at").alias("ordered_at"),
            F.zeroifnull(F.sum("payments_in_time")).alias("payments_in_time"),
            sum_money("amount_in_time").alias("amount_in_time"),
        )
        .withColumn("overdue", F.col("payments_in_time") == 0)
    )
