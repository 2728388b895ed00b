"""Test that streams match their reference SQL after restarts and out-of-order input."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from martwright.plans.loading.orders import orders_daily_load
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.streaming.events import stream_fct_events, stream_hourly_traffic
from martwright.streaming.files import CannotFollow
from martwright.streaming.orders import stream_daily_revenue, stream_order_upsert
from martwright.streaming.payments import (
    validate_and_route_payments,
    stream_order_payment_match,
)
from martwright.streaming.shop import StreamJob
from tests.comparing import assert_matches_sql, rows
from tests.shops import SCHEMAS, at, edge_case_tables, append_source_file, write_shop
from tests.statements import STATEMENTS


def test_rejects_unstreamable_source(spark, frame, tmp_path, target):
    source = str(tmp_path / "shop")
    events = [(n, 1, "search", "/", at(1)) for n in range(3)]
    table = Warehouse(spark, source).table("raw_events")
    for count in (1, 2):
        table.replace(frame(SCHEMAS["raw_events"], *events[:count]))
        assert rows(stream_hourly_traffic(spark, source, target), "events_count") == [
            (count,)
        ]
    with pytest.raises(CannotFollow, match="endless"):
        stream_hourly_traffic(spark, source, target, interval="1 second")
    with pytest.raises(CannotFollow, match="another form"):
        stream_hourly_traffic(
            spark, append_source_file(tmp_path / "files", "raw_events", events), target
        )
    table.replace(frame(SCHEMAS["raw_events"], *events[1:]))
    with pytest.raises(CannotFollow, match="changed or gone"):
        stream_hourly_traffic(spark, source, target)


def test_stream_allows_changes_to_unused_columns(spark, tidy_shop, tmp_path, target):
    landing_dir = append_source_file(tmp_path / "landed", "raw_payments", [])
    for day in (1, 2):
        orders_daily_load(spark, tidy_shop, landing_dir, through=[day], reload=[])
        assert rows(
            stream_order_payment_match(spark, landing_dir, target), "order_id"
        ) == [(10,), (11,)]


def test_deduplicates_event_with_far_future_timestamp(spark, tmp_path, target):
    event_df = spark.sql(
        "select 1L as id, timestamp_ntz'+12026-01-02 03:04:05' as event_ts"
    )
    for _ in range(2):
        event_df.write.parquet(str(tmp_path / "raw_events.parquet"), mode="append")
        fact_df = stream_fct_events(spark, str(tmp_path), target)
        assert rows(fact_df.selectExpr("string(event_date)")) == [("+12026-01-02",)]


def test_checkpoint_mismatch_fails_without_duplicating_rows(spark, tidy_shop, target):
    def run_payment_validation(stream_name: str):
        job = StreamJob(spark, tidy_shop, target, stream_name, interval=None)
        methods_df = Shop(spark, tidy_shop).raw("payment_methods")
        clean_table = job.table("clean")
        payments_df = job.staged("stg_payments")
        validate_and_route_payments(
            payments_df, methods_df, clean_table, job.table("quarantine"), job.runner
        )
        return clean_table

    clean_table = run_payment_validation("first")
    with pytest.raises(Exception, match="another checkpoint"):
        run_payment_validation("second")
    assert clean_table.read().count() == 2


def test_deduplicates_events_and_appends_late_arrivals_by_event_date(
    spark, tmp_path, target
):
    first_event = {"id": 1, "event_ts": at(9)}
    late_event = {"id": 2, "event_ts": at(1)}
    source = append_source_file(tmp_path, "raw_events", [first_event])
    original_files = set(stream_fct_events(spark, source, target).inputFiles())
    append_source_file(tmp_path, "raw_events", [first_event, late_event, late_event])
    fact_df = stream_fct_events(spark, source, target)
    assert rows(fact_df, "event_id", "event_date") == [
        (1, at(9).date()),
        (2, at(1).date()),
    ]
    assert original_files < set(fact_df.inputFiles())


def test_revenue_stream_applies_retractions_and_ignores_stale_updates(
    spark, tmp_path, target
):
    append_source_file(tmp_path, "raw_products", [(5,)])
    append_source_file(
        tmp_path, "raw_order_items", [(1, 10, 5, 2, 100), (2, 11, 5, 3, 100)]
    )
    placed_orders = [
        (1, 10, 1, "placed", at(1), at(1)),
        (2, 11, 1, "placed", at(2), at(2)),
    ]
    source = append_source_file(tmp_path, "order_syncs", placed_orders)
    assert stream_daily_revenue(spark, source, target).count() == 2
    changes = [
        (3, 10, 1, "Cancelled", at(1), at(4)),
        (4, 11, 1, "placed", at(3), at(4)),
    ]
    append_source_file(tmp_path, "order_syncs", changes)
    append_source_file(tmp_path, "order_syncs", [(5, 10, 1, "shipped", at(1), at(2))])
    assert rows(stream_daily_revenue(spark, source, target)) == [
        (at(3).date(), 1, 3, 3)
    ]


def test_buffers_payments_until_order_arrives(spark, tmp_path, target):
    timestamps = [at(1, 9), at(1, 11), at(1, 11, second=1e-6)]
    append_source_file(
        tmp_path,
        "raw_payments",
        [(n, 10, "pix", 100, ts) for n, ts in enumerate(timestamps)],
    )
    source = append_source_file(tmp_path, "raw_orders", [])
    assert stream_order_payment_match(spark, source, target).isEmpty()
    append_source_file(tmp_path, "raw_orders", [(10, 1, "placed", at(1, 9))])
    assert rows(stream_order_payment_match(spark, source, target)) == [
        (10, at(1, 9), 2, 2, False)
    ]
    assert Warehouse(spark, target).table("live_waiting_payments").read().isEmpty()


def test_micro_batch_does_not_rewrite_unrelated_pending_payments(
    spark, tmp_path, target
):
    pending_table = Warehouse(spark, target).table("live_waiting_payments")
    append_source_file(
        tmp_path,
        "raw_payments",
        [(1, 10, "pix", 1, at(1)), (2, 10**6, "pix", 1, at(1))],
    )
    stream_order_payment_match(
        spark, append_source_file(tmp_path, "raw_orders", []), target
    )
    original_files = set(pending_table.read().inputFiles())
    stream_order_payment_match(
        spark, append_source_file(tmp_path, "raw_orders", [(10,)]), target
    )
    assert rows(pending_table.read(), "payment_id") == [(2,)]
    assert set(pending_table.read().inputFiles()) < original_files


def test_idle_revenue_stream_does_not_scan_order_items(spark, tmp_path, target):
    source = write_shop(tmp_path, order_syncs=[(1, 10, 1, "placed", at(1), at(1))])
    original_rows = rows(stream_daily_revenue(spark, source, target))
    # Deliberately corrupt the file so that any scan of the order items fails.
    (tmp_path / "raw_order_items.parquet").write_text("not Parquet")
    assert rows(stream_daily_revenue(spark, source, target)) == original_rows


def test_state_partitions_override_session_shuffle_partitions(
    spark, tidy_shop, target, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    counts_df = stream_hourly_traffic(spark, tidy_shop, target, state_partitions=3)
    assert_matches_sql(counts_df, STATEMENTS["stream_hourly_traffic"], tidy_shop)
    state_dir = Path(target, "streams/traffic/checkpoint/state/0")
    assert len(list(state_dir.glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_long_running_stream_picks_up_files_until_stopped(spark, tmp_path, target):
    source = append_source_file(
        tmp_path, "order_syncs", [(1, 10, 1, "placed", at(1), at(1))]
    )
    table = Warehouse(spark, target).table("live_orders")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_order_upsert, spark, source, target, "100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            assert rows(table.read(), "status") == [("placed",)]
            append_source_file(
                tmp_path, "order_syncs", [(2, 10, 1, "shipped", at(1), at(2))]
            )
            # The first call may return after a file listing that began before the new file arrived.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
        assert rows(future.result(), "status") == [("shipped",)]
