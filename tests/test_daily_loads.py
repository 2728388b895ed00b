"""Tests for incremental daily loads and fact tables built in daily batches."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from martwright.operators.daily_batches import DailyBatches
from martwright.operators.landing import DailyLoader, GapInLoad
from martwright.plans.calendar import date_of
from martwright.plans.loading.appended import APPENDED_TABLES, AppendLoader
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from tests.comparing import rows
from tests.shops import SYNCED, at, valid_tables, write_shop
from tests.stopping import stop_before_publishing


@pytest.fixture
def feed(frame):
    changes = [(1, 1, "new", 1), (2, 2, "new", 1), (3, 1, "sent", 3), (4, 3, "new", 3)]
    return frame(
        "sync int, id int, status string, _batch_day int", *changes, changes[2]
    )


@pytest.fixture
def loader(new_table):
    return DailyLoader(
        new_table("_batch_day"), key="id", sequence="sync", tracked=["status"]
    )


@pytest.fixture
def events(frame):
    return lambda *days: frame(
        "id int, time timestamp_ntz", *enumerate(map(at, days)), (99, None)
    )


@pytest.fixture
def batches(new_table):
    return DailyBatches(new_table("date"), "time")


def stored_days(batches):
    return [date.day for date, in rows(batches.table.read(), "date")]


def test_skips_loaded_days_including_empty_days(loader, feed):
    loader.load_through(feed, 2)
    version = loader.table.version
    loader.load_through(feed, 2)
    assert loader.table.version == version
    loader.load_day(feed.filter("_batch_day = 3"), 3)
    assert rows(loader.read()) == [(1, "sent", 1), (2, "new", 1), (3, "new", 3)]


def test_load_resumes_from_existing_extract(loader, feed, frame):
    extract = [(1, "new", 1), (9, "not in the feed", 1)]
    loader.table.replace(frame("id int, status string, _batch_day int", *extract))
    loader.load_through(feed, 3)
    assert rows(loader.read()) == [
        (1, "sent", 1),
        (2, "new", 1),
        (3, "new", 3),
        extract[1],
    ]


def test_load_day_raises_on_gap(loader, feed):
    loader.load_day(feed, 1)
    with pytest.raises(GapInLoad):
        loader.load_day(feed, 3)


def test_reload_drops_deleted_rows_and_preserves_later_updates(loader, feed):
    loader.load_through(feed, 3)
    loader.load_day(feed.filter("id != 2"), 1)
    assert rows(loader.read()) == [(1, "sent", 1), (3, "new", 3)]
    assert loader.loaded_through() == 3


def test_interrupted_load_leaves_table_unchanged(loader, feed):
    loader.load_through(feed, 1)
    with stop_before_publishing("table"):
        loader.load_through(feed, 3)
    assert loader.loaded_through() == 1 and rows(loader.read(), "status") == [
        ("new",),
        ("new",),
    ]
    loader.load_through(feed, 3)
    assert loader.read().count() == 3


def test_late_arriving_rows_outside_lookback_require_backfill(batches, events):
    batches.run(events(0, 1, 2, 3, 4), date_of(1), today=date_of(3))
    late_df = events(1, 2, 3, 4, 1, 2, 3)
    batches.run(late_df, date_of(1), today=date_of(4), lookback=1)
    assert stored_days(batches) == [1, 2, 3, 3, 4]
    other_partition_files = set(
        batches.table.read([date_of(2), date_of(3)]).inputFiles()
    )
    batches.backfill(late_df, date_of(1), date_of(2))
    assert stored_days(batches) == [1, 1, 2, 3, 3, 4]
    assert other_partition_files <= set(batches.table.read().inputFiles())
    assert rows(batches.catch_up(late_df, date_of(1), date_of(4))) == [
        (date_of(2), 1, 2)
    ]
    assert stored_days(batches) == [1, 1, 2, 2, 3, 3, 4]


def test_backfill_clears_partitions_without_source_rows(batches, events):
    batches.run(events(1, 2, 3), date_of(1), today=date_of(3))
    batches.backfill(events(1, 3), date_of(2), date_of(3))
    assert stored_days(batches) == [1, 3]


def test_isolates_and_retries_only_failed_batch(batches, events, new_table):
    source = new_table(name="source")
    source.replace(events(1, 2, 3, 4))
    failing_expr = F.when(F.col("id") == 2, F.raise_error("unreadable")).otherwise(
        F.col("id")
    )
    failing_df = source.read().withColumn("id", failing_expr)
    failed_dates = batches.build_unfinished(failing_df, date_of(1), date_of(5))
    assert failed_dates == [date_of(3)] and stored_days(batches) == [1, 2, 4]

    committed_files = set(batches.table.read().inputFiles())
    assert batches.build_unfinished(source.read(), date_of(1), date_of(5)) == []
    assert stored_days(batches) == [1, 2, 3, 4]
    assert committed_files <= set(batches.table.read().inputFiles())
    assert [row[1] for row in rows(batches.outcomes(), "date", "attempt")] == [
        1,
        1,
        2,
        1,
        1,
    ]


def test_limits_attempts_during_outage_and_recovers_all_dates(
    batches, events, new_table
):
    source = new_table(name="source")
    source.replace(events(*range(1, 31)))
    failing_df = source.read().withColumn("id", F.raise_error("outage").cast("int"))
    with patch.object(batches.table, "stage", wraps=batches.table.stage) as stage_spy:
        for _ in range(2):
            assert (
                len(batches.build_unfinished(failing_df, date_of(1), date_of(30))) == 30
            )
    assert stage_spy.call_count == 8
    assert rows(batches.outcomes(), "status", "attempt") == 6 * [("failed", 1)]
    assert batches.build_unfinished(source.read(), date_of(1), date_of(30)) == []


def test_text_line_is_loaded_into_event_fact_exactly_once(spark, tmp_path, target):
    # Both lines are synthetic; the second is intentionally malformed.
    raw_lines = ["900,1,search,/late,2026-07-01 10:00:00.000", "900;1;search"]
    records = [(i, "web.csv", line, SYNCED, 3) for i, line in enumerate(raw_lines)]
    shop = Shop(
        spark, write_shop(tmp_path / "shop", **valid_tables(), event_lines=records)
    )
    loader = AppendLoader(shop, Warehouse(spark, target))
    get_table = loader.warehouse.table
    fact = loader.warehouse.table("fct_events")

    loader.load_through(2)
    versions = [get_table(name).version for name in APPENDED_TABLES]
    with pytest.raises(GapInLoad):
        loader.load_day(4)
    assert [get_table(name).version for name in APPENDED_TABLES] == versions

    paths_before = (
        fact.read([date_of(2)]).inputFiles(),
        get_table("raw_payments").folders,
    )
    with stop_before_publishing("fct_events"):
        loader.load_through(3)
    for load_fn in (loader.load_through, loader.load_day):
        load_fn(3)
        assert rows(fact.read([date_of(1)]), "event_id", "page") == [
            (300, "/home"),
            (900, "/late"),
        ]
        assert rows(get_table("event_quarantine").read(), "line_text") == [
            (raw_lines[1],)
        ]
    assert (
        fact.read([date_of(2)]).inputFiles(),
        get_table("raw_payments").folders,
    ) == paths_before
    assert Shop(spark, target).events.count() == 3
