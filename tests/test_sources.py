from __future__ import annotations

import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from martwright.plans.loading.events import event_files_ingest
from martwright.plans.loading.lookups import load_lookups
from martwright.plans.loading.orders import orders_daily_load
from martwright.plans.shop import Shop
from martwright.plans.staging.datasets import events_dev_cap, stg_events, stg_orders
from martwright.plans.warehouse import Warehouse
from martwright.sources.declared import Source
from martwright.sources.folders import Folder
from martwright.sources.literals import date_spine
from martwright.sources.lookups import read_lookup_csv, write_lookup_csv
from martwright.sources.scratch import materialize, materialized, rolling, shared_folder
from tests.comparing import final_plan, rows
from tests.shops import at, append_source_file, write_shop


def test_staging_view_picks_up_new_files(spark, tmp_path):
    stg_orders(spark, append_source_file(tmp_path, "raw_orders", [(1, 7, "Placed")]))
    append_source_file(tmp_path, "raw_orders", [(2, 7, "SHIPPED")])
    assert rows(spark.table("stg_orders"), "order_id", "status") == [
        (1, "placed"),
        (2, "shipped"),
    ]


def test_staging_view_handles_empty_directory_and_missing_columns(spark, tmp_path):
    source = tmp_path / "a shop, new"
    (source / "raw_orders.parquet").mkdir(parents=True)
    assert stg_orders(spark, str(source)).isEmpty()
    pq.write_table(
        pa.table({"id": [1]}), source / "raw_orders.parquet" / "first.parquet"
    )
    append_source_file(source, "raw_orders", [{"id": 2, "updated_at": at(3)}])
    assert rows(spark.table("stg_orders"), "order_id", "updated_at") == [
        (1, None),
        (2, at(3)),
    ]


def test_staging_view_picks_up_new_files_on_non_default_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.elsewhere.link./shop"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    append_source_file(tmp_path, "raw_orders", [(1,)])
    stg_orders(spark, "viewfs://elsewhere/shop")
    append_source_file(tmp_path, "raw_orders", [(2,)])
    assert rows(spark.table("stg_orders"), "order_id") == [(1,), (2,)]


def test_staging_view_tracks_only_its_current_source_table(
    spark, tidy_shop, empty_shop, target
):
    orders_daily_load(spark, tidy_shop, target, through=[1], reload=[])
    stg_orders(spark, target)
    orders_daily_load(spark, tidy_shop, target, through=[2], reload=[])
    assert rows(spark.table("stg_orders"), "status") == [("cancelled",), ("completed",)]
    stg_orders(spark, empty_shop)
    orders_daily_load(spark, tidy_shop, target, through=[3], reload=[])
    assert spark.table("stg_orders").isEmpty()


def test_event_time_filter_is_half_open_and_pushed_down(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    events = [{"id": day, "event_ts": at(day)} for day in (1, 2, 3)]
    filtered_df = stg_events(
        spark, write_shop(tmp_path, raw_events=events), at(2), at(3)
    )
    assert rows(filtered_df, "event_id") == [(2,)]
    assert "GreaterThanOrEqual(event_ts" in final_plan(filtered_df)
    assert "LessThan(event_ts" in final_plan(filtered_df)


def test_row_limit_applies_only_in_dev_when_enabled(spark, samples):
    source = str(samples / "sf0.1")
    all_events_df = Shop(spark, source).events
    capped_df = events_dev_cap(spark, source)
    assert capped_df.distinct().count() == 50_000
    assert capped_df.exceptAll(all_events_df).isEmpty()
    assert (
        events_dev_cap(spark, source, environment="prod").count()
        == all_events_df.count()
    )
    assert events_dev_cap(spark, source, enabled=False).count() == all_events_df.count()


def test_non_parquet_source_uses_declared_schema(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("007;1\n")
    source = Source("codes", "code string, n bigint", "csv", {"sep": ";"})
    assert rows(source.expose(spark, str(tmp_path), "codes")) == [("007", 1)]


def test_lookup_csv_round_trip_preserves_strings(spark, frame, tmp_path):
    values = [
        'a,"b"',
        " pad ",
        "l1\nl2",
        "l1\r\nl2\r",
        "\n",
        "007",
        "#é\\",
        "null",
        '""',
        " ",
    ]
    schema = "code string, label string"
    path = str(tmp_path / "codes.csv")
    write_lookup_csv(
        frame(schema, *zip(values, values), ("empty", ""), ("none", None)), path
    )
    lookup_df = read_lookup_csv(spark, path, {"code": "string", "label": "string"})
    assert rows(lookup_df) == sorted(
        [*zip(values, values), ("empty", None), ("none", None)]
    )


def test_lookup_types_are_declared_or_inferred(spark, tmp_path):
    path = tmp_path / "fees.csv"
    path.write_bytes("rank,fee,code\r\n1,2.10,007\r\n".encode("utf-8-sig"))
    lookup_df = read_lookup_csv(
        spark, str(path), {"code": "string", "fee": "decimal(5,2)"}
    )
    assert rows(lookup_df, "rank", "fee", "code") == [(1, Decimal("2.10"), "007")]
    with pytest.raises(ValueError, match="region"):
        read_lookup_csv(spark, str(path), {"region": "string"})
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_lookup_csv(spark, str(path), {"fee": "int"}).collect()


def test_lookup_reload_overwrites_rows_and_reports_failed_checks(
    spark, tmp_path, target
):
    warehouse = Warehouse(spark, target)
    countries_path = tmp_path / "country_codes.csv"
    (tmp_path / "payment_methods.csv").write_text(
        "payment_method,display_name,fee_percent\n"
    )
    countries_path.write_text(
        "country_code,country_name,region\nQA,a,n\nQA,b,n\n,c,n\n"
    )
    failed_checks = load_lookups(warehouse, str(tmp_path))
    assert sorted(row.check_name for row in failed_checks) == ["not_null", "unique"]
    countries_path.write_text("country_code,country_name,region\nQB,d,\n")
    assert load_lookups(warehouse, str(tmp_path)) == []
    assert rows(Shop(spark, target).raw("country_codes")) == [("QB", "d", None)]


def test_event_ingestion_and_quarantine_are_idempotent(spark, tmp_path, target):
    # Synthetic lines: an existing event, a new event ID sent twice, a header and a truncated line.
    csv_lines = [
        "1,,a,/x,",
        '2,7,a,"/a,b",',
        "2,8,b,/y,",
        "id,customer_id,a,b,c",
        "3,,a",
    ]
    records = [
        {"line_id": n, "file_name": "f", "line_text": text}
        for n, text in enumerate(csv_lines)
    ]
    source = write_shop(tmp_path / "shop", event_lines=records, raw_events=[(1,)])
    for _ in range(2):
        outcomes = [row[1] for row in rows(event_files_ingest(spark, source, target))]
        assert outcomes == ["known", "loaded", "repeat", "malformed", "malformed"]
    get_table = Warehouse(spark, target).table
    assert rows(get_table("ingested_events").read(), "id", "page", "_batch_day") == [
        (2, "/a,b", 1)
    ]
    quarantined_rows = rows(
        get_table("event_quarantine").read(), "file_name", "line_text"
    )
    assert quarantined_rows == [("f", csv_lines[4]), ("f", csv_lines[3])]


def test_date_spine_includes_all_periods_overlapping_range(spark):
    months_df = date_spine(spark, date(2026, 1, 15), date(2026, 3, 1), "month")
    assert rows(months_df) == [(date(2026, 1, 1),), (date(2026, 2, 1),)]
    assert date_spine(spark, date(2026, 1, 1), date(2026, 1, 1)).isEmpty()
    assert (
        date_spine(spark, date(2026, 3, 31), date(2026, 4, 2), "quarter").count() == 2
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in f for f in materialize(spark.range(3), "n").inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3), "n") as materialized_df:
        assert materialized_df.count() == 3
        folder = Folder(spark, materialized_df.inputFiles()[0].rpartition("/")[0])
    assert not folder.exists() and Folder(spark, shared_folder(spark)).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_rolling_checkpoint_retains_only_latest_state(spark):
    with rolling("state") as checkpoint:
        first_df = checkpoint(spark.range(1))
        second_df = checkpoint(first_df.selectExpr("id + 1 as id"))
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (first_df, second_df)
        ]
        assert [file.exists() for file in files] == [False, True] and rows(
            second_df
        ) == [(1,)]
    assert not files[1].exists()
