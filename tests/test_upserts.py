from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from martwright.operators import upserts
from martwright.operators.changes import filter_after_high_water_mark
from martwright.operators.schemas import SchemaMismatch
from tests.comparing import final_plan, rows
from tests.shops import at

SCHEMA = "id int, day int, value string"


@pytest.fixture
def table(frame, new_table):
    table = new_table("day")
    table.replace(frame(SCHEMA, (1, 1, "a"), (2, 2, "b"), (3, 2, None), (4, 3, "d")))
    return table


def test_delete_insert_moves_rows_and_rewrites_only_matched_partitions(frame, table):
    unaffected_files = set(table.read([1, 3]).inputFiles())
    updates_df = frame(SCHEMA, (2, 9, "moved"), (5, 1, "new"), (None, None, "no key"))
    upserts.delete_insert(table, updates_df, "id")
    assert unaffected_files <= set(table.read().inputFiles())
    first_run_rows = rows(table.read())
    upserts.delete_insert(table, updates_df, "id")
    upserts.delete_insert(table, updates_df.limit(0), "id")
    assert rows(table.read()) == first_run_rows
    assert [row[:2] for row in first_run_rows] == [
        (None, None),
        (1, 1),
        (2, 9),
        (3, 2),
        (4, 3),
        (5, 1),
    ]


def test_merge_preserves_columns_missing_from_source(frame, table):
    for _ in range(2):
        upserts.merge(table, frame("id int, value string", (1, None), (7, "new")), "id")
    assert rows(table.read().filter("id in (1, 7)")) == [(1, 1, None), (7, None, "new")]


def test_rejects_duplicate_source_keys(frame, table):
    duplicates_df = frame("id int, value string", (1, "x"), (1, "y"))
    with pytest.raises(upserts.DuplicateKey):
        upserts.merge(table, duplicates_df, "id")
    with pytest.raises(upserts.DuplicateKey):
        upserts.apply_updates(table, duplicates_df, "id", "value")
    assert table.version == 1


def test_apply_updates_modifies_only_changed_rows_and_never_inserts(frame, table):
    updates_df = frame(SCHEMA, (1, 8, "a"), (3, 8, "was null"), (9, 8, "unknown"))
    upserts.apply_updates(table, updates_df, "id", tracked="value")
    assert rows(table.read()) == [
        (1, 1, "a"),
        (2, 2, "b"),
        (3, 8, "was null"),
        (4, 3, "d"),
    ]


def test_delete_and_update_skip_rows_where_predicate_is_null(table):
    upserts.delete_where(table, F.col("value") > "b")
    upserts.update_where(
        table, F.col("value") != "a", {"value": F.lit("a"), "day": F.lit(7)}
    )
    assert rows(table.read()) == [(1, 1, "a"), (2, 7, "a"), (3, 2, None)]


def test_read_matching_rows_pushes_down_key_range(frame, table, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    matched_df = upserts.read_matching_rows(table, frame("id int", (2,), (4,)), "id")
    assert rows(matched_df, "id") == [(2,), (4,)]
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,4)" in final_plan(matched_df)


def test_timezone_aware_high_water_mark_is_exact_during_dst_overlap(frame):
    target_df = frame("changed timestamp", (datetime(2026, 11, 1, 6, 30, tzinfo=UTC),))
    assert filter_after_high_water_mark(target_df, target_df, "changed").isEmpty()


def test_high_water_mark_is_exclusive(frame):
    schema = "id int, changed timestamp_ntz"
    source_df = frame(schema, (1, at(2)), (2, at(2, second=1e-6)), (3, None))
    assert rows(
        filter_after_high_water_mark(source_df, frame(schema, (9, at(2))), "changed"),
        "id",
    ) == [(2,)]
    assert rows(
        filter_after_high_water_mark(source_df, frame(schema), "changed"), "id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("ignore", [(1, 1, None), (2, 2, "b")]),
        ("append_new_columns", [(1, 1, None, "n"), (2, 2, "b", None)]),
        ("sync_all_columns", [(1, 1, "n"), (2, 2, None)]),
    ],
)
def test_schema_evolution_policies(frame, table, policy, expected):
    upserts.delete_insert(
        table, frame("note string, id int, day int", ("n", 1, 1)), "id", policy
    )
    assert rows(table.read().filter("id <= 2")) == expected


def test_re_added_column_is_null_for_existing_rows(frame, table):
    upserts.append(table, frame("id int, day int", (5, 1)), "sync_all_columns")
    upserts.append(table, frame(SCHEMA, (5, 1, "again")), "sync_all_columns")
    assert rows(table.read().filter("value is not null")) == [(5, 1, "again")]
    assert table.read().count() == 6


@pytest.mark.parametrize(
    ("schema", "policy", "named"),
    [
        ("id int, day int, note string", "fail", ["note", "value"]),
        ("id bigint, day int, value string", "ignore", ["id"]),
    ],
)
def test_schema_mismatch_reports_columns_and_writes_nothing(
    frame, table, schema, policy, named
):
    with pytest.raises(SchemaMismatch) as exc_info:
        upserts.delete_insert(table, frame(schema, (1, 1, "x")), "id", policy)
    assert exc_info.value.columns == named
    assert table.version == 1 and table.unused_folders() == []
