from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright.sources.folders import ConcurrentWrite, Folder
from martwright.sources.tables import Table, publish_atomically
from tests.comparing import final_plan, rows
from tests.shops import at

SCHEMA = "day int, id int"


def test_staged_write_is_invisible_until_published_and_readers_keep_snapshot(
    frame, new_table
):
    table = new_table()
    table.replace(frame(SCHEMA, (1, 1)))
    snapshot_df = table.read()
    staged_write = table.stage(frame(SCHEMA, (2, 2)))
    assert rows(new_table().read()) == [(1, 1)]
    staged_write.publish({"note": "second"})
    assert rows(new_table().read()) == [(2, 2)]
    assert new_table().properties == {"note": "second"}
    assert rows(snapshot_df) == [(1, 1)]


def test_failed_write_leaves_table_unchanged(frame, new_table):
    table = new_table()
    table.replace(frame(SCHEMA, (1, 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("id", F.raise_error("broken").cast("int"))
        )
    assert rows(table.read()) == [(1, 1)]


def test_replace_partitions_overwrites_only_target_partitions(spark, frame, new_table):
    table = new_table("day")
    table.replace(frame(SCHEMA, (1, 1), (2, 2), (3, 3), (None, 4)))
    unaffected_files = table.read([1]).inputFiles()
    Table(spark, table.path).replace_partitions(
        frame(SCHEMA, (2, 5), (9, 6)), [2, 3, None]
    )
    assert rows(table.read()) == [(1, 1), (2, 5), (9, 6)]
    assert table.read([1]).inputFiles() == unaffected_files
    assert sorted(path.rpartition("=")[2] for path in table.unused_folders())[:2] == [
        "2",
        "3",
    ]
    assert len(table.unused_folders()) == 3


def test_partition_filter_prunes_files(frame, new_table):
    table = new_table("day")
    table.replace(frame(SCHEMA, (1, 1), (2, 2)))
    table.append(frame(SCHEMA, (2, 3)))
    assert "PartitionFilters: [isnotnull(day" in final_plan(
        table.read().filter("day = 2")
    )
    assert rows(table.read().filter("day = 2")) == [(2, 2), (2, 3)]


def test_append_allows_new_columns_and_rejects_missing_columns(frame, new_table):
    table = new_table("day div 7")
    table.replace(frame(SCHEMA, (1, 1)))
    table.append(frame(f"{SCHEMA}, note string", (8, 2, "new")))
    assert rows(table.read()) == [(1, 1, None), (8, 2, "new")]
    with pytest.raises(ValueError, match="note"):
        table.append(frame(SCHEMA, (9, 3)))


def test_rejects_concurrent_write(frame, new_table):
    first_write, second_write = (
        new_table().stage(frame(SCHEMA, (n, n))) for n in (1, 2)
    )
    first_write.publish()
    with pytest.raises(ConcurrentWrite):
        second_write.publish()
    assert rows(new_table().read()) == [(1, 1)]


def test_missing_table_and_string_partition_column_raise_errors(frame, new_table):
    with pytest.raises(FileNotFoundError):
        new_table().read()
    with pytest.raises(TypeError):
        new_table("name").replace(frame("id int, name string", (1, "a/b")))


@pytest.mark.parametrize("partition_by", ["day", None])
def test_compaction_preserves_rows_and_properties(frame, new_table, partition_by):
    table = new_table(partition_by)
    for n in range(3):
        table.append(frame(SCHEMA, (None, n), (n, n)), {"last": n})
    original_rows = rows(table.read())
    for _ in range(2):
        table.compact()
    assert rows(table.read()) == original_rows and table.properties == {"last": 2}
    assert table.version == 4
    assert (
        len({path.rpartition("/")[0] for path in table.read([None]).inputFiles()}) == 1
    )


def test_time_range_read_prunes_derived_partitions(frame, new_table):
    table = new_table("trunc(date(time), 'week')")
    table.replace(
        frame("day int, time timestamp_ntz", *((day, at(day)) for day in range(40)))
    )
    filtered_df = table.read_between("time", at(7).date(), at(10).date())
    assert (
        rows(filtered_df, "day") == [(7,), (8,), (9,)]
        and len(filtered_df.inputFiles()) == 1
    )


def test_multi_table_publish_is_atomic(frame, new_table, monkeypatch):
    tables = [new_table(name=name) for name in "ab"]
    original_add_text = Folder.add_text

    def publish(day: int) -> None:
        publish_atomically(
            [table.stage(frame(SCHEMA, (day, 0)), ()) for table in tables]
        )

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith("commits"):
            raise RuntimeError("stopped by the test")
        original_add_text(folder, name, text)

    for table in tables:
        table.create_if_absent(SCHEMA)
    publish(1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "add_text", fail_on_commit)
        publish(2)
    assert [rows(new_table(name=name).read(), "day") for name in "ab"] == 2 * [[(1,)]]
    publish(2)
    assert [rows(new_table(name=name).read(), "day") for name in "ab"] == 2 * [
        [(1,), (2,)]
    ]
