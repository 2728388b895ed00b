"""Read a declared source table as a file stream."""

from __future__ import annotations

import math
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.relational import diff_rows
from martwright.sources.declared import Source
from martwright.sources.folders import Folder, Journal
from martwright.sources.scratch import materialize

TARGET_MICRO_BATCHES = 3
MAX_FILES_PER_MICRO_BATCH = 10_000


class CannotFollow(RuntimeError):
    """Raised when streaming a source would lose or duplicate rows."""


def read_stream(
    spark: SparkSession,
    source: Source,
    folder: str,
    workspace: str,
    endless: bool = False,
    is_feed: bool = False,
) -> DataFrame:
    """Stream the rows added to a table since the last run, split into micro-batches.

    A folder of files is streamed in place. A stored table or single file is overwritten rather than
    appended to, so each run first copies its new rows into ``workspace``. An ``endless`` stream
    cannot do this and is rejected. A source whose ingested rows were updated or deleted is also
    rejected, unless ``is_feed`` is set: feed records are never retracted.
    """
    spool = _Spool(spark, source, folder, f"{workspace}/{source.name}", is_feed)
    location = source.location(folder)
    reader = spark.readStream.schema(source.schema)
    if Folder(spark, location).exists() and not source.stored(spark, folder).exists():
        spool.leave_unused()
        num_files = len(source.read(spark, folder).inputFiles())
        reader = reader.format(source.format).options(**source.options)
    elif endless:
        raise CannotFollow(
            f"an endless stream needs {location} to be a folder of files"
        )
    else:
        location, num_files = spool.top_up()
        reader = reader.format("parquet")
    batch_size = (
        MAX_FILES_PER_MICRO_BATCH
        if endless
        else max(math.ceil(num_files / TARGET_MICRO_BATCHES), 1)
    )
    # By default, Spark skips files modified more than a week before the newest file.
    options = {
        "maxFilesPerTrigger": min(batch_size, MAX_FILES_PER_MICRO_BATCH),
        "maxFileAge": "36500d",
    }
    return reader.options(**options).load(location)


class _Spool:
    """An append-only staging area for source rows, with a journal tracking what was copied."""

    def __init__(
        self, spark: SparkSession, source: Source, folder: str, path: str, is_feed: bool
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._path = path
        self._is_feed = is_feed
        self._journal = Journal(spark, path)
        self._stored = source.stored(spark, folder)

    def leave_unused(self) -> None:
        if not self._last_entry(in_place=True):
            self._journal.append({"in_place": True})

    def top_up(self) -> tuple[str, int]:
        """Copy new rows and return a glob for all copies and the latest copy's file count."""
        last_entry = self._last_entry(in_place=False)
        state = self._state()
        copy_ids = last_entry.get("copies", [])
        if last_entry.get("state") != state:
            df = self._new_rows(last_entry)
            copy_ids = [*copy_ids, uuid.uuid4().hex]
            rows_per_file = max(math.ceil(df.count() / TARGET_MICRO_BATCHES), 1)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{self._path}/{copy_ids[-1]}"
            )
            if self._state() != state:
                raise CannotFollow(
                    f"{self._source.name} changed while it was read; run again"
                )
            self._journal.append(
                {"in_place": False, "state": state, "copies": copy_ids}
            )
        latest_files = Folder(self._spark, f"{self._path}/{copy_ids[-1]}").names()
        return self._pattern(copy_ids), sum(
            name.endswith(".parquet") for name in latest_files
        )

    def _state(self) -> dict[str, Any]:
        if self._stored.exists():
            return {"table": self._stored.path, "folders": self._stored.folders}
        file = Folder(self._spark, self._source.location(self._folder))
        return {"file": file.path, "stamp": file.stamp()}

    def _last_entry(self, in_place: bool) -> dict[str, Any]:
        entry = self._journal.latest()[1] or {}
        if entry and entry.get("in_place") != in_place:
            raise CannotFollow(
                f"{self._source.name} is kept in another form than at the last run"
            )
        return entry

    def _new_rows(self, last_entry: dict[str, Any]) -> DataFrame:
        """Return rows added since ``last_entry``, reading only changed folders when possible."""
        source, table = self._source, self._stored
        if not last_entry:
            return source.read(self._spark, self._folder)
        previous_state = last_entry["state"]
        is_same_table = previous_state.get("table") == table.path
        if is_same_table and (
            changes := table.changes_since(previous_state["folders"])
        ):
            old_df, new_df = map(source.conformed, changes)
            if set(previous_state["folders"]) <= set(table.folders):
                return new_df
        else:
            old_df = self._spark.read.schema(source.schema).parquet(
                self._pattern(last_entry["copies"])
            )
            new_df = source.read(self._spark, self._folder)
        diff_df = materialize(diff_rows(old_df, new_df, ("gone", "new")), "arrivals")
        if not self._is_feed and not diff_df.filter("side = 'gone'").isEmpty():
            raise CannotFollow(
                f"rows of {source.name} have changed or gone since they were taken"
            )
        added_df = diff_df.filter("side = 'new'")
        return source.conformed(
            added_df.select("*", F.explode(F.sequence(F.lit(1), "copies")))
        )

    def _pattern(self, copy_ids: list[str]) -> str:
        return f"{self._path}/{{{','.join(copy_ids)}}}"
