"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial writes to readers, and loses the table if the job
fails. Instead, every write goes to a new folder, and a small manifest file then lists the folders
that make up the table::

    <table>/data/_write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/000000000007.json

Partitions unaffected by a write keep their files. This module never deletes data, so concurrent
readers are safe; :meth:`Table.unused_folders` lists the folders that can be vacuumed.
A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from martwright.functions.text import quoted
from martwright.functions.times import timestamp_ntz_literal
from martwright.sources.folders import Folder, Journal
from martwright.sources.literals import date_spine, empty_dataframe

Properties = Mapping[str, Any]

CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Every table version is retained, so use a high-compression codec unless the session sets one.
DEFAULT_CODEC = "zstd"

_DERIVED_PARTITION = "_partition"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_listeners: dict[str, dict[Hashable, Callable[[], object]]] = defaultdict(dict)


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version."""

    schema: dict[str, Any]
    partition_by: str | None
    folders: list[str]
    properties: dict[str, Any]
    written_by: str | None = None

    def partition_of(self, folder: str) -> str:
        return folder.rpartition("=")[2] if self.partition_by else _NULL_PARTITION

    def folders_of(self, partitions: Collection[Any]) -> list[str]:
        requested = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder for folder in self.folders if self.partition_of(folder) in requested
        ]


class Table:
    """A versioned Parquet table stored at ``path``.

    ``partition_by`` is a column, or a SQL expression over the columns, of date or integer type.
    It is needed to create the table or change its partitioning, but not to read or append to it.
    ``writer`` is recorded as the author of each version published through this object.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        writer: str | None = None,
    ):
        self.spark = spark
        self.writer = writer
        self.path = path.rstrip("/")
        self._declared_partition_by = partition_by
        self._data = f"{self.path}/data"
        self._versions = Journal(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version > 0

    def has_files(self) -> bool:
        """Return whether the manifest lists any data folders. If not, the table is empty."""
        return bool(self._current().folders)

    @property
    def version(self) -> int:
        """The latest version number, or 0 if the table has never been published."""
        return self._versions.latest()[0]

    @property
    def written_by(self) -> str | None:
        """The writer of the current version. Any later write replaces or clears this value."""
        return self._current().written_by if self.exists() else None

    @property
    def folders(self) -> list[str]:
        """The current data folders. They are immutable, so the list identifies a snapshot."""
        return list(self._current().folders)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    @property
    def partition_by(self) -> str | None:
        return (
            self._current().partition_by
            if self.exists()
            else self._declared_partition_by
        )

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata published together with the data, such as the dates loaded so far."""
        return dict(self._current().properties) if self.exists() else {}

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self._current()
        folders = (
            version.folders if partitions is None else version.folders_of(partitions)
        )
        return self._read(version, folders)

    def read_between(self, time_col: str, start: date, end: date) -> DataFrame:
        """Read rows with ``time_col`` in ``[start, end)``, using partition pruning.

        The table's partition values must be derivable from the date of ``time_col``.
        """
        dates_df = date_spine(self.spark, start, end, name=time_col)
        in_range = (F.col(time_col) >= timestamp_ntz_literal(start)) & (
            F.col(time_col) < timestamp_ntz_literal(end)
        )
        return self.read(self.partitions_of(dates_df)).filter(in_range)

    def partitions_changed_since(self, folders: Collection[str]) -> set[str | None]:
        """Return the partitions written or emptied since the snapshot given by ``folders``."""
        version = self._current()
        changed = map(version.partition_of, set(folders) ^ set(version.folders))
        return {
            None if partition == _NULL_PARTITION else partition for partition in changed
        }

    def changes_since(
        self, folders: Collection[str]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows removed and the rows added since the snapshot given by ``folders``.

        Rows rewritten unchanged appear in both. Return ``None`` if a removed folder was vacuumed.
        """
        version = self._current()
        data_folder = Folder(self.spark, self._data)
        removed = set(folders) - set(version.folders)
        added = set(version.folders) - set(folders)
        if not all(map(data_folder.has, removed)):
            return None
        return self._read(version, sorted(removed)), self._read(version, sorted(added))

    def on_publish(self, key: Hashable, listener: Callable[[], object]) -> None:
        """Register one ``listener`` per ``key``, called when this process publishes the table."""
        _listeners[Folder(self.spark, self.path).uri()][key] = listener

    def partitions_of(self, df: DataFrame) -> set[Any]:
        """Return the distinct partition values of ``df``. Unpartitioned tables use ``None``."""
        partition = F.expr(self.partition_by or "null").cast("string")
        return {row[0] for row in df.select(partition).distinct().collect()}

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._versions.add(
                1, asdict(_Version(schema.jsonValue(), self.partition_by, [], {}))
            )

    def replace(self, df: DataFrame, properties: Properties | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.stage(df).publish(properties)

    def append(self, df: DataFrame, properties: Properties | None = None) -> None:
        """Append ``df`` without rewriting existing data."""
        self.stage(df, replacing=()).publish(properties)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Any],
        properties: Properties | None = None,
    ) -> None:
        """Truncate the given partitions, including those with no new rows, and append ``df``."""
        self.stage(df, replacing=partitions).publish(properties)

    def set_properties(self, properties: Properties) -> None:
        """Update the table properties without changing any data."""
        Draft(self, self.version + 1, self._current(), []).publish(properties)

    def stage(self, df: DataFrame, replacing: Collection[Any] | None = None) -> Draft:
        """Write ``df`` as an unpublished draft replacing the given partitions (all by default)."""
        version_number = self.version
        previous = self._current() if version_number else None
        if previous and replacing is not None:
            _require_compatible_schema(StructType.fromJson(previous.schema), df.schema)
            dropped = set(previous.folders_of(replacing))
            retained = [folder for folder in previous.folders if folder not in dropped]
            partition_by = previous.partition_by
        else:
            retained = []
            partition_by = self._declared_partition_by or self.partition_by
        new_folders = self._write(df, partition_by)
        properties = previous.properties if previous else {}
        version = _Version(
            df.schema.jsonValue(), partition_by, retained + new_folders, properties
        )
        return Draft(self, version_number + 1, version, new_folders)

    def compact(self) -> None:
        """Compact partitions that appends have fragmented across multiple folders."""
        folder_counts = Counter(
            map(self._current().partition_of, self._current().folders)
        )
        if fragmented := [
            partition for partition, count in folder_counts.items() if count > 1
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders left by superseded, rejected or incomplete writes."""
        used = set(self._current().folders)
        partly_used = {folder.partition("/")[0] for folder in used} - used
        candidates = []
        for name in Folder(self.spark, self._data).names():
            candidates += (
                self._partition_folders(name) if name in partly_used else [name]
            )
        return [f"{self._data}/{folder}" for folder in candidates if folder not in used]

    def _current(self) -> _Version:
        entry = self._versions.latest()[1]
        if entry is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if "commit" in entry:
            entry = entry["after" if self._commits().has(entry["commit"]) else "before"]
        return _Version(**entry)

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/../commits")

    def _announce(self) -> None:
        if _listeners:
            for listener in list(
                _listeners.get(Folder(self.spark, self.path).uri(), {}).values()
            ):
                listener()

    def _read(self, version: _Version, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{folder}" for folder in folders))
        return df.selectExpr(*map(quoted, schema.names))

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        write_dir = f"_write=w{uuid.uuid4().hex}"
        path = f"{self._data}/{write_dir}"
        codec = self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)
        if partition_by is None:
            df.write.parquet(path, compression=codec)
            return [write_dir]
        column = partition_by
        if column not in df.columns:
            column = _DERIVED_PARTITION
            df = df.withColumn(column, F.expr(partition_by))
        if not isinstance(df.schema[column].dataType, DateType | IntegralType):
            raise TypeError(f"partition {partition_by!r} must be a date or an integer")
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        df.hint("rebalance", column).write.partitionBy(column).parquet(
            path, compression=codec
        )
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> list[str]:
        child_names = Folder(self.spark, f"{self._data}/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in child_names if "=" in name]


class Draft:
    """A staged table version that can be validated before it becomes visible to readers."""

    def __init__(
        self, table: Table, number: int, version: _Version, new_folders: list[str]
    ):
        self.table = table
        self._number = number
        self._version = version
        self._written = new_folders

    def read(self) -> DataFrame:
        """Read only the rows written for this version."""
        return self.table._read(self._version, self._written)

    def publish(self, properties: Properties | None = None) -> None:
        """Commit this version. Fails if another version was published since it was staged."""
        self.table._versions.add(self._number, self._pointer(properties))
        self.table._announce()

    def _pointer(self, properties: Properties | None) -> dict[str, Any]:
        merged = {**self._version.properties, **(properties or {})}
        return asdict(
            replace(self._version, properties=merged, written_by=self.table.writer)
        )


def publish_atomically(
    drafts: Sequence[Draft], properties: Properties | None = None
) -> None:
    """Atomically publish drafts of multiple existing tables that share a parent folder.

    Each manifest holds the old and new versions. A shared marker, written last, commits them all.
    """
    commit_id = uuid.uuid4().hex
    commit_folders = [draft.table._commits() for draft in drafts]
    if len({folder.uri() for folder in commit_folders}) > 1:
        raise ValueError("tables that are published together must lie in one folder")
    for draft in drafts:
        versions = {
            "before": asdict(draft.table._current()),
            "after": draft._pointer(properties),
        }
        draft.table._versions.add(draft._number, {"commit": commit_id, **versions})
    commit_folders[0].add_text(commit_id, "")
    for draft in drafts:
        draft.table._announce()


def _require_compatible_schema(old_schema: StructType, new_schema: StructType) -> None:
    """Allow only additive schema changes, since retained files are read with the new schema."""
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    incompatible = [
        f.name for f in old_schema if new_types.get(f.name) != f.dataType.simpleString()
    ]
    if incompatible:
        raise ValueError(
            f"a partial write cannot drop or retype columns: {', '.join(incompatible)}"
        )
