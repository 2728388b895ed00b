"""Externally loaded raw tables, read with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.text import quoted
from martwright.sources.folders import Folder
from martwright.sources.scratch import scratch_path
from martwright.sources.tables import Table

# Maps (session, view name) to the source folder the view was last registered against.
_registered_views: dict[tuple[SparkSession, str], str] = {}


@dataclass(frozen=True)
class Source:
    """A source table at ``<folder>/<name>.<format>``, either a single file or a folder of files.

    A stored :class:`Table` at ``<folder>/<name>`` takes precedence if it exists, so a folder
    populated from a database or from lookup files can be the source of a build.
    """

    name: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def location(self, folder: str) -> str:
        return f"{folder.rstrip('/')}/{self.name}.{self.format}"

    def stored(self, spark: SparkSession, folder: str) -> Table:
        return Table(spark, f"{folder.rstrip('/')}/{self.name}")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read a snapshot of the table. Files that arrive later are not included."""
        if (table := self.stored(spark, folder)).exists():
            return self.conformed(table.read())
        reader = (
            spark.read.schema(self.schema).format(self.format).options(**self.options)
        )
        return reader.load(self.location(folder))

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` and cast them to their declared types."""
        return df.selectExpr(*self._declared_columns())

    def expose(
        self,
        spark: SparkSession,
        folder: str,
        view: str,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Register a projection of the table as a temporary view, and return it.

        A view over Parquet files lists the files again on every read. A view over a stored table
        is refreshed whenever this process publishes a version. Any other view is a snapshot.
        """
        df = self.read(spark, folder)
        table = self.stored(spark, folder)
        is_parquet_files = self.format == "parquet" and not table.exists()
        if is_parquet_files and (path := self._live(spark, folder)):
            spark.sql(
                f"create or replace temporary view {quoted(view)} as select {', '.join(columns)} "
                f"from (select {', '.join(self._declared_columns())} from parquet.{quoted(path)})"
            )
        else:
            df.selectExpr(*columns).createOrReplaceTempView(quoted(view))

        def refresh_view() -> None:
            if _registered_views[spark, view] == folder:
                self.expose(spark, folder, view, columns)

        _registered_views[spark, view] = folder
        table.on_publish((spark, view), refresh_view)
        return spark.table(quoted(view))

    def _live(self, spark: SparkSession, folder: str) -> str | None:
        """Return a path for querying the files in SQL with all declared columns, or None.

        SQL can't specify a schema for a path, but Spark uses a Parquet summary file if present.
        The path is therefore a glob over the table and such a file, which must share a file system.
        """
        paths = [
            Folder(spark, self.location(folder)).uri(),
            _summary_folder(spark, self.schema),
        ]
        scheme, host = urlsplit(paths[0])[:2]
        if (scheme, host) == urlsplit(paths[1])[:2]:
            root = f"{scheme}://{host}/" if host else f"{scheme}:/"
            escaped = (
                re.sub("[{},]", r"\\\g<0>", path.removeprefix(root)) for path in paths
            )
            return f"{root}{{{','.join(escaped)}}}"
        df = self.read(spark, folder)
        if df.inputFiles() and {*df.columns} <= {*spark.read.parquet(paths[0]).columns}:
            return paths[0]
        return None

    def _declared_columns(self) -> list[str]:
        return [
            f"cast({quoted(f.name)} as {f.dataType.simpleString()}) as {quoted(f.name)}"
            for f in StructType.fromDDL(self.schema)
        ]


@cache
def _summary_folder(spark: SparkSession, schema: str) -> str:
    """Write a schema-only Parquet summary file to a scratch folder and return the folder URI."""
    struct_type = StructType.fromDDL(schema)
    buffer = pa.BufferOutputStream()
    metadata = {"org.apache.spark.sql.parquet.row.metadata": struct_type.json()}
    pq.write_table(
        to_arrow_schema(struct_type).with_metadata(metadata).empty_table(), buffer
    )
    folder = Folder(spark, scratch_path(spark, "schema"))
    folder.add_bytes("_common_metadata", buffer.getvalue().to_pybytes())
    return folder.uri()
