"""Connect a streaming job to the shop's source files and the target warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.landing import LOAD_COLUMNS
from martwright.plans.declarations import FEEDS, SOURCES
from martwright.plans.staging.datasets import STAGING, clean
from martwright.plans.warehouse import Warehouse
from martwright.sources.tables import Table
from martwright.streaming.files import read_stream
from martwright.streaming.runner import Runner


class StreamJob:
    """Sources, tables and runner for the stream ``name``. Reusing a target resumes the stream."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        name: str,
        interval: str | None,
    ):
        self._spark = spark
        self._source = source
        self._warehouse = Warehouse(spark, target)
        self.runner = Runner(self._warehouse.stream_folder(name), interval)

    def raw(self, name: str, *columns: str) -> DataFrame:
        """Stream the given columns of a raw table, by default all but the load metadata columns.

        Schema changes in other columns do not affect the stream.
        """
        column_ddl = {
            column.split()[0]: column for column in SOURCES[name].schema.split(", ")
        }
        columns = columns or [
            column for column in column_ddl if column not in LOAD_COLUMNS
        ]
        return read_stream(
            self._spark,
            replace(
                SOURCES[name],
                schema=", ".join(column_ddl[column] for column in columns),
            ),
            self._source,
            self.runner.folder,
            endless=self.runner.interval is not None,
            is_feed=name in FEEDS,
        )

    def staged(self, name: str) -> DataFrame:
        return clean(name, self.raw(STAGING[name].raw))

    def table(self, name: str) -> Table:
        return self._warehouse.table(name)
