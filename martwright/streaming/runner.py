"""Run a stream in micro-batches with exactly-once results across restarts.

After a restart, Spark replays the unfinished micro-batch. Handlers must either be idempotent,
or commit the batch ID together with their rows and skip any batch that is already committed
to the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from martwright.sources.folders import Folder
from martwright.sources.tables import Properties, Table


class CheckpointLost(RuntimeError):
    """Raised when a stream restarts with a new checkpoint and would write duplicate rows."""


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> Properties:
        """The table properties that mark this batch as committed."""
        return {"stream": self.stream_id, "portion": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch or a later one has been committed to the table."""
        properties = table.properties
        if properties.get("stream", self.stream_id) != self.stream_id:
            raise CheckpointLost(f"{table.path} was filled under another checkpoint")
        return properties.get("portion", -1) >= self.number


@dataclass(frozen=True)
class Runner:
    """Runs one streaming query, checkpointing under ``folder``.

    By default it processes the available data and returns. With an ``interval`` such as
    ``"30 seconds"``, it runs on a processing-time trigger until stopped.
    """

    folder: str
    interval: str | None = None

    def run(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` on each micro-batch, blocking until the query ends or fails."""
        checkpoint = Folder(stream.sparkSession, f"{self.folder}/checkpoint")

        @cache
        def get_stream_id() -> str:
            # The ID is stable across restarts. A new checkpoint gets a new ID and starts at batch 0.
            return json.loads(checkpoint.read_text("metadata"))["id"]

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(
                lambda df, batch_id: handler(MicroBatch(df, get_stream_id(), batch_id))
            )
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
