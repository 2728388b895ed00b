"""Audit logging for warehouse runs: one row per step and one summary row per run."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.upserts import append_missing
from martwright.sources.literals import literal_rows
from martwright.sources.tables import Table

SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"

# Step statuses counted as successes or errors. Other statuses count only towards the total.
OK_STATUSES = ("success", "pass", "warn")
ERROR_STATUSES = ("error", "fail")

RESULTS_SCHEMA = (
    "invocation_id string, target_name string, command string, started_at timestamp, "
    "node_name string, status string, finished_at timestamp, execution_seconds double, "
    "rows_affected bigint"
)


@dataclass
class StepResult:
    """The result of one step in a run."""

    name: str
    status: str = SUCCESS
    finished_at: datetime | None = None
    seconds: float | None = None
    rows: int | None = None


@dataclass
class RunRecorder:
    """Collects the step results of one invocation."""

    command: str
    environment: str
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    steps: list[StepResult] = field(default_factory=list)

    @contextmanager
    def step(self, name: str) -> Iterator[StepResult]:
        """Record the duration and status of the enclosed block. Exceptions propagate."""
        step = StepResult(name, ERROR)
        start_time = time.monotonic()
        self.steps.append(step)
        try:
            yield step
            step.status = SUCCESS
        finally:
            step.finished_at, step.seconds = (
                datetime.now(UTC),
                time.monotonic() - start_time,
            )

    def record(self, name: str, status: str) -> None:
        """Record an untimed step, such as a single check in a suite."""
        self.steps.append(
            StepResult(name, status, None if status == SKIPPED else datetime.now(UTC))
        )

    def results(self, spark: SparkSession) -> DataFrame:
        """Return one row per step recorded so far."""
        run_info = (self.id, self.environment, self.command, self.started_at)
        return literal_rows(
            spark, [run_info + astuple(step) for step in self.steps], RESULTS_SCHEMA
        )


def summarize_runs(results: DataFrame) -> DataFrame:
    """Return one row per run, with start and end times and total, OK and error step counts."""
    status = F.col("status")
    return results.groupBy("invocation_id").agg(
        F.min("target_name").alias("target_name"),
        F.min("command").alias("command"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.count("*").cast("int").alias("node_count"),
        F.count_if(status.isin(*OK_STATUSES)).cast("int").alias("ok_count"),
        F.count_if(status.isin(*ERROR_STATUSES)).cast("int").alias("error_count"),
    )


def log_runs(run_log: Table, results: DataFrame) -> None:
    """Append a summary of each run that isn't logged yet, creating the log table if needed."""
    append_missing(run_log, summarize_runs(results), "invocation_id")
