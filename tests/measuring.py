"""Collect shuffle read and write metrics from Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    bytes_written: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measured_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for jobs started in the ``with`` block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 10_000)
        for i in range(tasks.size()):
            if (task_metrics := tasks.apply(i).taskMetrics()).isDefined():
                records_read = task_metrics.get().shuffleReadMetrics().recordsRead()
                shuffle_metrics.most_rows_in_a_task = max(
                    shuffle_metrics.most_rows_in_a_task, records_read
                )
                shuffle_metrics.bytes_written += (
                    task_metrics.get().shuffleWriteMetrics().bytesWritten()
                )
