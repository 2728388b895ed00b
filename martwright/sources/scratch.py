"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temp folder in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    return checkpoint_dir or _create_local_temp_folder(context)


@lru_cache(maxsize=1)
def _create_local_temp_folder(context: SparkContext) -> str:
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="martwright-")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on process exit."""
    app_id = spark.sparkContext.applicationId
    shared_dir = shared_folder(spark)
    if (app_id, shared_dir) not in _scratch_roots:
        _scratch_roots[app_id, shared_dir] = TemporaryFolder(
            spark, shared_dir, "martwright"
        ).path
    return f"{_scratch_roots[app_id, shared_dir]}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once by writing them to the shared folder and reading them back.

    This truncates the lineage and gives Spark accurate size statistics for deciding whether to
    broadcast the result.
    """
    return _written(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on block exit so streams don't accumulate files."""
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark), f"martwright-{label}")
    try:
        yield _written(rows, f"{folder.path}/rows")
    finally:
        folder.remove()


@contextmanager
def rolling(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes loop state and deletes the previous iteration's files."""
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(rows, label))

        yield materialize_next


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
