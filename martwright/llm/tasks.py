"""Run vectorised Python functions over text in Spark tasks, using size-bounded batches."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import martwright
from martwright.sources.folders import Folder
from martwright.sources.scratch import scratch_path

# Intermediate arrays can be up to 40 times the size of the input text.
SLICE_BYTES = 1 << 20
# Spark's default 64 MB batch is held in several copies, both off-heap and in the Python worker.
BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# A vectored read of a mounted file copies a row group's entire text column through an off-heap
# buffer, and each of the many reader threads retains its buffer afterwards.
_VECTORED_IO_CONF = "parquet.hadoop.vectored.io.enabled"

Batches = Iterator[pa.RecordBatch]


def sanitize_text(text: Column | str) -> Column:
    """Normalise text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_vectorised(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a string or binary column. It must return one value per row."""
    prepare_executors(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                yield func(batch[row_slice])
        _release_freed_memory()

    return apply_to_slices(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, making this library available on the executors."""
    prepare_executors(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``target_bytes`` each. Individual values are never split."""
    if len(values) == 0:
        return []
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    num_slices = max(round(end_offsets[-1] / target_bytes), 1)
    split_points = (
        np.flatnonzero(np.diff(end_offsets * num_slices // (end_offsets[-1] + 1))) + 1
    )
    return [slice(a, b) for a, b in pairwise([0, *split_points.tolist(), len(values)])]


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors and limit their off-heap buffer usage.

    Reduces the Arrow batch size and disables vectored Parquet reads, leaving either setting
    unchanged if it is already configured.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    conf_keys = (_VECTORED_IO_CONF, f"spark.hadoop.{_VECTORED_IO_CONF}")
    if all(spark.conf.get(key, None) is None for key in conf_keys):
        spark.conf.set(_VECTORED_IO_CONF, False)


def _release_freed_memory() -> None:
    """Return freed memory to the OS, as a reused worker's allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer use the C allocator, and only glibc supports trimming it.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    package = Path(martwright.__file__).parent
    archive = io.BytesIO()
    if not package.is_dir():
        return  # Imported from an archive, which the launcher has already distributed.
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder, _, name = f"{scratch_path(spark, 'library')}.zip".rpartition("/")
    Folder(spark, folder).add_bytes(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{Folder(spark, folder).uri()}/{name}")
