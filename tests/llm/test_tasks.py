from __future__ import annotations

import os
import subprocess

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm.tasks import map_batches, prepare_executors, apply_vectorised

MB = 1 << 20
VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def direct_bytes(spark) -> int:
    metric = getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
    return getattr(metric, "MODULE$").getMetricValue(None)


def test_reading_text_does_not_retain_row_group_off_heap(spark, tmp_path):
    # Use synthetic random hex digits so that compression cannot shrink the row group.
    rng = np.random.default_rng(0)
    path = tmp_path / "texts.parquet"
    pq.write_table(
        pa.table({"text": [rng.bytes(512).hex() for _ in range(65_536)]}), path
    )
    texts_df = spark.newSession().read.parquet(str(path))
    baseline_bytes = direct_bytes(spark)

    assert (
        map_batches(texts_df, lambda batches: batches, "text string").count() == 65_536
    )
    assert direct_bytes(spark) - baseline_bytes < path.stat().st_size / 2


@pytest.mark.parametrize("name", [VECTORED_READS, f"spark.hadoop.{VECTORED_READS}"])
def test_preserves_explicitly_enabled_vectored_reads(spark, name):
    session = spark.newSession()
    session.conf.set(name, "true")
    prepare_executors(session)
    assert session.conf.get(VECTORED_READS, "true") == "true"


@pytest.mark.parametrize("as_column", [False, True])
def test_worker_releases_freed_memory_after_task(spark, as_column):
    def get_rss_bytes(pid: int) -> int:
        return 1024 * int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)]))

    def fragment_heap(_) -> pa.Array:
        pa.array(
            [0]
        )  # A worker's first array imports pandas; keep that out of the measurement.
        arrays = [np.ones(MB // 16, np.uint8) for _ in range(16 * 256)]
        # Simulate a cache: a few arrays outlive the task and fragment the freed memory.
        np.arrays_kept_by_a_test = arrays[255::256]
        return pa.array([[os.getpid(), get_rss_bytes(os.getpid())]])

    def fragment_heap_per_batch(batches):
        return (pa.record_batch({"worker": fragment_heap(batch)}) for batch in batches)

    input_df = spark.range(0, 1, 1, 1).selectExpr("string(id) as text")
    if as_column:
        result_df = input_df.select(
            apply_vectorised(input_df["text"], fragment_heap, "array<long>")
        )
    else:
        result_df = map_batches(input_df, fragment_heap_per_batch, "worker array<long>")
    [[(pid, peak_rss)]] = result_df.collect()
    assert peak_rss - get_rss_bytes(pid) > 192 * MB
