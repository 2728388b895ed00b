"""Aggregation by a high-cardinality key, in tasks whose size doesn't grow with the table.

A plain ``groupBy`` holds every key of a task in a hash table, both before and after the shuffle.
Spark sizes those tasks by compressed bytes, and never creates more of them than the session has
shuffle partitions, so a task can end up with many millions of short keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from martwright.operators.keyed import semi_join, anti_join
from martwright.operators.relational import union_by_name
from martwright.session import shuffle_partitions
from martwright.sources.literals import LOSSLESS_JSON

ROWS_PER_TASK = 1_000_000
SAMPLED_ROWS_PER_TASK = 256
# A key is hot if its rows alone would fill this fraction of a task.
HOT_KEY_FRACTION = 0.25


def aggregate_by_key(
    dfs: Sequence[DataFrame],
    key: str,
    within: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Union ``dfs`` and compute ``aggregates``, grouped by ``key`` and the ``within`` columns.

    The keys are sampled eagerly, to size the shuffle and to detect hot keys. Those are few, and
    are partially aggregated map-side before a separate shuffle. The sample affects only the
    partitioning, never the result. The inputs must return the same rows on every read.
    """
    combined_df = union_by_name(dfs)
    num_tasks, hot_keys_df = _estimate_tasks_and_hot_keys(dfs, key)
    if num_tasks <= 1:
        return combined_df.groupBy(key, *within).agg(*aggregates)
    num_tasks = max(num_tasks, shuffle_partitions(combined_df.sparkSession))
    if hot_keys_df is None:
        split_dfs = [combined_df.repartition(num_tasks, key)]
    else:
        split_dfs = [
            anti_join(combined_df, hot_keys_df, key).repartition(num_tasks, key),
            semi_join(combined_df, hot_keys_df, key),
        ]
    return union_by_name(df.groupBy(key, *within).agg(*aggregates) for df in split_dfs)


def _estimate_tasks_and_hot_keys(
    dfs: Sequence[DataFrame], key: str
) -> tuple[int, DataFrame | None]:
    # Sample each input separately to avoid computing keys for rows that are not sampled.
    sample_df = union_by_name(
        df.select(F.col(key).alias("key")).sample(
            SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK, seed
        )
        for seed, df in enumerate(dfs)
    )
    sample_size = sample_df.count()
    num_tasks = math.ceil(sample_size / SAMPLED_ROWS_PER_TASK)
    if num_tasks <= 1:
        return num_tasks, None
    if sample_size > ROWS_PER_TASK:
        key_counts_df = aggregate_by_key(
            [sample_df], "key", [], [F.count("*").alias("count")]
        )
    else:
        key_counts_df = sample_df.groupBy("key").count()
    is_hot = F.col("count") > HOT_KEY_FRACTION * SAMPLED_ROWS_PER_TASK
    json_expr = F.to_json(
        F.collect_list(F.when(is_hot, F.struct("key"))), LOSSLESS_JSON
    )
    [[hot_keys_json]] = key_counts_df.agg(json_expr).collect()
    if hot_keys_json == "[]":
        return num_tasks, None
    hot_keys = F.inline(
        F.from_json(F.lit(hot_keys_json), ArrayType(sample_df.schema), LOSSLESS_JSON)
    )
    return num_tasks, F.broadcast(
        sample_df.sparkSession.range(0, 1, 1, 1).select(hot_keys).toDF(key)
    )
