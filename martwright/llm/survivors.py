"""Apply deduplication decisions to document rows, without shuffling the text where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.keyed import semi_join, anti_join
from martwright.operators.relational import union_by_name
from martwright.sources.scratch import materialize

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
ROW_KEY = ["doc_id", "text_hash"]

# A hash table of this many keys takes about 60 MB.
MAX_BROADCAST_KEYS = 500_000


def row_key() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast ``keys`` if it is within the row limit; otherwise joins with it will shuffle.

    Triggers a count, and expects a materialized table with a few integer columns.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def deduplicate_by_group(
    docs: DataFrame, decisions: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Keep one row of ``docs`` per group, preserving all columns regardless of their names.

    ``decisions`` has one row per row of ``docs``, with its :func:`row_key`, its ``group_cols`` and
    a ``kept`` flag for its id. If several rows in a group share the kept id, only one is retained.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy("text_hash")) == 1
    )
    kept_key_counts = decisions.filter("kept").groupBy(*group_cols, *ROW_KEY).count()
    conflicts = kept_key_counts.withColumn("kept", is_first).filter(
        "not kept or count > 1"
    )
    affected_keys = union_by_name([decisions.filter("not kept"), conflicts]).select(
        *ROW_KEY, "kept"
    )
    affected_keys = materialize(affected_keys, "affected")
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    deduplicated = anti_join(keyed_docs, broadcast_if_small(affected_keys), ROW_KEY)
    if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        duplicate_rows = semi_join(
            keyed_docs, broadcast_if_small(duplicate_keys), ROW_KEY
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(ROW_KEY))
    return deduplicated.select("row.*")
