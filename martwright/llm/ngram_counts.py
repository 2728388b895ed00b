"""Compute n-gram counts for a Kneser-Ney model, using one shuffle per order.

N-grams are pre-aggregated within each task and then partitioned by the hash of the full n-gram, so
neither a frequent n-gram nor a context with many continuations can skew a shard. Each shard's task
writes its n-grams and emits two updates per n-gram to the next lower order: one more distinct
preceding word for its suffix, and one more continuation for its context. Both are additive, so
they are also shuffled as partial sums.

N-grams are shuffled in *blocks*: compressed columns of word ids and counts, about four bytes a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    hash_sequences,
    downcast_unsigned,
    find_run_starts,
    sort_hashes,
)
from martwright.llm.hash_arrays import ShardedHashTable
from martwright.llm.tasks import Batches, map_batches

BLOCK_SCHEMA = "shard int, block binary"

# Count table columns. The highest order has only COUNT, the number of occurrences. At lower orders,
# COUNT is the number of distinct words preceding the n-gram, and the other columns describe it as a
# context: the sum of its continuations' counts, and how many have a count of 1, 2, and 3 or more.
COUNT, TOTAL, ONCE, TWICE, MORE = COLUMNS = range(5)

_ROWS_PER_MERGE = 1 << 21


def build_count_tables(
    tables: Sequence[ShardedHashTable], blocks_df: DataFrame
) -> None:
    """Populate ``tables``, listed from order 1 up, from blocks of highest-order n-grams."""
    spark = blocks_df.sparkSession
    for order in range(len(tables), 0, -1):
        table = tables[order - 1]
        lower = tables[order - 2] if order > 1 else None
        all_shards_df = spark.range(0, table.shards, 1, 1).selectExpr(
            "int(id)", "binary(null)"
        )
        partitioned_df = blocks_df.union(all_shards_df).repartitionById(
            table.shards, "shard"
        )
        blocks_df = map_batches(
            partitioned_df, partial(_store_shard, order, table, lower), BLOCK_SCHEMA
        )
    blocks_df.write.format("noop").mode("append").save()


def to_shard_blocks(
    table: ShardedHashTable, words: Sequence[np.ndarray], counts: dict
) -> Batches:
    """Sum ``counts`` (keyed by column index) per n-gram and emit one compressed block per shard."""
    hashes, words, sums = _sum_ngram_counts(words, counts.values())
    shards, blocks = [], []
    indexed_columns = [
        *enumerate(words),
        *zip((len(words) + count_idx for count_idx in counts), sums),
    ]
    for shard, shard_rows in table.by_shard(hashes):
        sort_indices = _argsort_ids(words[0][shard_rows])
        columns = np.zeros((len(words) + table.width, len(sort_indices)), np.int64)
        for column_idx, values in indexed_columns:
            columns[column_idx] = values[shard_rows].take(sort_indices)
        shards.append(shard)
        blocks.append(_compress_block(columns))
    yield pa.record_batch(
        {"shard": pa.array(shards, pa.int32()), "block": pa.array(blocks, pa.binary())}
    )


def _store_shard(
    order: int,
    table: ShardedHashTable,
    lower: ShardedHashTable | None,
    batches: Batches,
) -> Batches:
    shard, hashes, words, counts = _merged(batches, order, table.width)
    table.write(shard, hashes, counts)
    if lower:
        # Start-of-text padding appears as a context but is never counted as an n-gram.
        is_counted = counts[COUNT] > 0
        words, count = [column[is_counted] for column in words], counts[COUNT][
            is_counted
        ]
        del hashes, counts
        yield from to_shard_blocks(lower, words[1:], {COUNT: count > 0})
        continuations = {
            TOTAL: count,
            ONCE: count == 1,
            TWICE: count == 2,
            MORE: count > 2,
        }
        yield from to_shard_blocks(lower, words[:-1], continuations)


def _merged(
    batches: Batches, order: int, width: int
) -> tuple[int, np.ndarray, list, list]:
    """Aggregate a shard's blocks incrementally, so memory scales with its distinct n-grams."""
    buffered_blocks: list[Sequence[np.ndarray]] = [
        np.zeros((order + width, 0), np.uint8)
    ]

    def merge_buffered() -> tuple[np.ndarray, list, list]:
        columns = [
            np.concatenate(parts) for parts in zip(*buffered_blocks, strict=True)
        ]
        buffered_blocks.clear()
        hashes, words, sums = _sum_ngram_counts(columns[:order], columns[order:])
        buffered_blocks.append([*words, *sums])
        return hashes, words, sums

    shard, pending_rows = 0, 0
    for batch in batches:
        shard = batch["shard"][0].as_py()
        for block in batch["block"].drop_null():
            buffered_blocks.append(
                list(_decompress_block(block.as_py(), order + width))
            )
            if (pending_rows := pending_rows + len(buffered_blocks[-1][0])) > max(
                len(buffered_blocks[0][0]), _ROWS_PER_MERGE
            ):
                merge_buffered()
                pending_rows = 0
    return shard, *merge_buffered()


def _sum_ngram_counts(
    words: Sequence[np.ndarray], counts: Iterable[np.ndarray]
) -> tuple[np.ndarray, list, list]:
    """Return the sorted hashes, word ids and summed counts of the distinct n-grams."""
    hashes, sort_indices = sort_hashes(hash_sequences(words))
    run_starts = find_run_starts(hashes)
    duplicate_positions = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    first_rows = sort_indices.take(run_starts)
    duplicate_rows = sort_indices.take(duplicate_positions)
    group_indices = duplicate_positions - np.arange(1, len(duplicate_positions) + 1)
    sums = []
    for count in counts:
        sum_dtype = np.min_scalar_type(count.sum())
        sums.append(count.take(first_rows).astype(sum_dtype))
        np.add.at(sums[-1], group_indices, count.take(duplicate_rows).astype(sum_dtype))
    return hashes.take(run_starts), [column.take(first_rows) for column in words], sums


def _argsort_ids(ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``ids``.

    Packing each index into the low bits of its id and sorting is faster than ``argsort``.
    """
    index_bits = len(ids).bit_length()
    packed = ids.astype(np.int64) << index_bits | np.arange(len(ids))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def _compress_block(columns: np.ndarray) -> bytes:
    """Delta-encode the sorted first column, then compress each column's byte planes separately."""
    columns[0] = np.diff(columns[0], prepend=0)
    widths = [
        (int(max_value).bit_length() + 7) // 8 for max_value in columns.max(axis=1)
    ]
    planes = columns.view(np.uint8).reshape(len(columns), -1, 8)
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * columns.shape[1]
    )
    parts = [bytes(widths)]
    for column, width in zip(planes, widths, strict=True):
        for byte in range(width):
            parts.append(stream.compress(np.ascontiguousarray(column[:, byte])))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _decompress_block(block: bytes, num_columns: int) -> Iterator[np.ndarray]:
    widths = block[:num_columns]
    planes = np.frombuffer(zstandard.decompress(block[num_columns:]), np.uint8)
    planes = iter(planes.reshape(sum(widths), num_rows := len(planes) // sum(widths)))
    for column_idx, width in enumerate(widths):
        column = np.zeros(num_rows, np.min_scalar_type(256**width - 1))
        for byte in range(width):
            column |= next(planes).astype(column.dtype) << 8 * byte
        yield column if column_idx else downcast_unsigned(np.cumsum(column))
