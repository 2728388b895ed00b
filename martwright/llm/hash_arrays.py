"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays in files.

Each shard is one file, written by one task and memory-mapped by every worker that reads it, so a
table may be larger than a worker's memory. A hash's leading bits select its shard and a bucket of
about a dozen entries. Only the next 32 bits therefore need to be stored, giving one false positive
per 300 million lookups of missing hashes. Rows are dictionary-encoded to store duplicates once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets, downcast_unsigned, sort_hashes
from martwright.sources.folders import Folder

MAX_ENTRIES_PER_BUCKET = 16
MAX_MAPPED_SHARDS = 8_192
_HALF_BITS = np.uint64(32)


class Shard(NamedTuple):
    directory: np.ndarray  # start offset of each bucket
    keys: np.ndarray  # sorted ascending within each bucket
    codes: np.ndarray  # each entry's index into rows
    rows: np.ndarray


@dataclass(frozen=True)
class ShardedHashTable:
    """A lookup table of ``width`` counts per hash. ``key_bytes=8`` stores full hashes."""

    folder: str
    shards: int
    width: int
    key_bytes: int = 4

    @classmethod
    def create(cls, spark: SparkSession, prefix: str, *layout: int) -> ShardedHashTable:
        """Create an empty table in a new folder whose path starts with ``prefix``."""
        return cls(Folder(spark, f"{prefix}-{uuid.uuid4().hex}").create(), *layout)

    def shard_column(self, hash_column: str) -> Column:
        """Return each hash's shard ID, using equal-width ranges of the upper 32 bits."""
        return F.shiftright(
            F.shiftrightunsigned(hash_column, 32) * self.shards, 32
        ).cast("int")

    def by_shard(self, hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Partition sorted ``hashes`` into (shard ID, slice) pairs, skipping empty slices."""
        lower_bounds = np.fromiter(map(self._lowest, range(self.shards)), np.uint64)
        offsets = [*np.searchsorted(hashes, lower_bounds).tolist(), len(hashes)]
        return (
            (shard_id, slice(start, end))
            for shard_id, (start, end) in enumerate(pairwise(offsets))
            if start < end
        )

    def write(
        self, shard_id: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard of sorted, distinct hashes atomically, so tasks are safe to retry."""
        num_buckets = 1 << (len(hashes) // MAX_ENTRIES_PER_BUCKET).bit_length()
        buckets, keys = self._located(shard_id, hashes, num_buckets)
        codes = _factorize_rows(columns)
        unique_indices = np.zeros(codes.max(initial=-1) + 1, np.int64)
        unique_indices[codes] = np.arange(len(codes))
        rows = np.column_stack(
            [column[unique_indices].astype(np.int64) for column in columns]
        )
        bucket_offsets = lengths_to_offsets(np.bincount(buckets, minlength=num_buckets))
        arrays = [
            downcast_unsigned(bucket_offsets),
            keys,
            downcast_unsigned(codes),
            downcast_unsigned(rows),
        ]

        fs, folder = FileSystem.from_uri(self._mounted_path or self._arrow_uri)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(
                np.array([(array.itemsize, array.size) for array in arrays]).tobytes()
            )
            for array in arrays:
                stream.write(array.tobytes() + bytes(-array.nbytes % 8))
        fs.move(temp_path, f"{folder}/{shard_id}")

    def distribute(self, spark: SparkSession) -> None:
        """Distribute remote shards to executors, as only mounted files can be memory-mapped."""
        if not self._mounted_path:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per distinct hash (zeros if missing) and each input hash's row index."""
        (hashes, order), inverse = sort_hashes(hashes), np.empty(len(hashes), np.int32)
        is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
        hashes = hashes.compress(is_first)
        rows = [
            self._rows(shard_id, hashes[shard_slice])
            for shard_id, shard_slice in self.by_shard(hashes)
        ]
        return np.concatenate(rows), inverse

    def _rows(self, shard_id: int, hashes: np.ndarray) -> np.ndarray:
        """Look up rows in one shard with a vectorised binary search of each hash's bucket."""
        bucket_offsets, keys, codes, rows = self.shard(shard_id)
        if len(keys) == 0:
            return np.zeros((len(hashes), self.width), rows.dtype)
        buckets, query_keys = self._located(shard_id, hashes, len(bucket_offsets) - 1)
        first = bucket_offsets.take(buckets).astype(int)
        last = bucket_offsets.take(buckets + 1).astype(int) - 1
        indices = np.minimum(first, last)
        for bit in reversed(range(int((last - indices).max()).bit_length())):
            probe = np.minimum(indices + (1 << bit), last)
            indices += (probe - indices) * (keys.take(probe) <= query_keys)
        result = rows.take(codes.take(indices), axis=0)
        result[(first > last) | (keys.take(indices) != query_keys)] = 0
        return result

    @cached_property
    def shard(self) -> Callable[[int], Shard]:
        """A cached loader that returns the memory-mapped arrays for a shard ID."""
        return lru_cache(MAX_MAPPED_SHARDS)(self._map)

    def _map(self, shard_id: int) -> Shard:
        folder = self._mounted_path or SparkFiles.get(self.folder.rpartition("/")[2])
        with pa.memory_map(f"{folder}/{shard_id}") as file:
            buffer = file.read_buffer()
        header = np.frombuffer(buffer, np.int64, 2 * len(Shard._fields))
        arrays, offset = [], header.nbytes
        for item_size, size in header.reshape(-1, 2).tolist():
            arrays.append(np.frombuffer(buffer, f"<u{item_size}", size, offset))
            offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        return Shard(*arrays[:-1], arrays[-1].reshape(-1, self.width))

    @property
    def _mounted_path(self) -> str | None:
        return (
            self.folder.removeprefix("file:")
            if urlparse(self.folder).scheme == "file"
            else None
        )

    @property
    def _arrow_uri(self) -> str:
        return self.folder.replace("s3a://", "s3://", 1)

    def _lowest(self, shard_id: int) -> int:
        return -(-(shard_id << 32) // self.shards) << 32

    def _located(
        self, shard_id: int, hashes: np.ndarray, num_buckets: int
    ) -> tuple[np.ndarray, ...]:
        """Compute each hash's bucket and key from its offset in the shard, scaled to 64 bits."""
        scale = (1 << 64) // (self._lowest(shard_id + 1) - self._lowest(shard_id))
        scaled = (hashes - np.uint64(self._lowest(shard_id))) * np.uint64(scale)
        bucket_bits = np.uint64(num_buckets.bit_length() - 1)
        keys = scaled << bucket_bits >> np.uint64(64 - 8 * self.key_bytes)
        return (scaled >> _HALF_BITS >> (_HALF_BITS - bucket_bits)).view(
            np.int64
        ), keys.astype(f"<u{self.key_bytes}")


def _factorize_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode rows as zero-based integer codes, with equal rows sharing a code."""
    codes = np.zeros(len(columns[0]), np.int64)
    max_cardinality = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if max_cardinality * radix > 1 << 62:
            codes, max_cardinality = pd.factorize(codes)[0], len(codes)
        codes *= radix
        codes += column.astype(np.int64)
        max_cardinality *= radix
    return pd.factorize(codes)[0]
