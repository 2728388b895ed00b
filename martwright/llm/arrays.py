"""Flat NumPy views of Arrow string arrays, word tokenization and sequence hashing."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CACHE_BLOCK_ROWS = 1 << 13


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray  # index of each word in ``distinct``
    bounds: (
        np.ndarray
    )  # offsets: the words of text i are codes[bounds[i]:bounds[i + 1]]


def split_words(texts: pa.Array) -> WordBatch:
    """Lowercase A-Z and split on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Arrow emits an empty string for leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return WordBatch(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by slicing ``data`` at the given element offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(values)), np.uint64, len(values)
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative values to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices.

    Sorting values is much faster than ``argsort``, so each index is packed into its hash's low
    bits. The few hashes that differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    for prefix in np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    ):
        ties = slice(
            sorted_hashes.searchsorted(prefix),
            sorted_hashes.searchsorted(prefix | index_mask, "right"),
        )
        tie_order = np.argsort(sorted_hashes[ties])
        sorted_hashes[ties], order[ties] = (
            sorted_hashes[ties][tie_order],
            order[ties][tie_order],
        )
    return sorted_hashes, order


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash per row of unsigned columns. The hash depends on column order."""
    columns = np.broadcast_arrays(*columns)
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHE_BLOCK_ROWS):
        block = hashes[start : start + _CACHE_BLOCK_ROWS]
        for column in columns:
            block += column[start : start + _CACHE_BLOCK_ROWS].astype(
                np.uint64, copy=False
            )
            _splitmix64_step(block)
    return hashes


def _splitmix64_step(values: np.ndarray) -> None:
    """Apply one SplitMix64 step in place."""
    values += np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
