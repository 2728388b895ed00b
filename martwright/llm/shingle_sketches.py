"""Compact sketches of word shingle sets for similarity search.

*LSH bands* of a circulant MinHash signature (Li and Li, 2021) generate candidate pairs. A *parity
bitmap*, in which each shingle flips one bit, prunes candidates without false negatives: the Hamming
distance between two bitmaps never exceeds the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import (
    lengths_to_offsets,
    hash_sequences,
    hash_values,
    find_run_starts,
    split_words,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>, parity binary"

DIMENSIONS = 1 << 20
PARITY_BITS_PER_SHINGLE = 4
_SHINGLES_PER_STEP = 1024


class CirculantMinHash:
    """Computes a full MinHash signature from two permutations of size ``DIMENSIONS``.

    The first permutation is applied to the set. Signature value k is the minimum, over the permuted
    set, of the second permutation circularly shifted by k. An element's values for all k are
    therefore contiguous in memory.
    """

    def __init__(self, num_hashes: int, seed: int):
        rng = np.random.default_rng(seed)
        self.first = rng.permutation(DIMENSIONS).astype(np.uint32)
        self.second = rng.permutation(DIMENSIONS).astype(np.uint32)
        wrapped = np.concatenate([self.second, self.second[: num_hashes - 1]])
        self._shifts = sliding_window_view(wrapped, num_hashes)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        permuted = self.first[hashes % np.uint64(DIMENSIONS)]
        minima = np.full(self._shifts.shape[1], DIMENSIONS, np.uint32)
        for i in range(0, len(permuted), _SHINGLES_PER_STEP):
            np.minimum(
                minima,
                self._shifts[permuted[i : i + _SHINGLES_PER_STEP]].min(0),
                out=minima,
            )
        return minima


_minhash = lru_cache(maxsize=1)(CirculantMinHash)


def sketch(
    texts: pa.Array, shingle_size: int, num_bands: int, band_size: int, seed: int
) -> dict:
    """Compute the ``SKETCH_SCHEMA`` columns. Identical sets have the same 128-bit ``digest``."""
    minhash = _minhash(num_bands * band_size, seed)
    sets = list(_hash_shingle_sets(texts, shingle_size))
    signatures = np.array([minhash.signature(hashes) for hashes in sets])
    band_ids = np.tile(np.arange(num_bands), len(sets))
    buckets = hash_sequences([band_ids, *signatures.reshape(-1, band_size).T]).view(
        np.int64
    )
    return {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        ),
        "buckets": pa.FixedSizeListArray.from_arrays(buckets, num_bands).cast(
            pa.list_(pa.int64())
        ),
        "parity": pa.array(map(_build_parity_bitmap, sets), pa.binary()),
    }


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the set of unhashed word shingles in a text."""
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(shingle_size, len(words))))))


def jaccard_upper_bounds(
    sizes: np.ndarray, bitmaps: list[bytes], pair_mask: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Compute an upper bound on the Jaccard similarity of each pair of sets in ``pair_mask``.

    ``pair_mask[i, j]`` may only be true if ``j < i``, and ``sizes`` must be sorted ascending.
    Unselected pairs and pairs guaranteed to be below ``threshold_pct`` percent similarity get 0.
    """
    pair_mask = pair_mask & (100 * sizes >= threshold_pct * sizes[:, None])
    bounds = np.zeros(pair_mask.shape, np.float32)
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    for start, end in pairwise([*find_run_starts(widths), len(bitmaps)]):
        smaller = np.frombuffer(b"".join(bitmaps[start:end]), np.uint64).reshape(
            end - start, -1
        )
        for row in np.flatnonzero(pair_mask[:, start:end].any(axis=1)):
            candidates = np.flatnonzero(pair_mask[row, start:end])
            segments = np.frombuffer(bitmaps[row], np.uint64).reshape(
                -1, smaller.shape[1]
            )
            diff_bits = smaller[candidates] ^ np.bitwise_xor.reduce(segments)
            hamming = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            total = sizes[row] + sizes[start + candidates]
            may_match = 100 * (total - hamming) >= threshold_pct * (total + hamming)
            bounds[row, start + candidates] = (
                may_match * (total - hamming) / (total + hamming)
            )
    return bounds


def _hash_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    vocabulary, word_ids, offsets = split_words(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    hashes = np.insert(
        hash_values(vocabulary)[word_ids], np.repeat(offsets[1:], padding), 0
    )
    num_shingles = max(len(hashes) - shingle_size + 1, 0)
    shingles = hash_sequences(hashes[i : i + num_shingles] for i in range(shingle_size))
    for start, end in pairwise(lengths_to_offsets(lengths + padding).tolist()):
        text_shingles = np.sort(shingles[start : max(start, end - shingle_size + 1)])
        yield text_shingles[find_run_starts(text_shingles)]


def _build_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length, so it can be XOR-folded to match a shorter one."""
    num_bits = max(64, 1 << (PARITY_BITS_PER_SHINGLE * len(hashes) - 1).bit_length())
    flips = np.bincount(
        (hashes >> np.uint64(32)).view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()
