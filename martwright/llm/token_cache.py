"""Cache token ids to avoid tokenising the same word repeatedly.

Byte-level BPE never merges across word boundaries. Texts are split at those boundaries into
*chunks*, typically a space followed by a word, and a text's token ids are the concatenated ids of
its chunks. Because words repeat throughout a corpus, only a few percent of chunks miss the cache.

Token ids are packed into binary values as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import to_binary_array, flatten_bytes, hash_values

TOKEN_ID = np.dtype("<u4")
# Cache capacity in chunks of typical size, which take about 45 bytes each.
CACHED_CHUNKS = 1 << 21

# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class CachingEncoder(ABC):
    """Encodes texts chunk by chunk. Broadcast it so each worker reuses its cache across tasks."""

    @abstractmethod
    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, packed into a binary value."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and each text's offsets into it."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        slots, keys, values = self._cache
        slot_indices = (hash_values(chunks) % np.uint64(len(slots))).view(np.int64)
        entries = slots.take(slot_indices)
        cached_ids = values.take(entries)
        is_miss = pc.not_equal(keys.take(entries), chunks)
        if not is_miss.true_count:
            return cached_ids
        new_chunks = chunks.filter(is_miss)
        new_ids = self.encode_chunks(new_chunks)
        if keys.has_room(new_chunks) and values.has_room(new_ids):
            values.append(new_ids)
            slots[slot_indices[is_miss.to_numpy(zero_copy_only=False)]] = keys.append(
                new_chunks
            )
        else:
            del self._cache
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    @cached_property
    def _cache(self) -> tuple[np.ndarray, _BinaryStore, _BinaryStore]:
        """The latest entry index for each hash slot, the chunk store and the token id store."""
        return (
            np.zeros(2 * CACHED_CHUNKS, np.int32),
            _BinaryStore(bytes_each=12),
            _BinaryStore(bytes_each=18),
        )


class _BinaryStore:
    """Stores binary values in fixed-size buffers, using far less memory than Python objects.

    Entry 0 is an empty sentinel, which cannot match a chunk because chunks are never empty.
    """

    def __init__(self, bytes_each: int):
        self._data = np.zeros(bytes_each * CACHED_CHUNKS, np.uint8)
        self._bounds = np.zeros(CACHED_CHUNKS + 2, np.int32)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers).take(indices)

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._bounds[self._count]
        return (
            self._count + len(values) < len(self._bounds)
            and values.nbytes <= free_bytes
        )

    def append(self, values: pa.Array) -> np.ndarray:
        """Append ``values`` and return the indices of the new entries."""
        (data, offsets), used_bytes = flatten_bytes(values), self._bounds[self._count]
        indices = self._count + np.arange(len(values))
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[indices + 1] = used_bytes + offsets[1:]
        self._count += len(values)
        return indices


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Use byte-level checks to find boundaries that the split pattern is guaranteed to produce."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    positions = np.flatnonzero(data[2:-1] < ord("0")) + 2
    second_prev, prev, current, following = (
        data.take(positions + offset) for offset in (-2, -1, 0, 1)
    )
    after_non_space = (prev > ord(" ")) & (
        (prev < 0x80) | ~_IS_UNICODE_SPACE_BYTE.take(second_prev)
    )
    is_space_start = after_non_space & ((current == ord(" ")) | (current == ord("\n")))
    is_punctuation_start = _IS_ALPHANUMERIC.take(prev) & (current > ord(" "))
    is_boundary[positions[is_space_start | is_punctuation_start]] = True
    is_boundary[
        positions[
            after_non_space & (current == ord("\n")) & _IS_ALPHANUMERIC.take(following)
        ]
        + 1
    ] = True
    return np.flatnonzero(is_boundary)
