"""Byte-level BPE encoding and decoding using a rank file. Neither requires a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from martwright.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
)
from martwright.llm.pair_merges import PairMerges
from martwright.llm.tasks import apply_vectorised, sanitize_text
from martwright.llm.token_cache import TOKEN_ID, CachingEncoder

# Pre-tokenization pattern: contractions, and runs of letters, digits, other characters or
# whitespace. BPE merges are applied to each piece independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_FAST_SPLIT = regex.compile(SPLIT_PATTERN)
_PINNED_SPLIT = Split(Regex(SPLIT_PATTERN), "isolated")


class BytePairCodec:
    """Column functions that encode text to token ids and decode them back.

    Ids are packed into binary values as little-endian uint32. There are no special tokens;
    their names are encoded as ordinary text. Only the rank table is broadcast.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._vocabulary = spark.sparkContext.broadcast(_Vocabulary(dict(ranks)))

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> BytePairCodec:
        return cls(spark, read_ranks(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text yields no ids."""
        vocabulary = self._vocabulary
        return apply_vectorised(
            sanitize_text(text),
            lambda texts: to_binary_array(*vocabulary.value.encode(texts)),
            "binary",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Nulls are preserved, and an unknown id fails the job.

        The result is binary because a slice of ids may end inside a multi-byte character.
        """
        vocabulary = self._vocabulary
        ids = F.col(ids) if isinstance(ids, str) else ids
        return apply_vectorised(
            ids, lambda packed_ids: vocabulary.value.decode(packed_ids), "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` bytes, using one Python worker per task."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = to_binary_array(*vocabulary.value.encode(texts))
            decoded = vocabulary.value.decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return apply_vectorised(
            sanitize_text(text), encode_and_decode, "struct<ids binary, decoded binary>"
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _pretokenize(chunk: str) -> list[str]:
    """Split a chunk into pre-tokens.

    ``regex`` recognizes newer Unicode letters than ``tokenizers``, so chunks with unusual
    characters fall back to ``tokenizers``.
    """
    if chunk.strip().isprintable():
        return _FAST_SPLIT.findall(chunk)
    return [piece for piece, _ in _PINNED_SPLIT.pre_tokenize_str(chunk)]


class _Vocabulary(CachingEncoder):
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    @cached_property
    def _merges(self) -> PairMerges:
        return PairMerges(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        pieces = pa.array(
            [
                piece
                for chunk in to_bytes_list(chunks)
                for piece in _pretokenize(chunk.decode())
            ]
        )
        ids = self._merges.apply(*flatten_bytes(pieces))
        is_token_start = ids >= 0
        return to_binary_array(
            ids[is_token_start].astype(TOKEN_ID),
            lengths_to_offsets(is_token_start)[flatten_bytes(chunks)[1]],
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        id_bytes, offsets = flatten_bytes(packed_ids.fill_null(b""))
        if np.any(offsets % TOKEN_ID.itemsize):
            raise ValueError("token ids take four bytes each")
        tokens = self._tokens.take(pa.array(id_bytes.view(TOKEN_ID)))
        if tokens.null_count:
            raise ValueError("an id has no token in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        decoded = to_binary_array(data, token_offsets[offsets // TOKEN_ID.itemsize])
        return (
            pc.if_else(packed_ids.is_valid(), decoded, None)
            if packed_ids.null_count
            else decoded
        )
