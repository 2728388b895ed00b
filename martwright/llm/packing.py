"""Training sequences by power-of-two decomposition (Pouransari and others, 2024).

A document is cut into as many pieces of the longest length as fit, and its rest by the binary
digits of its length: 2,600 ids give 1,024 + 1,024 + 512 + 32 + 8. Each piece is a sequence of its
own, and sequences of equal length form a bucket. A batch drawn from one bucket needs no padding,
and attention never crosses a document.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.arrays import lengths_to_offsets, to_binary_array, flatten_bytes
from martwright.llm.tasks import Batches, map_batches, slice_by_bytes, sanitize_text
from martwright.llm.token_cache import TOKEN_ID, CachingEncoder
from martwright.operators.ordering import with_shuffled_row_number
from martwright.sources.scratch import materialize

_CHUNKS_PER_CALL = 256


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 1024,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """The sequences of all documents: :func:`decompose`, then :func:`bucket_by_length`."""
    return bucket_by_length(
        decompose_documents(docs, tokenizer_path, max_length, end_id), seed
    )


def decompose_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each ``text``, end it with ``end_id``, and cut it into pieces, longest first.

    Returns per piece ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, a binary value
    of little-endian unsigned 32-bit integers. Every id lies in exactly one piece, however long the
    text. A null or empty text gives the end id alone. Each input row is a document of its own,
    even with a null or repeated ``doc_id``. Other columns are ignored, and no rows give no pieces.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. The names of its special
    tokens are ordinary text, so a document cannot forge the end of a document.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(_ByteLevelTokenizer(definition))

    def pieces(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids, bounds = encoder.value.encode(batch["text"][rows])
                ids = np.insert(ids, bounds[1:], end_id)
                sizes = np.diff(bounds) + 1
                owners, lengths = _power_of_two_lengths(sizes, max_length)
                cuts = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(owners),
                        "start": cuts[:-1] - lengths_to_offsets(sizes)[owners],
                        "length": lengths,
                        "doc_tokens": sizes[owners],
                        "ids": to_binary_array(ids, cuts),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, pieces, schema)


def bucket_by_length(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add each piece's ``bucket`` (log2 of its length), ``sequence_id`` and ``offset`` (always 0).

    Sequences are numbered from 0 without gaps: bucket after bucket, shortest first, and within a
    bucket in an order shuffled by ``seed``. So consecutive ids make a batch. The numbers don't
    depend on the partitioning, and a bucket of any size is spread over many tasks.
    """
    pieces = materialize(pieces, "pieces")
    draw = F.xxhash64("doc_id", "start", "doc_tokens", F.lit(seed))
    bucket = F.bit_count(F.col("length") - 1)
    numbered = with_shuffled_row_number(pieces, bucket, draw, "sequence_id")
    return numbered.withColumns(
        {
            "sequence_id": F.col("sequence_id") - 1,
            "offset": F.lit(0).cast("long"),
            "bucket": bucket,
        }
    )


def _power_of_two_lengths(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The document and the length of every piece, in the order of the ids."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = ((sizes[:, None] & powers) > 0).astype(np.int64)
    counts[:, 0] = sizes // max_length
    owners = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    return owners, np.repeat(np.tile(powers, len(sizes)), counts.ravel())


class _ByteLevelTokenizer(CachingEncoder):
    def __init__(self, definition: str):
        parsed = json.loads(definition)
        splitter = parsed.get("pre_tokenizer") or {}
        if (
            splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
            or parsed.get("normalizer")
            or not all(token["special"] for token in parsed.get("added_tokens", []))
        ):
            raise ValueError(
                "packing needs a byte-level tokenizer that leaves the text as it is"
            )
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level vocabulary spells each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """A call costs more than a word, so chunks are joined where the joint is a safe cut."""
        data, bounds = flatten_bytes(chunks)
        joined = data.tobytes()
        first = data[bounds[:-1]]
        last = data[bounds[:-1] - 1]
        apart = (first != ord(" ")) | (last <= ord(" ")) | (last >= 0x80)
        apart[::_CHUNKS_PER_CALL] = True
        cuts = [*bounds[:-1][apart].tolist(), len(joined)]
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = (encode([joined[a:b].decode()])[0].ids for a, b in pairwise(cuts))
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )
