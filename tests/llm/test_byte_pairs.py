from __future__ import annotations

from hashlib import sha256
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from martwright.llm import jobs, token_cache
from martwright.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    _Vocabulary,
    read_ranks,
)
from martwright.llm.token_cache import resolve_tokenizer_path
from tests.comparing import final_plan, sort_rows, rows
from tests.llm.corpora import generate_text, read_rows

RANKS = read_ranks(resolve_tokenizer_path(jobs.RANKS))
REFERENCE_ENCODING = tiktoken.Encoding(
    "e", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
VOCABULARY = _Vocabulary(RANKS)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "aes't1. \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000à漢😀", max_size=200
)


def encode(texts: list[str]) -> list[list[int]]:
    ids, offsets = VOCABULARY.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus):
    expected = []
    for doc_id, text, _ in read_rows(corpus):
        ids = np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), "<u4")
        digests = (sha256(value).hexdigest() for value in (ids, (text or "").encode()))
        expected.append((doc_id, len(ids), *digests))
    assert rows(jobs.token_round_trip(spark, corpus)) == sort_rows(expected)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_chunking_preserves_token_ids(texts):
    assert encode(texts) == [REFERENCE_ENCODING.encode_ordinary(text) for text in texts]


def test_equal_ranks_merge_leftmost_first_across_input_lengths():
    texts = [
        unit * count for unit in ("a", "ab", "=", " ", "the") for count in range(1, 140)
    ]
    assert encode(texts) == [REFERENCE_ENCODING.encode_ordinary(text) for text in texts]


def test_recent_unicode_characters_match_tiktoken():
    texts = [f"a{char}'s 1{char}2" for char in "\u0558\u088f\u1c89\U00011de0\U000323b0"]
    assert encode(texts) == [REFERENCE_ENCODING.encode_ordinary(text) for text in texts]


def test_full_cache_preserves_token_ids_and_still_serves_hits(monkeypatch):
    monkeypatch.setattr(token_cache, "CACHED_CHUNKS", 16)
    vocab = _Vocabulary(RANKS)
    vocab.encode_chunks = Mock(wraps=vocab.encode_chunks)
    for text in [generate_text(seed % 9, 1 + seed % 20) for seed in range(60)] + 20 * [
        "word"
    ]:
        assert vocab.encode(pa.array([text]))[
            0
        ].tolist() == REFERENCE_ENCODING.encode_ordinary(text)
    assert vocab.encode_chunks.call_count <= 62


def test_decode_preserves_nulls_and_rejects_unknown_ids(spark):
    codec = BytePairCodec(spark, RANKS)
    packed = spark.sql("values (x'40000000'), (x''), (null)").coalesce(1)
    assert rows(packed.select(codec.decode("col1"))) == [(None,), (b"",), (b"a",)]
    with pytest.raises(PythonException):
        spark.range(1).select(codec.decode(F.unhex(F.lit("ffff0000")))).collect()


def test_invalid_utf8_is_read_as_the_replacement_character(spark):
    codec = BytePairCodec(spark, RANKS)
    invalid_utf8 = F.unhex(F.lit("61ff")).cast("string")
    decoded = spark.range(1).select(codec.decode(codec.encode(invalid_utf8)))
    assert rows(decoded) == [("a\ufffd".encode(),)]


def test_round_trip_does_not_shuffle(spark, odd_corpus):
    assert "Exchange" not in final_plan(jobs.token_round_trip(spark, odd_corpus))
