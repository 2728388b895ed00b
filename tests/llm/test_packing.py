from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import jobs
from martwright.llm.packing import _ByteLevelTokenizer, decompose_documents, pack
from martwright.llm.token_cache import resolve_tokenizer_path
from tests.comparing import sort_rows, rows
from tests.llm.corpora import generate_text, read_rows
from tests.llm.test_byte_pairs import EDGE_CASE_TEXT_STRATEGY

PATH = resolve_tokenizer_path(jobs.TOKENIZER)
TOKENIZER = Tokenizer.from_file(PATH)
TOKENIZER.encode_special_tokens = True
CACHING_TOKENIZER = _ByteLevelTokenizer(TOKENIZER.to_str())


def ids_of(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def expected_pieces(doc_id: int | None, text: str | None):
    ids, start = np.array(ids_of(text), "<u4"), 0
    while start < len(ids):
        length = min(1024, 1 << (len(ids) - start).bit_length() - 1)
        yield doc_id, start, length, crc32(ids[start : start + length]), len(ids)
        start += length


def test_pieces_cover_each_token_once_and_form_separate_sequences(spark, corpus):
    actual = rows(jobs.packed_sequences(spark, corpus))
    expected = [
        piece for row in read_rows(corpus) for piece in expected_pieces(*row[:2])
    ]
    assert [row[:5] for row in actual] == sort_rows(expected)

    by_sequence = sorted(actual, key=lambda row: row[5])
    assert [row[5:7] for row in by_sequence] == [(i, 0) for i in range(len(actual))]
    lengths = [row[2] for row in by_sequence]
    assert lengths == sorted(lengths) == [1 << row[7] for row in by_sequence]


def test_packing_preserves_token_ids_regardless_of_partitioning(docs):
    texts = dict(enumerate(generate_text(seed, 3 * seed) for seed in range(30)))
    columns = "doc_id", "start", "ids", "sequence_id"
    actual = rows(pack(docs(texts.items()), PATH, max_length=16), *columns)
    assert actual == rows(
        pack(docs(texts.items()).repartition(5), PATH, max_length=16), *columns
    )
    for doc_id, text in texts.items():
        packed = b"".join(row[2] for row in actual if row[0] == doc_id)
        assert np.frombuffer(packed, "<u4").tolist() == ids_of(text)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_chunking_preserves_token_ids(texts):
    ids, offsets = CACHING_TOKENIZER.encode(pa.array(texts, pa.string()))
    assert [[*part.tolist(), 0] for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_invalid_max_length_and_tokenizer(docs):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(docs([]), PATH, max_length=1000)
    with pytest.raises(ValueError, match="byte-level"):
        decompose_documents(docs([]), resolve_tokenizer_path("word_bpe_49k.json"))
