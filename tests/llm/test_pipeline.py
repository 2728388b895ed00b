from __future__ import annotations

import numpy as np

import corpus_pipeline
from martwright.llm import jobs
from martwright.sources.scratch import materialize
from tests.comparing import sort_rows, rows
from tests.llm.test_packing import TOKENIZER, expected_pieces


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus):
    docs = input_df = jobs.read_table(spark, odd_corpus)
    dropped_ids, stage_rows = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids = [doc_id for [doc_id] in rows(docs, "doc_id")]
        docs = materialize(stage(spark, docs, odd_corpus), name)
        assert docs.dtypes == input_df.dtypes
        stage_rows[name] = rows(docs, "doc_id", "text", "n_chars")
        for doc_id, *_ in stage_rows[name]:
            ids.remove(doc_id)
        dropped_ids[name] = ids

    assert dropped_ids == {
        "language_id": [100, 101, 102, 103, 108],
        "exact_dedup": [None, 3, 7, 7, 202],
        "near_dedup": [105, 107, 201, 2**62],
        "secret_scan": [],
    }
    [(doc_id, text, n_chars)] = set(stage_rows["secret_scan"]) - set(
        stage_rows["near_dedup"]
    )
    assert doc_id == 300 and n_chars == len(text)
    assert text.count("[REDACTED]") == 2 and "9f3a" not in text and "AKIA" not in text

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_corpus)
    expected = sort_rows(
        p for row in stage_rows["secret_scan"] for p in expected_pieces(*row[:2])
    )
    assert (
        rows(packed, "doc_id", "start", "length", "ids_crc32", "doc_tokens") == expected
    )
    ids = b"".join(
        chunk for _, chunk in rows(packed.filter("doc_id = 300"), "start", "ids")
    )
    assert TOKENIZER.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == text


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
