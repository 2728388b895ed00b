from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from martwright.llm.top_k import InvertedIndex, top_k
from tests.comparing import rows

SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def sparse_vectors(count: int) -> list[tuple]:
    """Generate vectors with few terms and small signed weights, for many ties and negative scores."""
    rng = random.Random(0)
    term_lists = (rng.sample(range(40), rng.randint(0, 6)) for _ in range(count))
    return [
        (i, terms, [rng.randint(-4, 6) for _ in terms])
        for i, terms in enumerate(term_lists)
    ]


def dense_vectors(count: int) -> list[tuple]:
    """Generate vectors that share the first eight terms; every second vector has a ninth."""
    rng = random.Random(0)
    term_lists = (list(range(8 + i % 2)) for i in range(count))
    return [
        (i, terms, [rng.randint(-4, 6) for _ in terms])
        for i, terms in enumerate(term_lists)
    ]


def dot_product(a: tuple, b: tuple) -> int:
    weights = dict(zip(a[1], a[2]))
    return sum(weights.get(term, 0) * weight for term, weight in zip(b[1], b[2]))


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    vectors = sparse_vectors(2_500)
    vectors += [(2_500 + i, *vectors[50][1:]) for i in range(1_200)]
    expected = [
        (query[0], rank, vec_id, -negated_score)
        for query in vectors[::50]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-dot_product(query, row), row[0])
                for row in vectors
                if row is not query
            )[:7],
            1,
        )
    ]
    corpus = spark.createDataFrame(vectors, SCHEMA)
    queries = corpus.filter("vec_id % 50 = 0")
    result_df = top_k(
        queries, corpus, 7, postings_per_shard=6_000, postings_per_block=120
    )
    assert rows(result_df) == expected


def test_tiles_in_same_task_are_searched_independently(spark, monkeypatch):
    corpus = spark.createDataFrame(dense_vectors(200), SCHEMA)
    expected = rows(top_k(corpus, corpus, 3))
    monkeypatch.setattr("martwright.llm.top_k._MAX_TASKS", 3)
    assert rows(top_k(corpus, corpus, 3, 500, 500)) == expected


@pytest.mark.parametrize("make", [sparse_vectors, dense_vectors])
def test_pruning_keeps_exactly_the_rows_above_threshold(make):
    vectors = make(300)
    index = InvertedIndex(
        pa.table(list(map(list, zip(*vectors))), ["vec_id", "terms", "weights"])
    )
    for query in vectors[:40]:
        for threshold in (-100, -1, 0, 5, 20, 1_000):
            ids, scores = index.above(
                *(np.array(values, int) for values in query[1:]), threshold
            )
            scored = ((row[0], dot_product(query, row)) for row in vectors)
            assert list(zip(ids, scores)) == [
                pair for pair in scored if pair[1] > threshold
            ]


def test_handles_fewer_than_k_candidates_and_duplicate_rows(spark):
    corpus = spark.createDataFrame(
        2 * [(1, [0], [2]), (2, [0], [-3])] + [(3, [], [])], SCHEMA
    )
    actual = rows(top_k(corpus.filter("vec_id = 1"), corpus, 5))
    assert actual == [(1, 1, 3, 0), (1, 2, 2, -6), (1, 3, 2, -6)]


def test_large_weights_score_exactly_when_products_fit_int64(spark):
    corpus = spark.createDataFrame(
        [(1, [0], [3]), (2, [0], [2**55 + 1]), (3, [0], [-1])], SCHEMA
    )
    actual = rows(top_k(corpus.filter("vec_id = 1"), corpus, 5))
    assert actual == [(1, 1, 2, 3 * (2**55 + 1)), (1, 2, 3, -3)]


def test_score_overflow_raises(spark):
    corpus = spark.createDataFrame([(1, [0], [2**40]), (2, [0], [2**40])], SCHEMA)
    with pytest.raises(PythonException, match="overflow"):
        top_k(corpus, corpus, 1).collect()
