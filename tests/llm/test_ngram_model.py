from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest

from martwright.llm import jobs
from martwright.llm.arrays import sort_hashes
from martwright.llm.hash_arrays import ShardedHashTable
from martwright.llm.ngram_model import (
    FALLBACK_DISCOUNTS,
    NgramModel,
    estimate_discounts,
)
from tests.comparing import final_plan, sort_rows, rows
from tests.llm.corpora import generate_text, read_rows

START, END = "<s>", "</s>"


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = {order: Counter(gram for text in texts for gram in self.ngrams(text))}
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(gram[1:] for gram in counts[n + 1])
        self.words = [word for [word] in counts[1]]
        self.kept = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for gram_counts in counts.values():
            discounts = estimate_discounts(Counter(gram_counts.values()))
            for gram, count in gram_counts.items():
                self.kept[gram] = count - discounts[min(count, 3) - 1]
                self.totals[gram[:-1]] += count
                self.freed[gram[:-1]] += count - self.kept[gram]

    def ngrams(self, text: str | None):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[i:] for i in range(self.order)))

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(gram[1:])
        total = self.totals[gram[:-1]]
        return (
            (self.kept.get(gram, 0) + self.freed[gram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(gram)) for gram in self.ngrams(text))


def test_scores_match_reference_model(spark, corpus):
    input_rows = [
        (
            doc_id,
            None if doc_id is None else crc32(str(doc_id).encode()) % 10 == 0,
            text,
        )
        for doc_id, text, _ in read_rows(corpus)
    ]
    training = [text for _, held_out, text in input_rows if held_out is False]
    model = ReferenceKneserNey(training, 3)
    counts = Counter(t for x in training for t in tokens(x))
    total, expected = counts.total(), []
    for doc_id, held_out, text in input_rows:
        token_counts = [counts[token] for token in tokens(text)]
        unigram_score = sum(
            log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in token_counts
        )
        num_in_vocab = sum(map(bool, token_counts))
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                num_in_vocab,
                total,
                unigram_score,
                model.score(text),
            )
        )
    actual = rows(jobs.document_likelihoods(spark, corpus))
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row[:5] == expected_row[:5] and row[5:7] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 4])
def test_reloaded_sharded_model_matches_reference(spark, docs, target, order):
    training = [generate_text(seed, 40) for seed in range(60)] + 30 * [
        "the same the same the end"
    ]
    NgramModel.fit(
        docs(enumerate(training)).repartition(3), order, target, entries_per_shard=400
    )
    model = NgramModel.load(spark, target)
    reference = ReferenceKneserNey(training, order)
    texts = [*training[:2], generate_text(99), "unheard of", ""]
    scored = model.score(docs(enumerate(texts)))
    assert model.tables[-1].shards > 1 and "Exchange" not in final_plan(scored)
    assert [row[4] for row in rows(scored)] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_text(seed) for seed in range(40)], 3)
    for *context, _ in [
        *list(model.ngrams(generate_text(1)))[:4],
        ("never", "seen", END),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_discount_estimation_and_fallback():
    assert estimate_discounts({1: 600, 2: 200, 3: 100, 4: 50}) == pytest.approx(
        [0.6, 1.1, 1.8]
    )
    assert estimate_discounts({1: 5, 2: 1}) == FALLBACK_DISCOUNTS
    assert estimate_discounts({1: 50, 2: 1, 3: 40, 4: 1}) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    ("entries", "key_bytes"), [(0, 4), (2, 4), (50_000, 4), (5_000, 8)]
)
def test_hash_table_round_trips_and_shard_writes_are_idempotent(
    spark, target, entries, key_bytes
):
    rng = np.random.default_rng(0)
    table = ShardedHashTable.create(spark, target, 5, 2, key_bytes)
    hashes = rng.integers(0, 2**64, entries + 1_000, np.uint64)
    hashes[:2] = 0, 2**64 - 1
    hashes[:entries].sort()
    columns = np.array([rng.integers(1, 4, entries), rng.integers(0, 2**40, entries)])
    indices_by_shard = dict(table.by_shard(hashes[:entries]))
    for shard in [*range(5), 0]:
        indices = indices_by_shard.get(shard, [])
        table.write(shard, hashes[indices], columns[:, indices])
    actual = np.take(*table.lookup(hashes), axis=0)
    assert (actual[:entries] == columns.T).all() and not actual[entries:].any()


def test_hash_table_fetches_shards_from_unmounted_storage(spark, target, monkeypatch):
    monkeypatch.setattr(ShardedHashTable, "_mounted_path", None)
    table = ShardedHashTable.create(spark, target, 1, 1)
    hashes = np.array([5 << 40, 9 << 40], np.uint64)
    table.write(0, hashes, [np.array([7, 8])])
    table.distribute(spark)
    assert table.lookup(hashes)[0].tolist() == [[7], [8]]


@pytest.mark.parametrize(
    ("count", "limit"), [(0, 1), (5_000, 2**64), (5_000, 2**20), (5_000, 9)]
)
def test_hashes_are_sorted_even_if_they_differ_only_in_low_bits(count, limit):
    hashes = np.random.default_rng(0).integers(0, limit, count, np.uint64)
    sorted_hashes, order = sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(hashes) == hashes[order].tolist()
    assert sorted(order) == list(range(count))
