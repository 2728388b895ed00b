from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from martwright.llm import jobs, near_duplicates
from martwright.llm.near_duplicates import NearDuplicateDetector
from martwright.llm.shingle_sketches import (
    DIMENSIONS,
    CirculantMinHash,
    jaccard_upper_bounds,
    sketch,
)
from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    replace_random_words,
    generate_text,
    read_rows,
)


def shingles(text: str | None, size: int) -> set[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    return {
        " ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {""}


def brute_force(input_rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(row[1], shingle_size) for row in input_rows]
    groups = [{idx} for idx in range(len(input_rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    min_ids = [
        min({input_rows[idx][0] for idx in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(
        (row[0], len(s), m, row[0] == m)
        for row, s, m in zip(input_rows, shingle_sets, min_ids)
    )


def test_connected_components_match_brute_force(spark, corpus):
    assert rows(jobs.similar_documents(spark, corpus)) == brute_force(
        read_rows(corpus), 2
    )


def test_components_are_preserved_when_buckets_span_multiple_blocks(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 4)
    cluster_base = generate_text(1, 200)
    borderline_base = generate_text(2, 200)
    prefix = generate_text(3, 150)
    chain = [generate_text(4, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 4, 900 + step))
    texts = (
        [replace_random_words(cluster_base, 2, seed) for seed in range(80)]
        + 40 * [cluster_base]
        + chain
    )
    texts += [
        replace_random_words(borderline_base, 11 + seed % 4, 100 + seed)
        for seed in range(70)
    ]
    texts += [f"{prefix} {generate_text(200 + seed, 25)}" for seed in range(50)]
    input_rows = [(doc_id * 7919 % 1009, text) for doc_id, text in enumerate(texts)]
    assert rows(
        NearDuplicateDetector(words=2).components(docs(input_rows))
    ) == brute_force(input_rows, 2)


def test_deduplication_keeps_one_complete_row_with_inclusive_threshold(docs):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"x{i}" for i in range(104)]
    input_rows = [
        (1, words),
        (2, words[:84]),
        (3, other_words),
        (4, other_words[:83]),
        (5, []),
        (6, []),
    ]
    input_rows += [(1, words), (1, words[1:])]
    deduped_df = NearDuplicateDetector().drop(
        docs((doc_id, " ".join(text)) for doc_id, text in input_rows)
    )
    assert rows(deduped_df, "doc_id") == [(1,), (3,), (4,), (5,), (6,)]
    assert set(rows(deduped_df, *COLLIDING_COLUMNS)) == {tuple(COLLIDING_COLUMNS)}


def test_signature_holds_minimum_for_each_circular_shift():
    minhash = CirculantMinHash(12, seed=1)
    hashes = np.random.default_rng(0).integers(0, 2**63, 3_000).astype(np.uint64)
    permuted = minhash.first[hashes % np.uint64(DIMENSIONS)]
    expected = [np.roll(minhash.second, -shift)[permuted].min() for shift in range(12)]
    assert minhash.signature(hashes).tolist() == expected


def test_parity_bitmaps_prune_only_dissimilar_pairs():
    base = generate_text(5, 140).split()
    texts = [
        replace_random_words(" ".join(base[: 110 + seed % 30]), seed % 9, seed)
        for seed in range(90)
    ]
    texts.sort(key=lambda text: len(shingles(text, 2)))
    shingle_sets = [shingles(text, 2) for text in texts]
    sketches = sketch(pa.array(texts), 2, 2, 2, 0)
    pair_mask = np.tri(len(texts), k=-1, dtype=bool)
    sizes = sketches["n_shingles"].to_numpy()
    bitmaps = sketches["parity"].to_pylist()
    bounds = jaccard_upper_bounds(sizes, bitmaps, pair_mask, 80)
    jaccard = pair_mask * np.array(
        [[len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets]
    )
    assert len({len(bitmap) for bitmap in bitmaps}) > 1 and (jaccard >= 0.8).any()
    assert (bounds >= jaccard - 1e-6)[jaccard >= 0.8].all()
    assert not bounds[jaccard < 0.7].any()
