"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each vector is a row with a ``vec_id``, distinct ``terms`` and signed integer ``weights``. The
corpus is partitioned into shards and the queries into blocks, and each task searches one shard for
one block. Only each query's top k results per shard are shuffled for the final merge. Shards are
replicated per block and blocks per shard, so both are as large as comfortably fits in a task.

A task scans its shard in windows of ascending ids, each with its own postings and score bounds.
The current k-th best score is the pruning threshold: query terms whose combined upper bounds cannot
exceed it are *non-essential*. Only the postings of essential terms are traversed. The rest are
probed in descending order of upper bound, for the rows that could still exceed the threshold.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets, find_run_starts
from martwright.llm.tasks import prepare_executors

# Keep the first window small, because there is no pruning threshold yet.
FIRST_WINDOW, WINDOW_GROWTH = 512, 32
_MAX_SCORE = 1 << 61
# Above this limit, a task searches multiple (shard, block) pairs sequentially.
_MAX_TASKS = 1 << 17


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert each dense ``embedding`` to a vector where term i has weight floor(scale * x[i]).

    Drops rows whose id or embedding is null, or whose embedding contains null, NaN or infinity.
    Embeddings may differ in length; missing components are treated as 0.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(values, lambda _, i: i.cast("long")).alias("terms"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    postings_per_shard: int = 1 << 21,
    postings_per_block: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    All corpus rows except those with the query's id are candidates, even if they score 0 or less.
    Ties go to the smaller id. Duplicate corpus rows may each be returned. Identical queries are
    deduplicated, and different queries with the same id share a ranking. Other columns are ignored,
    and the result is empty if either input is. The job fails if a score could exceed 2^61.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    prepare_executors(spark)
    columns = ["vec_id", "terms", "weights"]
    queries = queries.select(*columns).dropna().distinct()
    corpus = corpus.select(*columns).dropna()
    num_blocks = _count_partitions(queries, postings_per_block)
    min_shards = math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(_count_partitions(corpus, postings_per_shard), min_shards)

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.hash(*columns), F.lit(num_partitions))

    def replicate(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    replicated = corpus.select(
        "*", F.lit(False), hash_partition(num_shards), replicate(num_blocks)
    ).union(
        queries.select(
            "*", F.lit(True), replicate(num_shards), hash_partition(num_blocks)
        )
    )
    shard_top_k = (
        replicated.toDF(*columns, "is_query", "shard", "block")
        .select(
            *columns,
            "is_query",
            (F.col("shard") * num_blocks + F.col("block")).alias("tile"),
        )
        .repartitionById(min(num_shards * num_blocks, _MAX_TASKS), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class InvertedIndex:
    """Inverted index for one window, mapping each term to its posting list of rows and weights."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["vec_id"].to_numpy()
        terms, weights, offsets = _flatten_vectors(vectors)
        order = np.argsort(terms, kind="stable")
        starts, weights = find_run_starts(terms[order]), weights[order]
        rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))[order]
        self._terms = np.append(terms[order[starts]], np.iinfo(np.int64).max)
        self._lists = [
            (rows[a:b], weights[a:b]) for a, b in pairwise([*starts, len(order)])
        ]
        self._highest = np.maximum.reduceat(weights, starts)
        self._lowest = np.minimum.reduceat(weights, starts)
        self._largest = np.abs(np.array([self._highest, self._lowest], float)).max(
            axis=0
        )

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of rows whose score for a query exceeds ``threshold``."""
        indices = np.searchsorted(self._terms, terms)
        indices, weights = (
            indices[self._terms[indices] == terms],
            weights[self._terms[indices] == terms],
        )
        if (np.abs(weights.astype(float)) * self._largest[indices]).sum() > _MAX_SCORE:
            raise OverflowError("weights this large could overflow a 64-bit score")
        bounds = np.maximum(
            weights * self._highest[indices], weights * self._lowest[indices]
        ).clip(min=0)
        order = np.argsort(bounds)
        postings = [self._lists[term] for term in indices[order]]
        weights = weights[order]
        # Upper bounds on the score contribution of the first 0, 1, 2, ... of these terms.
        cumulative_bounds = lengths_to_offsets(bounds[order])
        first_essential = np.searchsorted(cumulative_bounds[1:], threshold, "right")

        scores = np.zeros(len(self.ids), np.int64)
        for (rows, impacts), weight in zip(
            postings[first_essential:], weights[first_essential:]
        ):
            scores[slice(None) if self._is_full(rows) else rows] += weight * impacts
        candidates = np.flatnonzero(
            scores > threshold - cumulative_bounds[first_essential]
        )
        scores = scores[candidates]
        for term in reversed(range(first_essential)):
            if len(candidates) == 0:
                break
            rows, impacts = postings[term]
            if self._is_full(rows):
                scores += weights[term] * impacts.take(candidates)
            else:
                positions = rows[:-1].searchsorted(candidates)
                scores += (
                    weights[term] * impacts[positions] * (rows[positions] == candidates)
                )
            is_competitive = scores > threshold - cumulative_bounds[term]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return self.ids[candidates], scores

    def _is_full(self, rows: np.ndarray) -> bool:
        """Check whether postings cover every row (as with dense vectors) and so need no search."""
        return len(rows) == len(self.ids)


def _count_partitions(vectors: DataFrame, postings_per_partition: int) -> int:
    [[num_postings]] = vectors.agg(F.sum(F.size("terms") + 1)).collect()
    return (num_postings or 0) // postings_per_partition + 1


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    corpus = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    windows, num_indexed = [], 0
    while num_indexed < len(corpus):
        windows.append(
            InvertedIndex(
                corpus.slice(
                    num_indexed, max(FIRST_WINDOW, WINDOW_GROWTH * num_indexed)
                )
            )
        )
        num_indexed += len(windows[-1].ids)

    terms, weights, offsets = _flatten_vectors(queries)
    results = [np.zeros((3, 0), np.int64)]
    for query_id, (start, end) in zip(queries["vec_id"].to_pylist(), pairwise(offsets)):
        ids = scores = np.zeros(0, np.int64)
        for window in windows:
            # Ids are ascending, so a later row needs a strictly higher score to enter the top k.
            threshold = scores[-1] if len(scores) == k else -2 * _MAX_SCORE
            new_ids, new_scores = window.above(
                terms[start:end], weights[start:end], threshold
            )
            ids = np.append(ids, new_ids[new_ids != query_id])
            scores = np.append(scores, new_scores[new_ids != query_id])
            top_indices = np.lexsort([ids, -scores])[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        results.append(np.array([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of all terms and weights, and each vector's offsets into them."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    lengths = pc.list_value_length(vectors["terms"]).to_numpy()
    return terms, weights.astype(np.int64), lengths_to_offsets(lengths)
