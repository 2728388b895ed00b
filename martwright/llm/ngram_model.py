"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. The counts are stored as sorted
hash arrays, which workers memory-map, so scoring is one scan without a shuffle or a broadcast.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import hash_sequences, hash_values, split_words
from martwright.llm.hash_arrays import ShardedHashTable
from martwright.llm.ngram_counts import (
    BLOCK_SCHEMA,
    COLUMNS,
    COUNT,
    ONCE,
    TOTAL,
    build_count_tables,
    to_shard_blocks,
)
from martwright.llm.tasks import Batches, map_batches, slice_by_bytes, sanitize_text
from martwright.sources.folders import Folder
from martwright.sources.scratch import materialized, scratch_path

ENTRIES_PER_SHARD = 1_000_000
# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
UNIGRAM_SMOOTHING = 0.1

_METADATA_FILE = "model.json"
# Larger batches pre-aggregate better before a shuffle; smaller ones fit in the CPU cache.
_COUNTED_BYTES, _SCORED_BYTES = 4 << 20, 2 << 20
_END_TOKEN = " "
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = range(3)


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: references to its stored tables, plus discounts and corpus statistics."""

    vocabulary: ShardedHashTable
    tables: Sequence[ShardedHashTable]
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        entries_per_shard: int = ENTRIES_PER_SHARD,
    ) -> NgramModel:
        """Fit on the full ``text`` of every row; a null or empty text adds only the end token.

        The model is written to ``folder``, which must be accessible to all executors. It defaults
        to a scratch directory that lasts for the lifetime of the application. A model fitted on
        empty input assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        texts_df = docs.select(sanitize_text("text").alias("text"))
        folder = folder or scratch_path(spark, "ngram-model")
        vocabulary, num_tokens, vocab_size = _fit_vocabulary(
            texts_df, folder, entries_per_shard
        )
        tables = [
            ShardedHashTable.create(
                spark,
                f"{folder}/order-{n}",
                min(num_tokens, vocab_size**n) // entries_per_shard + 1,
                1 if n == order else len(COLUMNS),
            )
            for n in range(1, order + 1)
        ]

        def count_ngrams(batches: Batches) -> Batches:
            for batch in _split_batches(batches, _COUNTED_BYTES):
                encoded = _encode_texts(batch["text"], vocabulary, order)
                ids, positions = encoded.ids.take(encoded.codes), encoded.places
                words = [ids.take(positions - lag) for lag in reversed(range(order))]
                yield from to_shard_blocks(
                    tables[-1], words, {COUNT: np.ones(len(positions), bool)}
                )

        build_count_tables(tables, map_batches(texts_df, count_ngrams, BLOCK_SCHEMA))
        for table in tables:
            table.distribute(spark)
        model = cls(
            vocabulary,
            tables,
            *_compute_statistics(spark, tables),
            num_tokens,
            vocab_size,
        )
        Folder(spark, folder).add_text(
            _METADATA_FILE, json.dumps(asdict(model), indent=1)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model that :meth:`fit` wrote to ``folder``."""
        metadata = json.loads(Folder(spark, folder).read_text(_METADATA_FILE))
        tables = [
            ShardedHashTable(**t)
            for t in (metadata.pop("vocabulary"), *metadata.pop("tables"))
        ]
        for table in tables:
            table.distribute(spark)
        return cls(tables[0], tables[1:], **metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log probability and perplexity of each document.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``unigram_score``,
        ``score`` and ``perplexity`` for each input row.

        ``score`` is the log10 probability of the full, untruncated text including its end token;
        a null text is treated as empty. All out-of-vocabulary words map to one unknown token.
        ``unigram_score`` is the same measure under an additively smoothed unigram baseline. Null
        and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
        """

        def score_batches(batches: Batches) -> Batches:
            for batch in _split_batches(batches, _SCORED_BYTES):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"]} | self._score(batch["text"])
                )

        texts_df = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        schema = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
        perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
        return map_batches(texts_df, score_batches, schema).withColumn(
            "perplexity", perplexity
        )

    def _score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        ids, counts, codes, positions, offsets = _encode_texts(
            texts, self.vocabulary, len(self.tables)
        )
        token_codes = codes.take(positions)
        probabilities = self._probabilities(ids, codes).take(positions)
        smoothed_total = self.tokens + UNIGRAM_SMOOTHING * (self.distinct_tokens + 1)
        unigram_log_probs = np.log10((counts + UNIGRAM_SMOOTHING) / smoothed_total)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0).take(token_codes), offsets[:-1], dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(
                unigram_log_probs.take(token_codes), offsets[:-1]
            ),
            "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
        }

    def _probabilities(self, ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the interpolated probability of each token in ``ids[codes]``.

        Starting from the uniform distribution, each order combines its discounted count with the
        lower-order estimate. Unigrams have no context, so each entry of ``ids`` is looked up once.
        """
        probability = np.full(len(ids), 1 / (self.distinct_tokens + 1))
        rows, row_indices = np.array([self.empty_context]), np.zeros(1, int)
        for order, (table, discounts) in enumerate(zip(self.tables, self.discounts), 1):
            # A token's context is the (n-1)-gram ending at the previous position.
            context_indices = np.roll(row_indices, 1)
            total = np.maximum(rows[:, TOTAL], 1)
            backoff_mass = sum(
                discount * rows[:, ONCE + k] for k, discount in enumerate(discounts)
            )
            probability *= np.where(rows[:, TOTAL] > 0, backoff_mass, 1).take(
                context_indices
            )

            words = (np.roll(ids, lag) for lag in reversed(range(order)))
            rows, row_indices = table.lookup(hash_sequences(words))
            count = rows[:, COUNT].astype(int)
            probability += (
                count - np.take([0.0, *discounts], count, mode="clip")
            ).take(row_indices)
            probability /= total.take(context_indices)
            if order == 1:
                ids, row_indices, probability = (
                    array.take(codes) for array in (ids, row_indices, probability)
                )
        return probability


def estimate_discounts(with_count: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from n-gram counts of counts."""
    n = [with_count.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    base_discount = n[1] / (n[1] + 2 * n[2])
    discounts = [k - (k + 1) * base_discount * n[k + 1] / n[k] for k in (1, 2, 3)]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _EncodedTexts(NamedTuple):
    ids: (
        np.ndarray
    )  # vocabulary ids of the distinct tokens, followed by the start token's id
    counts: np.ndarray  # training counts of the distinct tokens
    codes: (
        np.ndarray
    )  # all tokens as indices into ``ids``, with start padding before each text
    places: np.ndarray  # position of each non-padding token in ``codes``
    bounds: np.ndarray  # token offsets of each text, excluding padding


def _split_batches(batches: Batches, target_bytes: int) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], target_bytes)
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and each text's offsets."""
    distinct_words, codes, offsets = split_words(texts)
    hashes = np.append(hash_values(distinct_words), hash_values(pa.array([_END_TOKEN])))
    return (
        hashes,
        np.insert(codes, offsets[1:], len(distinct_words)),
        offsets + np.arange(len(offsets)),
    )


def _encode_texts(
    texts: pa.Array, vocabulary: ShardedHashTable, order: int
) -> _EncodedTexts:
    hashes, codes, offsets = _tokens(texts)
    rows, row_indices = vocabulary.lookup(hashes)
    ids, counts = (column.take(row_indices) for column in rows.T)
    start_code = len(ids)
    ids = np.insert(ids, start_code, _START_ID)
    codes = np.insert(codes, np.repeat(offsets[:-1], order - 1), start_code).astype(
        np.intp
    )
    return _EncodedTexts(
        ids, counts, codes, np.flatnonzero(codes != start_code), offsets
    )


def _fit_vocabulary(
    texts_df: DataFrame, folder: str, shard_size: int
) -> tuple[ShardedHashTable, int, int]:
    """Return a table of token ids and counts, the total token count and the vocabulary size.

    Each shard assigns ids in descending order of count. This gives frequent tokens small ids,
    which compress well, without a global sort.
    """

    def count_tokens(batches: Batches) -> Batches:
        for batch in _split_batches(batches, _COUNTED_BYTES):
            hashes, codes, _ = _tokens(batch["text"])
            counts = np.bincount(codes)
            yield pa.record_batch({"hash": hashes.view(np.int64), "n": counts}).filter(
                counts > 0
            )

    def write_shard(batches: Batches) -> Batches:
        shard_rows = pa.Table.from_batches(batches)
        shard = shard_rows["shard"][0].as_py()
        shard_rows = shard_rows.drop_null()
        hashes = shard_rows["hash"].to_numpy().view(np.uint64)
        counts = shard_rows["n"].to_numpy()[np.argsort(hashes)]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        table.write(
            shard,
            np.sort(hashes),
            [_FIRST_WORD_ID + shard + table.shards * ranks, counts],
        )
        yield from ()

    spark = texts_df.sparkSession
    partial_counts_df = map_batches(texts_df, count_tokens, "hash long, n long")
    with materialized(
        partial_counts_df.groupBy("hash").agg(F.sum("n").alias("n")), "words"
    ) as counts_df:
        [[num_tokens, vocab_size]] = counts_df.agg(F.sum("n"), F.count("*")).collect()
        table = ShardedHashTable.create(
            spark, f"{folder}/words", vocab_size // shard_size + 1, 2, 8
        )
        all_shards_df = spark.range(0, table.shards, 1, 1).selectExpr(
            "null", "null", "int(id)"
        )
        sharded_df = counts_df.withColumn("shard", table.shard_column("hash")).union(
            all_shards_df
        )
        write_df = map_batches(
            sharded_df.repartitionById(table.shards, "shard"), write_shard, "shard int"
        )
        write_df.write.format("noop").mode("append").save()
    table.distribute(spark)
    return table, num_tokens or 0, vocab_size


def _compute_statistics(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> tuple[list, list[int]]:
    """Return the discounts for each order and the count table row for the empty context."""
    count_cap = 5

    def read_count_histograms(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order, table in enumerate(tables, 1):
                if shard < table.shards:
                    _, _, codes, rows = table.shard(shard)
                    counts = rows[:, COUNT].astype(np.int64)
                    num_ngrams = np.bincount(codes)
                    yield pa.record_batch(
                        {
                            "order": np.full(len(rows), order),
                            "count": counts,
                            "grams": num_ngrams,
                        }
                    )

    num_shards = max(table.shards for table in tables)
    shard_ids_df = spark.range(0, num_shards, 1, math.ceil(num_shards / 16))
    histogram = (
        map_batches(
            shard_ids_df, read_count_histograms, "order long, count long, grams long"
        )
        .filter("count > 0")
        .groupBy("order", F.least("count", F.lit(count_cap)))
        .agg(F.sum("grams"), F.sum(F.col("grams") * F.col("count")))
        .collect()
    )
    counts_of_counts = [
        {count: num_ngrams for order, count, num_ngrams, _ in histogram if order == n}
        for n in range(1, len(tables) + 1)
    ]
    once, twice, *more = (
        counts_of_counts[0].get(count, 0) for count in range(1, count_cap + 1)
    )
    total = sum(total for order, _, _, total in histogram if order == 1)
    return list(map(estimate_discounts, counts_of_counts)), [
        0,
        total,
        once,
        twice,
        sum(more),
    ]
