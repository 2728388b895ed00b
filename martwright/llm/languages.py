"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams by descending frequency. The out-of-place distance from a document
to a language sums, over the document's profile, each n-gram's rank difference between the two
profiles. An n-gram missing from the language's profile incurs a penalty of the full profile size.

N-grams have one to three characters. They are extracted from lowercased words padded with a space
on each side. Any non-letter character is a word separator.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import find_run_starts
from martwright.llm.tasks import (
    Batches,
    map_batches,
    slice_by_bytes,
    apply_vectorised,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Each n-gram is packed into one integer, using this many bits per code point.
_CODE_BITS = 21
_SPACE = ord(" ")
_CHARACTERS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier that stores each language's top n-grams, ranked by frequency."""

    profiles: Mapping[str, Sequence[int]]
    profile_size: int = 1_000
    document_size: int = 300

    @classmethod
    def fit(
        cls, docs: DataFrame, profile_size: int = 1_000, max_examples: int = 20_000
    ) -> LanguageProfiles:
        """Build a profile for each ``lang`` by counting n-grams in Spark.

        Rows with a null ``lang`` or no letters contribute no n-grams. A language with more than
        ``max_examples`` documents is downsampled by hash to about that many. Sampled texts are
        used in full.
        """
        labelled = docs.filter(F.isnotnull("lang"))
        doc_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} values of lang")
        if not doc_counts:
            return cls({}, profile_size)
        doc_count = F.create_map(
            *(F.lit(value) for row in doc_counts for value in row)
        )[F.col("lang")]
        examples = labelled.filter(
            F.pmod(F.xxhash64("doc_id", "text"), doc_count) < max_examples
        )
        examples = examples.select("lang", sanitize_text("text").alias("text"))

        frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        ranked = (
            map_batches(examples, _count_by_language, "lang string, gram long, n long")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .select("lang", F.row_number().over(frequency_window).alias("rank"), "gram")
            .filter(F.col("rank") <= profile_size)
        )
        profiles: dict[str, list[int]] = {}
        for language, _, ngram in sorted(ranked.collect()):
            profiles.setdefault(language, []).append(ngram)
        return cls(profiles, profile_size)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the closest ``lang`` for the full text and a ``score`` from 0 to 1.

        The score is ``1 - distance / max_distance``, so it is 0 if the text shares no n-gram with
        any profile. Text that is null or has no letters gets ``und`` with score 0, as does all
        text if the model has no profiles. N-gram frequency ties are broken by length, then code
        points; distance ties are broken by language name, ascending.
        """
        return apply_vectorised(
            sanitize_text(text), self._nearest, "struct<lang string, score double>"
        )

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.05) -> DataFrame:
        """Filter to rows whose ``text`` scores above ``min_score``, preserving all columns.

        The default threshold rejects texts with no letters or in a script that no profile uses.
        If the model has no profiles to score against, only texts with no letters are dropped.
        """
        if not self.profiles:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        return docs.filter(self.predict("text")["score"] > min_score)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        languages = sorted(self.profiles)
        vocabulary, ranks = self._rank_table(languages)
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for row, text in enumerate(texts.to_pylist() if languages else []):
            ngrams, counts = count_ngrams(text)
            if len(ngrams):
                profile = ngrams[
                    np.argsort(-counts, kind="stable")[: self.document_size]
                ]
                indices = np.searchsorted(vocabulary, profile)
                language_ranks = ranks[
                    np.where(vocabulary[indices] == profile, indices, -1)
                ]
                rank_diffs = np.abs(language_ranks - np.arange(len(profile))[:, None])
                distances = np.minimum(rank_diffs, self.profile_size).sum(axis=0)
                predictions[row] = languages[distances.argmin()]
                scores[row] = 1 - distances.min() / (self.profile_size * len(profile))
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )

    def _rank_table(self, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Build a sorted vocabulary and per-language ranks. The last row is for unknown n-grams."""
        sentinel = np.iinfo(np.int64).max
        vocabulary = np.unique(np.concatenate([*self.profiles.values(), [sentinel]]))
        ranks = np.full(
            (len(vocabulary), len(languages)),
            self.profile_size + self.document_size,
            "i4",
        )
        for column, language in enumerate(languages):
            profile = self.profiles[language]
            ranks[np.searchsorted(vocabulary, profile), column] = np.arange(
                len(profile)
            )
        return vocabulary, ranks


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    code_points = _build_lowercase_table()[
        np.frombuffer(f" {text}  ".encode("utf-32-le"), np.uint32)
    ]
    chunk_counts = [
        _count_chunk_ngrams(
            code_points[start : start + _CHARACTERS_PER_STEP + 2].astype(np.int64)
        )
        for start in range(0, len(code_points) - 2, _CHARACTERS_PER_STEP)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_chunk_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that begin before the last two characters."""
    is_letter = code_points != _SPACE
    unigrams = code_points[:-2]
    bigrams = unigrams << _CODE_BITS | code_points[1:-1]
    trigrams = bigrams << _CODE_BITS | code_points[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    ngrams = np.concatenate(
        [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            trigrams[second_is_letter],
        ]
    )
    ngrams.sort()
    starts = find_run_starts(ngrams)
    return ngrams[starts], np.diff(starts, append=len(ngrams))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters), "u4"
    )


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            grouped = (
                pa.table(batch[row_slice])
                .group_by("lang", False)
                .aggregate([("text", "list")])
            )
            for group in grouped.to_pylist():
                ngrams, counts = count_ngrams(" ".join(group["text_list"]))
                language = pa.repeat(group["lang"], len(ngrams))
                yield pa.record_batch({"lang": language, "gram": ngrams, "n": counts})
