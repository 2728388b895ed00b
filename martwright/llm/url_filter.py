"""Allow or block URLs by rule, falling back to logistic regression when no rule matches.

Parsing, features, gradients and scores all use built-in SQL functions. Classification is a
projection with the rules and weights embedded as literals, so it needs no join or shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MOMENTUM = 0.9


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on the hashed character n-grams of host and path.

    A URL's feature vector has a 1 for each distinct hash bucket and a final 1 for the intercept,
    and is L2-normalised.
    """

    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        num_features: int = 1 << 14,
        iterations: int = 12,
        l2_penalty: float = 0.05,
        max_examples: int = 100_000,
    ) -> UrlClassifier:
        """Train on rows of ``url`` and ``blocked`` using gradient descent with Nesterov momentum.

        Each iteration is one aggregation over at most ``max_examples`` hash-sampled rows. A quarter
        of a feature's row count bounds the curvature along it, which determines its step size. Rows
        with nulls are ignored; if no rows remain, the classifier allows every URL.
        """
        sample = labelled.select("url", "blocked").dropna()
        sample = sample.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
        parsed = sample.select(
            extract_host("url"), extract_path("url"), F.col("blocked").cast("double")
        )
        features = _features(F.col("host"), F.col("path"), num_features).alias(
            "features"
        )
        examples = materialize(parsed.select(features, "blocked"), "urls").coalesce(1)

        weights = lookahead = [0.0] * (num_features + 1)
        for _ in range(iterations):
            error = cls(lookahead)._probability(F.col("features")) - F.col("blocked")
            gradients = (
                examples.withColumn("share", error / F.sqrt(F.size("features")))
                .select(F.explode("features").alias("slot"), "share")
                .groupBy("slot")
                .agg(F.sum("share"), F.count("*"))
            )
            prev_weights, weights = weights, list(lookahead)
            for slot, gradient, count in gradients.collect():
                weights[slot] -= (gradient + l2_penalty * lookahead[slot]) / (
                    count / 4 + l2_penalty
                )
            lookahead = [
                new + _MOMENTUM * (new - old) for new, old in zip(weights, prev_weights)
            ]
        return cls(weights)

    def block_probability(self, host: Column, path: Column) -> Column:
        features = _features(host, path, len(self.weights) - 1)
        # Bind the features to a lambda argument so they are evaluated once, not per reference.
        return F.transform(F.array(features), lambda x: self._probability(x))[0]

    def _probability(self, features: Column) -> Column:
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, i: acc + F.get(weights, i)
        )
        return 1 / (1 + F.exp(-total / F.sqrt(F.size(features))))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the URL is blocked if its probability exceeds ``threshold``. A ``url`` that is null or
    has no ``://`` is classified with an empty host and path. Null and duplicate ids are preserved,
    URLs may be any length, other columns are ignored, and empty input gives an empty result.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = (F.when(rule.fits(host, path), rule.name) for rule in sorted_rules)
    rule_verdicts = (
        F.when(F.col("rule") == rule.name, rule.verdict) for rule in sorted_rules
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.select("page_id", extract_host("url"), extract_path("url"))
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_probability", classifier.block_probability(host, path))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "block_probability")
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower()).alias("host")


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2).alias("path")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _features(host: Column, path: Column, num_features: int) -> Column:
    """Return a URL's distinct feature indices. An n-gram hashes differently in host and path."""

    def hash_ngrams(field: int, part: Column, size: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(field), ngram), F.lit(num_features)),
        )

    parts = enumerate([host, F.translate(path, _UPPER, _UPPER.lower())])
    indices = (
        hash_ngrams(field, part, size) for field, part in parts for size in NGRAM_SIZES
    )
    return F.array_distinct(F.concat(*indices, F.array(F.lit(num_features))))
