"""Detect and redact credentials.

Three regex patterns match the most obvious secrets. A linear-chain conditional random field (CRF)
detects others by assigning each token a BIO (begin, inside, outside) label, based on shape and word
features of the token and its neighbours and on the file type. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import chain_crf
from martwright.llm.arrays import flatten_bytes
from martwright.llm.chain_crf import OUTSIDE
from martwright.llm.secret_examples import Example, generate_synthetic_examples
from martwright.llm.secret_features import SPACE, CONTEXT_WINDOW, TokenBatch, tokenise
from martwright.llm.tasks import apply_vectorised, sanitize_text

BEGIN, INSIDE = 1, 2
CRF_KIND = "crf"
MIN_SECRET_LENGTH = 6

# Maps each kind to its regex and the minimum length of the capture group (the secret itself).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        MIN_SECRET_LENGTH,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = [*PATTERNS, CRF_KIND]

Span = tuple[str, int, int]

_PASSAGE_LENGTH = 200
_EXAMPLES_PER_STEP = 64
_FORCED_LABEL_SCORE = 100.0


class SecretTagger:
    """A CRF model with column functions for detecting and redacting secrets."""

    def __init__(self, features: np.ndarray, num_file_features: int):
        self._features = pd.Index(features)
        # The last row is reserved for unknown features and stays zero.
        self._weights = np.zeros(
            (len(features) + 1, len(CONTEXT_WINDOW), 3), np.float32
        )
        self._file_weights = np.zeros((2 * num_file_features, 3), np.float32)
        self.transitions = np.zeros((3, 3), np.float32)

    @classmethod
    def for_corpus(cls, docs: DataFrame, max_examples: int = 3_000) -> SecretTagger:
        """Fit on synthetic secrets in passages from up to ``max_examples`` hash-sampled texts."""
        text = sanitize_text("text")
        text_hash = F.xxhash64(text)
        start = (
            F.pmod(text_hash, F.greatest(F.length(text) - _PASSAGE_LENGTH, F.lit(1)))
            + 1
        )
        passage = F.substring(text, start.cast("int"), _PASSAGE_LENGTH)
        sample = docs.where(
            F.pmod(F.shiftright(text_hash, 16), F.lit(docs.count() + 1)) < max_examples
        )
        sample = (
            sample.select(text_hash.alias("draw"), passage).distinct().orderBy("draw")
        )
        clean_passages = [
            part
            for _, part in sample.take(max_examples)
            if not any(find_pattern_spans(part))
        ]
        return cls.fit(generate_synthetic_examples(clean_passages, max_examples))

    @classmethod
    def fit(
        cls, examples: Sequence[Example], epochs: int = 8, learning_rate: float = 0.3
    ) -> SecretTagger:
        """Train with AdaGrad to maximise the conditional likelihood of the example labels."""
        batches = [
            _label_tokens(examples[i : i + _EXAMPLES_PER_STEP])
            for i in range(0, len(examples), _EXAMPLES_PER_STEP)
        ]
        observed = np.concatenate(
            [tokens.features[tokens.types].ravel() for tokens, _ in batches]
        )
        features, counts = np.unique(observed, return_counts=True)
        tagger = cls(features[counts > 3], batches[0][0].file_features.shape[1])
        parameters = [tagger._weights, tagger._file_weights, tagger.transitions]
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for tokens, labels in batches * epochs:
            updates = zip(
                parameters, accumulators, tagger._gradients(tokens, labels), strict=True
            )
            for parameter, accumulator, gradient in updates:
                accumulator += gradient**2
                parameter -= learning_rate * gradient / np.sqrt(accumulator)
        return tagger

    def spans(self, text: Column | str) -> Column:
        """Return all secret spans in a text as an array of ``kind``, ``start`` and ``end`` structs.

        Offsets are zero-based code points, with an exclusive end. Spans are sorted by start, then
        in ``KINDS`` order; spans of different kinds may overlap. Null or empty text has no spans.
        """
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        return apply_vectorised(
            sanitize_text(text),
            lambda texts: pa.array(self.find(texts), pa.list_(span_type)),
            "array<struct<kind string, start long, end long>>",
        )

    def redact(self, text: Column | str, mask: str = "[REDACTED]") -> Column:
        """Replace each contiguous run of secrets with ``mask``. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            text_spans = zip(texts.to_pylist(), self.find(texts), strict=True)
            return pa.array(
                [_mask_spans(text, spans, mask) for text, spans in text_spans],
                pa.string(),
            )

        return F.when(
            F.isnotnull(text),
            apply_vectorised(sanitize_text(text), redact_batch, "string"),
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans for each text in a batch."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        any_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, any_pattern)
        ).to_pylist():
            spans_by_row[row] += find_pattern_spans(texts[row].as_py())
        for row, start, end in self._tagged_spans(texts):
            if end - start >= MIN_SECRET_LENGTH:
                spans_by_row[row].append((CRF_KIND, start, end))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def emissions(self, tokens: TokenBatch) -> np.ndarray:
        """Compute the emission score for each token and label."""
        type_scores = sum(
            self._weights.take(rows, axis=0) for rows in self._rows(tokens).T
        )
        type_scores[
            tokens.type_lengths == 0, CONTEXT_WINDOW.index(0), OUTSIDE
        ] += _FORCED_LABEL_SCORE
        # A key may span multiple lines, but a secret never continues after a space.
        type_scores[
            tokens.type_gaps == SPACE, CONTEXT_WINDOW.index(-1), INSIDE
        ] -= _FORCED_LABEL_SCORE
        file_scores = self._file_weights[tokens.file_features].sum(axis=1)
        scores = np.repeat(file_scores, np.diff(tokens.bounds), axis=0)
        for i, offset in enumerate(CONTEXT_WINDOW):
            scores += type_scores[:, i].take(np.roll(tokens.types, -offset), axis=0)
        return scores

    def _rows(self, tokens: TokenBatch) -> np.ndarray:
        return self._features.get_indexer(tokens.features.ravel()).reshape(
            tokens.features.shape
        )

    def _gradients(self, tokens: TokenBatch, labels: np.ndarray) -> list[np.ndarray]:
        emission_grads, transition_grads = chain_crf.compute_gradients(
            self.emissions(tokens), tokens.bounds, self.transitions, labels
        )
        context_grads = np.hstack(
            [np.roll(emission_grads, offset, axis=0) for offset in CONTEXT_WINDOW]
        )
        type_grads = _sum_by_group(tokens.types, context_grads, len(tokens.features))
        rows = self._rows(tokens)
        types, feature_cols = np.nonzero(rows >= 0)
        weight_grads = _sum_by_group(
            rows[types, feature_cols], type_grads[types], len(self._weights)
        )
        file_grads = np.zeros_like(self._file_weights)
        text_grads = np.add.reduceat(emission_grads, tokens.bounds[:-1])
        np.add.at(file_grads, tokens.file_features, text_grads[:, None])
        return [weight_grads.reshape(self._weights.shape), file_grads, transition_grads]

    def _tagged_spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        tokens = tokenise(texts)
        labels = chain_crf.decode_sparse_labels(
            self.emissions(tokens), self.transitions
        )
        tagged = np.flatnonzero(labels)
        first = tagged[(labels[tagged] == BEGIN) | (labels[tagged - 1] == OUTSIDE)]
        last = tagged[labels[tagged + 1] != INSIDE]
        rows = np.searchsorted(tokens.bounds, first, "right") - 1
        ends = tokens.starts[last] + tokens.type_lengths[tokens.types[last]]
        starts, ends = _byte_to_char_offsets(
            texts, rows, np.stack([tokens.starts[first], ends])
        ).tolist()
        return zip(rows.tolist(), starts, ends, strict=True)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches, unless the secret is too short."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span()


def _label_tokens(examples: Sequence[Example]) -> tuple[TokenBatch, np.ndarray]:
    texts = pa.array([example.text for example in examples], pa.string())
    tokens = tokenise(texts)
    non_empty = np.flatnonzero(tokens.type_lengths[tokens.types])
    labels = np.full(len(tokens.types), OUTSIDE)
    starts = tokens.starts[non_empty]
    for (text, spans), offset in zip(examples, flatten_bytes(texts)[1]):
        for span in spans:
            start, end = np.searchsorted(
                starts, [offset + len(text[:pos].encode()) for pos in span]
            )
            labels[non_empty[start:end]] = np.where(
                np.arange(start, end) == start, BEGIN, INSIDE
            )
    return tokens, labels


def _byte_to_char_offsets(
    texts: pa.Array, rows: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a batch to code point offsets within the given rows."""
    data, text_offsets = flatten_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, text_offsets[rows]
    )
    return byte_offsets - text_offsets[rows] - extra_bytes


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``rows`` by group id, returning ``num_groups`` rows."""
    width = rows.shape[1]
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, rows.ravel(), num_groups * width)
        .reshape(-1, width)
        .astype(np.float32)
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
