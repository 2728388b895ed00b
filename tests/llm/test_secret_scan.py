"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import chain_crf, jobs
from martwright.llm.secret_examples import generate_synthetic_examples
from martwright.llm.secret_scan import CRF_KIND, SecretTagger
from tests.comparing import sort_rows, rows
from tests.llm.corpora import generate_text, read_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(emissions, transitions, labels) -> float:
    transition_score = sum(transitions[a, b] for a, b in pairwise([0, *labels, 0]))
    return transition_score + emissions[np.arange(len(labels)), labels].sum()


@pytest.fixture(scope="module")
def tagger() -> SecretTagger:
    return SecretTagger.fit(
        generate_synthetic_examples(
            [generate_text(seed, 30) for seed in range(300)], 3_000
        )
    )


def find_tagged_substrings(tagger: SecretTagger, text: str) -> list[str]:
    return [
        text[start:end]
        for kind, start, end in tagger.find(pa.array([text]))[0]
        if kind == CRF_KIND
    ]


def test_preserves_regex_spans_and_does_not_flag_clean_text(spark, corpus):
    expected = []
    for doc_id, text, _ in read_rows(corpus):
        spans = base_spans(text or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
                bool(spans),
            )
        )
    actual = [
        (
            *row[:5],
            ",".join(s for s in row[5].split(",") if not s.startswith(CRF_KIND)),
            row[6] > 0,
        )
        for row in rows(jobs.document_secrets(spark, corpus))
    ]
    assert actual == sort_rows(expected)


@pytest.mark.parametrize(
    "text",
    [
        "😀é PassWord : 'abc.def' api_key=12345 APIKEY=123456",
        "token=token: abcdefgh",
        "to\u212aen=abcdefgh pa\u017f\u017fwd=abcdefgh secret\t=abcdefgh",
        f"AKIA{'A' * 15} xAKIAAKIA{'1' * 24}a {'f' * 23} {'f' * 24}",
    ],
)
def test_regex_edge_cases(tagger, text):
    assert [
        s for s in tagger.find(pa.array(["", text]))[1] if s[0] != CRF_KIND
    ] == base_spans(text)


def test_held_out_accuracy(tagger):
    examples = generate_synthetic_examples(
        [generate_text(seed, 30) for seed in range(500, 600)], 500, seed=1
    )
    spans = tagger.find(pa.array([example.text for example in examples]))
    predicted = {
        (row, *span[1:])
        for row, row_spans in enumerate(spans)
        for span in row_spans
        if span[0] == CRF_KIND
    }
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_context_and_shape_features_detect_secrets_missed_by_regex(tagger):
    value = "x7Kp2Qm9Lw4Zr8Tb3Vn6Yc1H"
    prefixed_token = "ghp_" + "a8Xk3Pq7Z" * 4
    assert find_tagged_substrings(
        tagger, f"é Authorization: Bearer {value} and so on"
    ) == [value]
    assert find_tagged_substrings(tagger, f"é request_id: {value} and so on") == []
    assert find_tagged_substrings(
        tagger, f"{generate_text(1, 20_000)} {prefixed_token}."
    ) == [prefixed_token]
    assert (
        find_tagged_substrings(tagger, "A password is a secret, and a token is a gift.")
        == []
    )
    assert (
        find_tagged_substrings(tagger, f"Licensed under CC BY-NC 4.0. {'Again ' * 40}")
        == []
    )


def test_redaction_masks_overlapping_spans_once(docs, tagger):
    docs_df = docs(enumerate([None, "", "clean", f"é token={'9f3a' * 10} and on"]))
    actual = rows(docs_df.select("doc_id", tagger.redact("text", "#")))
    assert actual == [(0, None), (1, ""), (2, "clean"), (3, "é # and on")]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    for _ in range(60):
        transitions, emissions = rng.normal(size=(3, 3)), rng.normal(size=(6, 3))
        emissions[:, 0] += rng.choice([0, 4], 6)
        paths = product(range(3), repeat=6)
        best_path = max(
            paths, key=lambda labels: path_score(emissions, transitions, labels)
        )
        assert (
            tuple(chain_crf.decode_sparse_labels(emissions, transitions)) == best_path
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    parameters = [rng.normal(size=(5, 3)), rng.normal(size=(3, 3))]
    offsets = np.array([0, 1, 5])
    labels = np.array([1, 0, 1, 2, 2])

    def loss() -> float:
        total = 0.0
        for start, end in pairwise(offsets):
            potentials = parameters[0][start:end], parameters[1]
            scores = [
                path_score(*potentials, path)
                for path in product(range(3), repeat=end - start)
            ]
            total += np.logaddexp.reduce(scores) - path_score(
                *potentials, labels[start:end]
            )
        return total

    gradients = chain_crf.compute_gradients(
        parameters[0], offsets, parameters[1], labels
    )
    for parameter, gradient in zip(parameters, gradients):
        for index in np.ndindex(parameter.shape):
            base_loss = loss()
            parameter[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
