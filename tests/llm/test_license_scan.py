from __future__ import annotations

import re
from re import _parser

import pytest

from martwright.llm import jobs
from martwright.llm.__main__ import main
from martwright.llm.license_rules import RULES
from martwright.llm.license_scan import (
    Detection,
    RuleIndex,
    resolve_overlaps,
    scan_licenses,
    tokenize_words,
)
from tests.comparing import sort_rows, rows
from tests.llm.corpora import generate_text, read_rows

SIGNATURES = RuleIndex(RULES)


def labels(text: str) -> list[str]:
    return [
        f[0]
        for f in SIGNATURES.findings(
            resolve_overlaps(SIGNATURES.detect(tokenize_words(text.encode())))
        )
    ]


def phrase_summary(doc_id: int | None, text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = {
        i: label
        for phrase, label in (
            (p.split(), label) for p, label in jobs.LICENSE_PHRASES.items()
        )
        for i, word in enumerate(words)
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    }
    offset_range = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *offset_range,
        ",".join(sorted(set(matches.values()))),
    )


def enumerate_matches(parsed) -> list[str]:
    """List matches of a parsed regex: every alternative, with and without each optional part."""
    matches = [""]
    for opcode, value in parsed:
        if opcode.name == "LITERAL":
            options = [chr(value)]
        elif opcode.name == "IN":
            options = [
                chr(item) if item_op.name == "LITERAL" else "x"
                for item_op, item in value
            ]
        elif opcode.name == "BRANCH":
            options = [
                option for branch in value[1] for option in enumerate_matches(branch)
            ]
        else:
            options = enumerate_matches(value[2]) + [""] * (value[0] == 0)
        matches = [prefix + option for prefix in matches for option in options]
    return matches


def test_reports_all_phrase_matches_alongside_rule_labels(spark, corpus):
    actual = rows(jobs.document_licenses(spark, corpus))
    assert [row[:6] for row in actual] == sort_rows(
        phrase_summary(*r[:2]) for r in read_rows(corpus)
    )
    for *_, phrase_labels, all_labels, score in actual:
        assert set(filter(None, phrase_labels.split(","))) <= set(all_labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(all_labels)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("the GNU General Public License, version 3", ["gpl-3.0"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        (
            "# GNU General Public License as published by the Free Software Foundation; either\n"
            "# version 2 of the License, or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        ("BSD-3-Clause. All rights reserved.", ["bsd-3-clause", "proprietary"]),
        ("See https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("This is not licensed under the MIT License.", []),
        (
            "Alle Rechte vorbehalten. TOUS DROITS RÉSERVÉS",
            ["proprietary", "proprietary"],
        ),
        ("Submit licenses to the general; the Apache are a people.", []),
    ],
)
def test_most_specific_rule_takes_precedence(text, expected):
    assert labels(text) == expected


def test_keyword_prefilter_misses_no_match_and_every_rule_is_reachable():
    assert len(RULES) > 300
    for rule in RULES:
        matches = enumerate_matches(_parser.parse(rule.pattern))
        assert all(rule.keyword in match.split() for match in matches), rule
        assert any(
            labels(match) == [rule.label] * bool(rule.label) for match in matches
        ), rule


def test_overlaps_resolve_by_containment_then_priority():
    inner, outer, overlapping, disjoint = [(0, 2, 4), (5, 1, 6), (7, 5, 9), (9, 9, 10)]
    detections = [
        Detection(*values)
        for values in (disjoint, overlapping, outer, (6, 1, 6), inner)
    ]
    assert resolve_overlaps(detections) == [outer, disjoint]


def test_detects_notice_at_end_of_long_text(docs):
    text = f"{generate_text(1, 200_000)} MIT License"
    [[scan]] = docs([(1, text)]).select(scan_licenses("text")).collect()
    assert [tuple(finding) for finding in scan.licenses] == [
        ("mit", 200_000, 200_002, 0.75)
    ]


def test_cli_runs_license_scan(spark, odd_corpus, target):
    main(["document_licenses", "--source", odd_corpus, "--output", target], spark)
    detected_df = spark.read.parquet(target).filter("score > 0")
    assert rows(detected_df, "doc_id", "labels") == [(301, "cc-by,cc-by-nc-4.0,mit")]
