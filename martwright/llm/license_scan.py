"""Detect licence notices using priority-ordered signature rules.

A rule's regex runs only on texts that contain its keyword, so most texts need just one pass over
their words. A detection contained in a longer one is suppressed ("CC BY" inside "CC BY-NC 4.0"),
and remaining overlaps are resolved in favour of the earlier rule. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martwright.llm.arrays import to_bytes_list
from martwright.llm.license_rules import RULES, LicenseRule
from martwright.llm.tasks import apply_vectorised, sanitize_text

_FINDINGS_SCHEMA = (
    "array<struct<label string, start long, end long, confidence double>>"
)
_RESULT_SCHEMA = (
    f"struct<n_words long, licenses {_FINDINGS_SCHEMA}, phrases {_FINDINGS_SCHEMA}>"
)

# Lower-case A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning word offsets ``[start, end)``."""

    rule: int
    start: int
    end: int


def scan_licenses(
    text: Column | str,
    phrases: Mapping[str, str] | None = None,
    rules: Sequence[LicenseRule] = RULES,
) -> Column:
    """Scan ``text`` and return a struct of ``n_words``, detected ``licenses`` and matched ``phrases``.

    ``phrases`` maps lower-case phrases to labels. Every occurrence is reported, independently of
    the licence rules. Both arrays hold ``label``, ``start``, ``end`` and ``confidence``, sorted by
    position. Positions are zero-based word offsets, with ``end`` exclusive. Texts are never
    truncated. A null or empty text yields zero words and no findings.
    """
    phrase_rules = [
        LicenseRule(label, phrase.split()[0], re.escape(phrase), 1.0)
        for phrase, label in (phrases or {}).items()
    ]
    license_index = RuleIndex(rules)
    phrase_index = RuleIndex(phrase_rules)
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def scan_text(text: bytes) -> tuple:
        words = tokenize_words(text)
        licenses = license_index.findings(resolve_overlaps(license_index.detect(words)))
        return len(words), licenses, phrase_index.findings(phrase_index.detect(words))

    return apply_vectorised(
        sanitize_text(text),
        lambda texts: pa.array(map(scan_text, to_bytes_list(texts)), result_type),
        _RESULT_SCHEMA,
    )


def tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class RuleIndex:
    """Rules indexed by keyword. Each regex is compiled lazily on first use."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._compiled: dict[int, re.Pattern] = {}
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            self._gated[rule.keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def detect(self, words: list[bytes]) -> Iterator[Detection]:
        """Yield all rule matches, including overlapping ones."""
        if keywords := self._keywords.intersection(words):
            text = b" ".join([b"", *words, b""])
            for rule_id in (
                rule_id for keyword in keywords for rule_id in self._gated[keyword]
            ):
                start = byte_offset = 0
                match = self._expression(rule_id).search(text)
                while match:
                    start = start + text.count(b" ", byte_offset, match.start())
                    byte_offset = match.start()
                    yield Detection(rule_id, start, start + match[0].count(b" "))
                    match = match.re.search(text, byte_offset + 1)

    def findings(
        self, detections: Iterable[Detection]
    ) -> list[tuple[str, int, int, float]]:
        sorted_spans = sorted(
            (start, end, rule_id) for rule_id, start, end in detections
        )
        matches = (
            (self._rules[rule_id], start, end) for start, end, rule_id in sorted_spans
        )
        return [
            (rule.label, *span, rule.confidence)
            for rule, *span in matches
            if rule.label
        ]

    def _expression(self, rule_id: int) -> re.Pattern:
        if rule_id not in self._compiled:
            self._compiled[rule_id] = re.compile(
                f" (?:{self._rules[rule_id].pattern})(?= )".encode()
            )
        return self._compiled[rule_id]


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop detections contained in longer ones, then resolve remaining overlaps by rule priority."""
    outermost, max_end = [], 0
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, d.rule)):
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end
    non_overlapping: list[Detection] = []
    covered_offsets: set[int] = set()
    for detection in sorted(outermost):
        if covered_offsets.isdisjoint(span := range(detection.start, detection.end)):
            non_overlapping.append(detection)
            covered_offsets.update(span)
    return non_overlapping
