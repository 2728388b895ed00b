from __future__ import annotations

import re

import pytest

from martwright.llm import jobs
from martwright.llm.url_examples import build_seed_labels
from martwright.llm.url_filter import UrlClassifier, classify_urls
from tests.comparing import final_plan, sort_rows, rows

# Synthetic host names that do not appear in the seed labels.
SPAM_NAMES = [
    "casino-jackpot",
    "cheap-viagra",
    "free-xxx-cams",
    "pills-discount",
    "spam-backlinks",
]
BENIGN_NAMES = [
    "science-museum",
    "town-library",
    "cooking-notes",
    "railway-history",
    "quixotic",
]


@pytest.fixture(scope="module")
def classifier(spark) -> UrlClassifier:
    return UrlClassifier.fit(build_seed_labels(spark))


def expected_rule_match(page_id: int | None, url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = re.sub(
        "[A-Z]", lambda letter: letter[0].lower(), host_and_path.split("/")[0]
    )
    path = host_and_path[len(host) :]
    matches = [
        (rule.name, rule.verdict)
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def test_applies_longest_matching_rule_with_classifier_fallback(
    spark, corpus, classifier
):
    pages = jobs.read_table(spark, corpus, "pages")
    classified_df = classify_urls(pages, jobs.URL_RULES, classifier)
    expected_rows = sort_rows(
        expected_rule_match(*page) for page in rows(pages, "page_id", "url")
    )
    for (*actual, verdict, probability), (*expected, rule_verdict) in zip(
        rows(classified_df), expected_rows, strict=True
    ):
        assert actual == expected
        assert verdict == (rule_verdict or ("block" if probability > 0.5 else "allow"))
    assert not re.search("Exchange|Python|Arrow", final_plan(classified_df))


def test_classifies_unseen_hosts(frame, classifier):
    urls = [
        f"https://www.{name}.example.org/en/5" for name in SPAM_NAMES + BENIGN_NAMES
    ]
    classified_df = classify_urls(
        frame("page_id bigint, url string", *enumerate(urls)), [], classifier
    )
    assert [row[1] for row in rows(classified_df, "page_id", "verdict")] == 5 * [
        "block"
    ] + 5 * ["allow"]


def test_block_rate_is_low_for_pages_without_matching_rule(spark, sample_corpus):
    unmatched_df = jobs.url_verdicts(spark, sample_corpus).filter("rule is null")
    counts = dict(rows(unmatched_df.groupBy("verdict").count()))
    assert 0 < counts["block"] < 0.2 * counts["allow"]


def test_allows_all_urls_without_valid_training_labels(frame):
    labels_df = frame("url string, blocked boolean", (None, True), ("a://b", None))
    untrained = UrlClassifier.fit(labels_df)
    pages = frame("page_id bigint, url string", *2 * [(None, "a://b")])
    assert rows(classify_urls(pages, [], untrained)) == 2 * [
        (None, "b", "", None, "allow", 0.5)
    ]
