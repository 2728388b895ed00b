from __future__ import annotations

from collections import Counter
from zlib import crc32

import pytest

from martwright.llm import jobs, languages
from martwright.llm.languages import LanguageProfiles, count_ngrams
from tests.comparing import sort_rows, rows
from tests.llm.corpora import COLLIDING_COLUMNS, generate_text, read_rows


def ngrams(text: str | None) -> Counter:
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "").split()
    counts = Counter(
        f" {word} "[i : i + size]
        for word in words
        for size in (1, 2, 3)
        for i in range(len(word) + 3 - size)
    )
    del counts[" "]
    return counts


def ranks(counts: Counter, top_k: int) -> dict[str, int]:
    ranked = sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))
    return {gram: rank for rank, gram in enumerate(ranked[:top_k])}


def brute_force(input_rows: list[tuple]):
    def is_held_out(doc_id):
        return None if doc_id is None else crc32(str(doc_id).encode()) % 5 == 0

    counts_by_lang: dict[str, Counter] = {}
    for doc_id, text, lang in input_rows:
        if lang and is_held_out(doc_id) is False:
            counts_by_lang.setdefault(lang, Counter()).update(ngrams(text))
    profiles = {lang: ranks(counts, 1000) for lang, counts in counts_by_lang.items()}
    for doc_id, text, _ in input_rows:
        doc_profile, lang, score = ranks(ngrams(text), 300), "und", 0.0
        if doc_profile:
            distance, lang = min(
                (
                    sum(
                        abs(p[g] - rank) if g in p else 1000
                        for g, rank in doc_profile.items()
                    ),
                    lang,
                )
                for lang, p in profiles.items()
            )
            score = 1 - distance / (1000 * len(doc_profile))
        yield doc_id, is_held_out(doc_id), lang, score


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_predictions_match_reference_out_of_place_distance(spark, request, name):
    corpus = request.getfixturevalue(name)
    assert rows(jobs.document_languages(spark, corpus)) == sort_rows(
        brute_force(read_rows(corpus))
    )


def test_held_out_accuracy(spark, sample_corpus):
    true_langs = {doc_id: lang for doc_id, _, lang in read_rows(sample_corpus)}
    predictions = rows(jobs.document_languages(spark, sample_corpus).filter("held_out"))
    assert (
        sum(true_langs[doc_id] == lang for doc_id, _, lang, _ in predictions)
        >= 0.97 * len(predictions)
        > 100
    )


def test_chunked_ngram_counts_match_single_pass(monkeypatch):
    text = f"{generate_text(1, 50)} {generate_text(2, 500, 'fr')}"
    expected = count_ngrams(text)
    monkeypatch.setattr(languages, "_CHARACTERS_PER_STEP", 7)
    assert [part.tolist() for part in count_ngrams(text)] == [
        part.tolist() for part in expected
    ]


def test_only_unrecognisable_texts_are_rejected(docs):
    labelled = [
        (i, generate_text(i, lang=lang), lang)
        for i, lang in enumerate(30 * ["en", "de"])
    ]
    df = docs(enumerate([generate_text(99), "the", "Это другой язык", "123", "", None]))
    recognised_df = LanguageProfiles.fit(
        docs(labelled), max_examples=10
    ).keep_recognised(df)
    assert rows(recognised_df, "doc_id", *COLLIDING_COLUMNS) == [
        (0, *COLLIDING_COLUMNS),
        (1, *COLLIDING_COLUMNS),
    ]
    empty_profiles = LanguageProfiles.fit(docs([]))
    assert rows(empty_profiles.keep_recognised(df), "doc_id") == [(0,), (1,), (2,)]
