"""Small test corpora. All texts, URLs and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, added to inputs to catch name collisions.
COLLIDING_COLUMNS = "row text_hash kept score label name note n ids start bucket host rule terms".split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or ing".split(),
    "de": "sch ein ich und ver ge keit ung zu über ä ß pf au".split(),
    "fr": "eau é è ou oi ment que aux eux ç elle tion ier le".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "WORD ",
    "Two words",
    "two\n\nWORDS",
    "12345 ... 67890",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße",
    "no\u00a0break\u2003 em  \u3000 wide\x85 next\x1c\x00 nul",
    "漢字かな 😀👩‍👩‍👧 mixed",
    "it's <|endoftext|> they'll  'VE",
    "x" * 5_000,
    "again and " * 3_000,
]


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text[, lang])`` tuples."""
    rows = [(*row, "en")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([row[2] for row in rows], pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    return _with_colliding_columns(pa.table(columns))


def edge_case_rows() -> list[tuple]:
    """Return rows covering duplicates, edge-case and very long texts, and null and duplicate IDs."""
    rows = [
        (i, generate_text(i, 30 + i, lang), lang)
        for i, lang in enumerate(20 * [*_SYLLABLES])
    ]
    rows += [(100 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    long_text = generate_text(1, 40_000)
    rows += [
        (200, long_text),
        (201, f"{long_text} end"),
        (202, long_text.replace(" ", " \n")),
    ]
    rows += [
        (-5, rows[3][1]),
        (2**62, replace_random_words(rows[57][1], 1, 0)),
        rows[7],
        rows[7],
    ]
    rows += [
        (None, generate_text(300)),
        (None, generate_text(301)),
        (None, rows[9][1]),
        (12, generate_text(302)),
    ]
    rows += [
        (
            300,
            f'{generate_text(303)} é token = "{"9f3a" * 10}" {generate_text(304)} AKIA{"Q7ZX" * 4}',
        ),
        (
            301,
            f"{generate_text(305)}\nLicensed under CC BY-NC 4.0, or the MIT License. cc by cc by",
        ),
    ]
    return [(*row, "en")[:3] for row in rows]


EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "https://WWW.Example.NET/en/1?a=://b#c",
    "https://example.net/EN/1",
    "https://myexample.net/en/1",
    "https://a.b.example.com/de/#x",
    "https://example.com?/de/",
    "https://example.org:8080/fr/1",
    "ftp://É.example.org/fr/é\n2",
    "https://dotnet/x",
    "http://cheap-casino.example.org/fr/1",
    f"https://example.com/{'long/' * 4_000}",
]


def edge_case_vectors() -> list[tuple]:
    rng = random.Random(0)
    rows = [(vec_id, [rng.gauss(0, 0.2) for _ in range(8)]) for vec_id in range(1, 140)]
    rows += [(vec_id, rows[49][1]) for vec_id in range(140, 149)]
    rows += [
        (0, [0.0] * 8),
        (-50, [-0.3] * 3),
        (150, None),
        (200, [0.1, None]),
        (250, []),
    ]
    return [*rows, (300, [float("nan")]), (301, [float("-inf")]), (None, [0.9] * 8)]


def write_corpus(folder: Path, rows=(), urls=(), vectors=()) -> str:
    pages = pa.table(
        {
            "page_id": pa.array(range(len(urls)), pa.int64()),
            "url": pa.array(urls, pa.string()),
        }
    )
    embeddings = pa.table(
        {
            "vec_id": pa.array([row[0] for row in vectors], pa.int64()),
            "embedding": pa.array([row[1] for row in vectors], pa.list_(pa.float32())),
        }
    )
    pq.write_table(documents(rows), folder / "documents.parquet")
    pq.write_table(_with_colliding_columns(pages), folder / "pages.parquet")
    pq.write_table(_with_colliding_columns(embeddings), folder / "embeddings.parquet")
    return str(folder)


def read_rows(folder: str) -> list[tuple]:
    table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def _with_colliding_columns(table: pa.Table) -> pa.Table:
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table
