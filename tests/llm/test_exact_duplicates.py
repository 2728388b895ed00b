from __future__ import annotations

from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from martwright.llm import exact_duplicates
from martwright.llm.exact_duplicates import (
    collapse_white_space,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import rows
from tests.llm.corpora import COLLIDING_COLUMNS


def test_groups_only_identical_texts_at_every_depth(docs):
    texts = [
        "".join(letters) for size in range(8) for letters in product("aé", repeat=size)
    ]
    texts += texts[::3]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text].append(doc_id)
    expected = [
        (i, g[0], len(g), i == g[0]) for i, g in enumerate(map(groups.get, texts))
    ]
    assert rows(find_exact_duplicates(docs(enumerate(texts)), block_size=3)) == expected


def test_hot_key_is_split_but_forms_one_duplicate_group(spark, monkeypatch):
    dfs_by_label = defaultdict(list)
    materialize = exact_duplicates.materialize

    def materialize_spy(df, label):
        assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
        dfs_by_label[label].append(materialize(df, label))
        return dfs_by_label[label][-1]

    monkeypatch.setattr(exact_duplicates, "materialize", materialize_spy)
    text_expr = "if(id % 3 = 0, 'the same old text', concat('the same', id)) as text"
    groups = find_exact_duplicates(
        spark.range(9_000).selectExpr("id as doc_id", text_expr), block_size=8
    )
    assert rows(groups.groupBy("group_size", "kept").count()) == [
        (1, True, 6_000),
        (3_000, False, 2_999),
        (3_000, True, 1),
    ]
    for level_df in dfs_by_label["names"]:
        assert level_df.groupBy("name").count().agg(F.max("count")).first()[0] < 2_000


def test_collapses_only_ascii_whitespace(docs):
    df = docs(enumerate([None, " a  b\tc \n\x0b\x0c\rd ", "a\u00a0b\x1c"]))
    actual = rows(df.select("doc_id", collapse_white_space("text")))
    assert actual == [(0, ""), (1, " a b c d "), (2, "a\u00a0b\x1c")]


def test_deduplication_keeps_one_complete_row_per_group(docs):
    input_rows = [
        (2, "a  b"),
        (1, "a\nb"),
        (1, "a b"),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (None, "c"),
    ]
    deduped_df = drop_exact_duplicates(
        docs([*input_rows, (None, "e"), (4, None), (5, "")])
    )
    actual = rows(deduped_df.select("doc_id", collapse_white_space("text")))
    assert actual == [(None, "e"), (1, "a b"), (3, "c"), (3, "d"), (4, "")]
    assert set(rows(deduped_df, *COLLIDING_COLUMNS)) == {tuple(COLLIDING_COLUMNS)}
