"""Compare each job that has a reference SQL query against it, on the columns the query returns."""

from __future__ import annotations

from pathlib import Path

import pytest

from martwright.llm import jobs
from tests.comparing import assert_matches_sql, run_sql

STATEMENTS = sorted(Path(jobs.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, corpus, empty_corpus, statement):
    sql = statement.read_text(encoding="utf-8")
    result = getattr(jobs, statement.stem)(spark, corpus)
    assert_matches_sql(
        result.select(run_sql(sql, empty_corpus).schema.names), sql, corpus
    )
