"""Compare each job's output with its reference SQL query, where one is defined."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.jobs import get_all_jobs
from tests.comparing import assert_matches_sql
from tests.statements import STATEMENTS

JOBS = get_all_jobs()


@pytest.fixture(scope="module", params=["sample_shop", "awkward_shop", "empty_shop"])
def comparisons(request, spark):
    """Run the selected jobs' comparisons on one shop concurrently, since small jobs mostly wait."""
    source = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.param in item.name
    ]

    def compare_job(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, source), STATEMENTS[name], source)

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(compare_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_reference_query_has_registered_job():
    assert set(STATEMENTS) <= set(JOBS)
