"""Tests for data quality checks and the publishing gates and run logs built on them."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from martwright.operators import checks, publishing
from martwright.operators.freshness import Freshness
from martwright.operators.publishing import ColumnSpec, SchemaContract
from martwright.operators.relational import get_distinct_values, diff_rows
from martwright.operators.rollups import DefinitionChangedError, Rollup
from martwright.operators.run_log import RunRecorder, log_runs
from martwright.operators.schemas import SchemaMismatch
from martwright.operators.suites import failure_table, run_checks, store_failures
from tests.comparing import rows
from tests.shops import SYNCED

SCHEMA = "id int, kind string, n int"

EXPECTED_FAILURES = [
    (checks.NotNull("t", "kind"), 2),
    (checks.Unique("t", "kind"), 1),
    (checks.Unique("t", "id"), 0),
    (checks.Positive("t", "n"), 2),
    (checks.Positive("t", "n", where="id > 1"), 1),
    (checks.AcceptedValues("t", "kind", ["b"], severity="warn"), 3),
    (checks.AcceptedValues("t", "kind", ["b"], limit=2), 2),
    (checks.AcceptedRange("t", "n", low=0, high=5), 2),
    (checks.AcceptedRange("t", "n", low=0, high=5, inclusive=False), 4),
    (checks.Holds("t", "kind", "kind rlike '^a'"), 1),
    (checks.Unique("t", "kind", within=["n"]), 0),
    (checks.Relationship("t", "n", "parent", "id"), 4),
    (checks.Reconciles("t", "n", "parent", "total", key="id", tolerance=1), 1),
    (
        checks.Custom(
            "t", "id", lambda df, parent: df.join(parent, "id"), others=["parent"]
        ),
        3,
    ),
]


@pytest.fixture
def datasets(frame):
    records = [
        (1, "a", -1),
        (2, "a", 0),
        (3, "a", 5),
        (4, "b", 6),
        (5, None, None),
        (6, None, 1),
    ]
    parent_df = frame("id bigint, total int", (1, 0), (2, 2), (3, None), (None, 0))
    return {"t": frame(SCHEMA, *records), "parent": parent_df}


def test_suite_reports_exact_violation_count_per_check(datasets):
    suite = [
        replace(check, label=f"{i:02}")
        for i, (check, _) in enumerate(EXPECTED_FAILURES)
    ]
    expected = [count for _, count in EXPECTED_FAILURES]
    report = rows(run_checks(datasets, suite), "check_name", "failures", "status")
    assert [row[1] for row in report] == expected
    assert [check.violations(datasets).count() for check in suite] == expected
    assert [row[2] for row in report[1:6]] == ["fail", "pass", "fail", "fail", "warn"]


def test_stored_failures_are_cleared_when_check_passes(spark, datasets, target):
    check = checks.NotNull("t", "n", store_failures=True)
    store_failures(datasets, [check], target)
    assert rows(failure_table(spark, target, check).read()) == [(5, None, None)]
    store_failures({"t": datasets["t"].dropna()}, [check], target)
    assert failure_table(spark, target, check).read().isEmpty()


def test_publishes_only_when_no_check_fails(datasets, new_table):
    table = new_table()
    suite = [checks.NotNull("t", "n"), checks.Unique("t", "kind", severity="warn")]
    publishing.publish_checked(table, "t", {"t": datasets["t"].dropna()}, suite)
    with pytest.raises(publishing.ChecksFailedError, match="n not_null: 1"):
        publishing.publish_checked(table, "t", datasets, suite)
    assert table.read().count() == 4


def test_schema_contract_enforces_schema_and_stores_descriptions(frame, new_table):
    contract = SchemaContract(
        [ColumnSpec("id", "int", "The key.", required=True)], "Things."
    )
    contract.publish(new_table(), frame("id int", (1,)))
    with pytest.raises(publishing.NullViolationError):
        contract.publish(new_table(), frame("id int", (2,), (None,)))
    unreadable_df = frame("n int", (1,)).withColumn(
        "id", F.raise_error("read").cast("bigint")
    )
    with pytest.raises(SchemaMismatch, match="added: n; retyped: id"):
        contract.publish(new_table(), unreadable_df)
    assert rows(new_table().read()) == [(1,)]
    assert new_table().properties["description"] == "Things."
    assert new_table().read().schema["id"].metadata["comment"] == "The key."


def test_rollup_refresh_follows_definition_change_policy(datasets, new_table):
    table, facts = new_table(), datasets["t"]
    old_rollup = Rollup(
        by={"kind": "kind"}, measures={"rows": "count(*)"}, where="kind = 'a'"
    )
    new_rollup = replace(old_rollup, where="kind = 'b'")
    old_rollup.refresh(table, facts, "fail")
    with pytest.raises(DefinitionChangedError):
        new_rollup.refresh(table, facts, "fail")
    new_rollup.refresh(table, facts.filter("id > 1"), "keep")
    assert rows(table.read()) == [("a", 2)]
    new_rollup.refresh(table, facts)
    new_rollup.refresh(table, facts, "fail")
    assert rows(table.read()) == [("b", 1)]


def test_freshness_allows_age_equal_to_threshold(frame):
    freshness = Freshness(timedelta(seconds=10), timedelta(seconds=20))
    check_times = [SYNCED + timedelta(seconds=age) for age in (-0.5, 10.9, 11, 20, 21)]
    report = freshness.assess(frame("_synced_at timestamp", (SYNCED,)), check_times)
    expected = [(-1, "pass"), (10, "pass"), (11, "warn"), (20, "warn"), (21, "error")]
    assert rows(report, "age_seconds", "status") == expected


def test_run_logging_is_idempotent_and_preserves_earlier_runs(spark, new_table):
    log = new_table()
    first_run = RunRecorder("build", "dev")
    second_run = RunRecorder("test", "dev")
    for status in ("success", "pass", "warn", "error", "fail", "skipped"):
        first_run.record(status, status)
    second_run.record("only", "pass")
    for run in (first_run, second_run, first_run, RunRecorder("idle", "dev")):
        log_runs(log, run.results(spark))
    counts = rows(log.read(), "command", "node_count", "ok_count", "error_count")
    assert counts == [("build", 6, 3, 2), ("test", 1, 1, 0)]


def test_diff_rows_counts_duplicates_and_is_null_safe(frame):
    actual = frame("n int", *zip([1, 1, 1, None]))
    expected = frame("n int", *zip([1, None, 2]))
    assert rows(diff_rows(actual, expected)) == [("actual", 1, 2), ("expected", 2, 1)]


def test_too_many_pivot_values_raise_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than"):
        get_distinct_values(spark.range(5000), "id")
