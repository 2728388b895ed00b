"""Quality gate that builds layer by layer and blocks downstream datasets when a check fails."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from martwright.operators.checks import Check
from martwright.operators.run_log import ERROR, SKIPPED, RunRecorder
from martwright.operators.suites import (
    FAIL,
    PASS,
    WARN,
    row_counts,
    run_checks,
    store_failures,
)
from martwright.plans.builds.datasets import LAYERS, PARENTS, Builder
from martwright.plans.builds.examples import EXAMPLES
from martwright.session import run_concurrently
from martwright.sources.literals import literal_rows

log = logging.getLogger(__name__)

PASSING_STATUSES = (PASS, WARN)

OUTCOMES_SCHEMA = "dataset string, status string, failed_checks int, row_count bigint, failures bigint"
_CHECK_OUTCOMES_SCHEMA = (
    "invocation_id string, dataset string, column_name string, check_name string, "
    "failures bigint, status string"
)


@dataclass(frozen=True)
class Outcome:
    """The build and check result for a dataset. The counts are ``None`` if it was not built."""

    dataset: str
    status: str
    failed_checks: int | None = None
    row_count: int | None = None
    failures: int | None = None


class QualityGate:
    """Builds datasets, runs their checks, and collects the results in ``outcomes``.

    A dataset's status is pass, warn or fail based on its own checks, or error if it cannot be
    built. Datasets downstream of a failure are skipped and keep their existing table. A check is
    skipped only if it reads a dataset that was skipped or could not be built.

    Datasets in ``reused_outcomes`` are not rebuilt. They are rechecked if one of their checks reads
    a rebuilt dataset, which covers every check that previously could not run.
    """

    def __init__(
        self,
        builder: Builder,
        run: RunRecorder,
        checks: Sequence[Check],
        reused_outcomes: Collection[Outcome] = (),
    ):
        self._builder = builder
        self._run = run
        self._checks = checks
        self._spark = builder.shop.spark
        self._checked: list[tuple] = []
        self._built: set[str] = set()
        self.outcomes = {outcome.dataset: outcome for outcome in reused_outcomes}

    def build(self, selected: Collection[str]) -> None:
        """Build the selected datasets, which must include their ancestors, and log every check."""
        for layer in LAYERS:
            names = [
                name for name in layer if name in selected or name in self.outcomes
            ]
            run_concurrently(
                self._spark, [partial(self._build, name) for name in names]
            )
            self._check(names)
        rows = [(self._run.id, *row) for row in self._checked]
        log_table = self._builder.warehouse.table("check_outcomes")
        log_table.append(literal_rows(self._spark, rows, _CHECK_OUTCOMES_SCHEMA))

    def _build(self, name: str) -> None:
        if any(self._is_bad(parent) for parent in PARENTS[name]):
            self._run.record(name, SKIPPED)
            self.outcomes[name] = Outcome(name, SKIPPED)
        elif name not in self.outcomes:
            try:
                with self._run.step(name):
                    if name in EXAMPLES:
                        EXAMPLES[name](self._spark)
                    self._builder.build(name)
                self._built.add(name)
            except Exception:
                log.exception("%s could not be built", name)
                self.outcomes[name] = Outcome(name, ERROR)

    def _check(self, names: list[str]) -> None:
        unbuilt = {
            name for name, outcome in self.outcomes.items() if outcome.row_count is None
        }
        affected = self._built | {
            c.dataset for c in self._checks if c.reads & self._built
        }
        to_check = [name for name in names if name in affected and name not in unbuilt]
        runnable = [
            c for c in self._checks if c.dataset in to_check and not c.reads & unbuilt
        ]
        for check in self._checks:
            if check.dataset in names and check.reads & unbuilt:
                self._record(check.dataset, check.column, check.name, None, SKIPPED)
        if not to_check:
            return

        required = {*to_check, *(name for check in runnable for name in check.reads)}
        datasets = {name: self._read(name) for name in required}
        report, counts, _ = run_concurrently(
            self._spark,
            [
                lambda: run_checks(datasets, runnable).collect(),
                lambda: row_counts(
                    {name: datasets[name] for name in to_check}
                ).collect(),
                lambda: store_failures(
                    datasets, runnable, self._builder.warehouse.failures_folder
                ),
            ],
        )
        for row in report:
            self._record(*row)
        for name, row_count in counts:
            self.outcomes[name] = _summarize_checks(name, row_count, report)

    def _read(self, name: str) -> DataFrame:
        """Read a built dataset, or compute an unselected one from the source for a check."""
        is_stored = name in self._built or name in self.outcomes
        return (
            self._builder.read(name)
            if is_stored
            else self._builder.define(name, self._read)
        )

    def _is_bad(self, name: str) -> bool:
        return (
            name not in self.outcomes
            or self.outcomes[name].status not in PASSING_STATUSES
        )

    def _record(
        self, dataset: str, column: str, name: str, failures: int | None, status: str
    ) -> None:
        self._checked.append((dataset, column, name, failures, status))
        self._run.record(f"{dataset}.{column}.{name}", status)


def _summarize_checks(name: str, row_count: int, report: list[Row]) -> Outcome:
    results = [row for row in report if row.dataset == name]
    statuses = [row.status for row in results]
    worst_status = next((status for status in (FAIL, WARN) if status in statuses), PASS)
    return Outcome(
        name,
        worst_status,
        statuses.count(FAIL),
        row_count,
        sum(row.failures for row in results),
    )
