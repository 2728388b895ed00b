"""Data quality checks. A check finds the rows that violate a rule, and passes if there are none.

Checks are declarative and refer to their dataset by name, so they can be listed without a session.
Nulls violate only :class:`NotNull`. :mod:`martwright.operators.suites` runs many checks at once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from decimal import Decimal
from enum import StrEnum
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import any_of
from martwright.operators.keyed import disable_broadcast, anti_join

Datasets = Mapping[str, DataFrame]


class Severity(StrEnum):
    """Whether a failed check fails the run or is only reported."""

    ERROR = "error"
    WARN = "warn"


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one column of a dataset.

    severity        ``error`` fails a run; ``warn`` is only reported.
    where           A SQL filter. Only matching rows are checked.
    limit           Report at most this many violations: the first ones by ``order_by``.
    store_failures  Write the violations to an audit table.
    label           A name to report in place of the kind of check.
    """

    kind: ClassVar[str]

    dataset: str
    column: str
    _: KW_ONLY
    severity: str = Severity.ERROR
    where: str | None = None
    limit: int | None = None
    order_by: Sequence[str] = ()
    store_failures: bool = False
    label: str | None = None

    def __post_init__(self) -> None:
        Severity(self.severity)

    @property
    def name(self) -> str:
        return self.label or self.kind

    @property
    def full_name(self) -> str:
        return f"{self.dataset}.{self.column}.{self.name}"

    @property
    def reads(self) -> set[str]:
        """The names of the datasets that the check depends on."""
        return {self.dataset}

    def scope(self, datasets: Datasets) -> DataFrame:
        """Return the rows to check, after applying the ``where`` filter."""
        df = datasets[self.dataset]
        return df.filter(self.where) if self.where else df

    def violations(self, datasets: Datasets) -> DataFrame:
        """Return the violations within the check's scope, up to ``limit``."""
        violations_df = self._find(self.scope(datasets), datasets)
        if self.limit is None:
            return violations_df
        return (
            violations_df.orderBy(*self.order_by) if self.order_by else violations_df
        ).limit(self.limit)

    @abstractmethod
    def _find(self, df: DataFrame, datasets: Datasets) -> DataFrame:
        """Return all violations in ``df``."""


class RowCheck(Check):
    """A check evaluated on each row independently. Violations are whole rows."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for violating rows, and false or null otherwise."""

    def _find(self, df: DataFrame, datasets: Datasets) -> DataFrame:
        return df.filter(self.offends())


class NotNull(RowCheck):
    """Checks that the value is not null."""

    kind = "not_null"

    def offends(self) -> Column:
        return F.isnull(self.column)


class Positive(RowCheck):
    """Checks that the value is greater than zero."""

    kind = "positive_value"

    def offends(self) -> Column:
        return F.col(self.column) <= 0


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Checks that the value is one of ``values``."""

    kind = "accepted_values"
    values: Sequence[Any]

    def offends(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Checks that the value is within the given bounds, which are included if ``inclusive``."""

    kind = "accepted_range"
    low: Any = None
    high: Any = None
    inclusive: bool = True

    def offends(self) -> Column:
        value, out_of_range = F.col(self.column), []
        if self.low is not None:
            out_of_range.append(
                value < self.low if self.inclusive else value <= self.low
            )
        if self.high is not None:
            out_of_range.append(
                value > self.high if self.inclusive else value >= self.high
            )
        return any_of(out_of_range)


@dataclass(frozen=True)
class Holds(RowCheck):
    """Checks that the SQL ``condition`` is true or null for each row."""

    kind = "expression_is_true"
    condition: str

    def offends(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Unique(Check):
    """Checks that values are unique, either overall or per group of the ``within`` columns.

    Violations are the duplicate values, with their ``occurrences``.
    """

    kind = "unique"
    within: Sequence[str] = ()

    def _find(self, df: DataFrame, datasets: Datasets) -> DataFrame:
        grouped = df.filter(F.isnotnull(self.column)).groupBy(self.column, *self.within)
        return grouped.agg(F.count("*").alias("occurrences")).filter("occurrences > 1")


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity: the value must exist in ``parent_column`` of ``parent``.

    Violations are the orphaned rows. If the parent is large, set ``row_id`` to the checked
    dataset's id column, so that the join that lists the violations can salt hot keys.
    """

    kind = "relationships"
    parent: str
    parent_column: str
    row_id: str | None = None

    @property
    def reads(self) -> set[str]:
        return {self.dataset, self.parent}

    def parent_values(self, datasets: Datasets) -> DataFrame:
        """Return the parent keys, aliased to the name of the checked column."""
        return datasets[self.parent].select(
            F.col(self.parent_column).alias(self.column)
        )

    def _find(self, df: DataFrame, datasets: Datasets) -> DataFrame:
        non_null_df = df.filter(F.isnotnull(self.column))
        return anti_join(
            non_null_df, self.parent_values(datasets), self.column, self.row_id
        )


@dataclass(frozen=True)
class Reconciles(Check):
    """Checks that the value is within ``tolerance`` of ``other_column`` in ``other``.

    Rows are joined on ``key``. Keys that are missing or have a null value on either side pass.
    Violations contain the key and both values, the other side's as ``other_value``.
    """

    kind = "reconcile"
    other: str
    other_column: str
    key: str
    tolerance: Decimal = Decimal(0)

    @property
    def reads(self) -> set[str]:
        return {self.dataset, self.other}

    def _find(self, df: DataFrame, datasets: Datasets) -> DataFrame:
        other_df = datasets[self.other].select(
            self.key, F.col(self.other_column).alias("other_value")
        )
        joined_df = df.select(self.key, self.column).join(
            disable_broadcast(other_df), self.key
        )
        return joined_df.filter(
            F.abs(F.col(self.column) - F.col("other_value")) > self.tolerance
        )


@dataclass(frozen=True)
class Custom(Check):
    """A user-defined check.

    ``find`` takes the checked DataFrame, then those named in ``others``, and returns violations.
    """

    kind = "custom"
    find: Callable[..., DataFrame]
    others: Sequence[str] = ()

    @property
    def reads(self) -> set[str]:
        return {self.dataset, *self.others}

    def _find(self, df: DataFrame, datasets: Datasets) -> DataFrame:
        return self.find(df, *(datasets[name] for name in self.others))
