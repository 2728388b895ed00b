"""Aggregate tables stored with their definition, like materialized views."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import any_of
from martwright.sources.tables import Table

log = logging.getLogger(__name__)


class OnDefinitionChange(StrEnum):
    """Refresh policy for a rollup whose definition differs from the stored one."""

    APPLY = "apply"
    KEEP = "keep"
    FAIL = "fail"


class DefinitionChangedError(ValueError):
    """Raised when a rollup's definition differs from the stored one."""


@dataclass(frozen=True)
class Rollup:
    """Grouping keys and measures as named SQL expressions, so they can be stored with the table."""

    by: dict[str, str]
    measures: dict[str, str]
    where: str = "true"

    def of(self, facts: DataFrame) -> DataFrame:
        """Compute the rollup of ``facts`` without storing it."""
        return (
            facts.filter(self.where)
            .groupBy(*_alias_expressions(self.by))
            .agg(*_alias_expressions(self.measures))
        )

    def refresh(
        self, table: Table, facts: DataFrame, on_change: str = OnDefinitionChange.APPLY
    ) -> None:
        """Fully refresh the stored rollup. Readers see the old rows until the write completes.

        If the stored definition differs, ``on_change`` controls whether to apply the new
        definition, refresh using the stored one, or fail.
        """
        on_change = OnDefinitionChange(on_change)
        effective = self
        stored = Rollup(**table.properties.get("definition", asdict(self)))
        if stored != self and on_change is OnDefinitionChange.FAIL:
            raise DefinitionChangedError(f"the definition of {table.path} has changed")
        if stored != self and on_change is OnDefinitionChange.KEEP:
            log.warning(
                "the definition of %s has changed; keeping the stored one", table.path
            )
            effective = stored
        table.replace(
            effective.of(facts), {"definition": asdict(effective), "summed": None}
        )

    def update(self, table: Table, facts: Table, as_fact: Mapping[str, str]) -> None:
        """Incrementally refresh the stored rollup from the changed partitions of ``facts``.

        Groups must not span partitions. ``as_fact`` identifies a group's partition by mapping the
        fact table's partition columns to the corresponding rollup columns.
        """
        layout = {"table": facts.path, "partition_by": facts.partition_by}
        checkpoint = table.properties.get("summed")
        if (
            checkpoint
            and checkpoint["layout"] == layout
            and table.properties["definition"] == asdict(self)
        ):
            if not (
                changed_partitions := facts.partitions_changed_since(
                    checkpoint["folders"]
                )
            ):
                return
            partition = F.expr(facts.partition_by or "null").cast("string")
            is_stale = any_of(
                partition.eqNullSafe(value) for value in changed_partitions
            )
            existing = table.read().withColumns(
                {name: F.col(rollup_col) for name, rollup_col in as_fact.items()}
            )
            unchanged = existing.filter(~is_stale).select(*self.by, *self.measures)
            rollup_df = unchanged.union(self.of(facts.read(changed_partitions))).hint(
                "rebalance"
            )
        else:
            rollup_df = self.of(facts.read())
        checkpoint = {"layout": layout, "folders": facts.folders}
        table.replace(rollup_df, {"definition": asdict(self), "summed": checkpoint})


def _alias_expressions(expressions: dict[str, str]) -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in expressions.items()]
