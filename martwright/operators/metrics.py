"""Define metrics once and query them by any dimensions and time grains."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import ColumnNames, names
from martwright.functions.times import period_start


@dataclass(frozen=True)
class Metrics:
    """A fact table's time column and its measures, defined as named SQL aggregates."""

    time: str
    measures: Mapping[str, str]

    def query(
        self,
        facts: DataFrame,
        by: ColumnNames = (),
        grains: ColumnNames = "day",
        measures: ColumnNames | None = None,
    ) -> DataFrame:
        """Aggregate measures by ``grain``, ``period_start`` and dimensions in a single pass.

        Every grain is aggregated directly from the facts, so non-additive measures such as
        distinct counts and ratios are also correct.
        """
        periods = [
            F.struct(
                F.lit(grain).alias("grain"),
                period_start(self.time, grain).alias("period_start"),
            )
            for grain in names(grains)
        ]
        selected_measures = self.measures if measures is None else names(measures)
        return (
            facts.select("*", F.inline(F.array(*periods)))
            .groupBy("grain", "period_start", *names(by))
            .agg(
                *(F.expr(self.measures[name]).alias(name) for name in selected_measures)
            )
        )
