"""Write-audit-publish: stage the data, validate the staged files, then publish them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.text import quoted
from martwright.operators.checks import Check, Datasets
from martwright.operators.schemas import SchemaDrift, SchemaMismatch
from martwright.operators.suites import failed_checks, run_checks
from martwright.sources.tables import Properties, Table


class ChecksFailedError(ValueError):
    """Raised when staged data fails validation. ``failed`` holds the failed checks' report rows."""

    def __init__(self, failed: list[Row]):
        details = (
            f"{row.column_name} {row.check_name}: {row.failures}" for row in failed
        )
        super().__init__(f"failed checks ({'; '.join(details)})")
        self.failed = failed


class NullViolationError(ValueError):
    """Raised when required ``columns`` contain nulls."""

    def __init__(self, columns: list[str]):
        super().__init__(f"required columns hold nulls: {', '.join(columns)}")
        self.columns = columns


def publish_checked(
    table: Table,
    name: str,
    datasets: Datasets,
    checks: Sequence[Check],
    properties: Properties | None = None,
) -> None:
    """Overwrite the table with ``datasets[name]`` unless a check fails.

    On failure, raise :class:`ChecksFailedError` and leave the table unchanged. Checks run on the
    staged files, so they validate exactly what readers will see. The other datasets are those
    referenced by the checks.
    """
    staged = table.stage(datasets[name])
    if failed := failed_checks(run_checks({**datasets, name: staged.read()}, checks)):
        raise ChecksFailedError(failed)
    staged.publish(properties)


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition in a schema contract."""

    name: str
    type: str
    description: str = ""
    required: bool = False


@dataclass(frozen=True)
class SchemaContract:
    """A table's declared schema, enforced on every write."""

    columns: Sequence[ColumnSpec]
    description: str = ""

    def verify_schema(self, df: DataFrame) -> None:
        """Raise :class:`SchemaMismatch` if column names or types differ, without reading data."""
        expected = StructType.fromDDL(
            ", ".join(f"{quoted(c.name)} {c.type}" for c in self.columns)
        )
        drift = SchemaDrift.between(expected, df.schema)
        if drift.columns:
            raise SchemaMismatch(drift)

    def publish(self, table: Table, df: DataFrame) -> None:
        """Validate ``df`` against the contract, then overwrite the table and its descriptions."""
        self.verify_schema(df)
        commented_cols = [
            F.col(quoted(c.name)).alias(c.name, metadata={"comment": c.description})
            for c in self.columns
        ]
        staged = table.stage(df.select(*commented_cols))
        self._verify_required(staged.read())
        staged.publish({"description": self.description})

    def _verify_required(self, df: DataFrame) -> None:
        required = sorted(column.name for column in self.columns if column.required)
        if required:
            null_counts = df.agg(
                *(F.count_if(F.isnull(quoted(name))) for name in required)
            )
            if null_cols := [
                name for name, count in zip(required, null_counts.collect()[0]) if count
            ]:
                raise NullViolationError(null_cols)
