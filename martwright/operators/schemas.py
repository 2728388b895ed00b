"""Schema drift detection and schema evolution for batches written to a table."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql.types import StructType


class OnSchemaChange(StrEnum):
    """Policy for a batch whose columns differ from the target table's.

    ignore              Keep the table's schema and drop the batch's new columns.
    append_new_columns  Add the new columns, which are null in existing rows.
    sync_all_columns    Add the new columns and drop those missing from the batch.
    fail                Reject the batch.
    """

    IGNORE = "ignore"
    APPEND_NEW_COLUMNS = "append_new_columns"
    SYNC_ALL_COLUMNS = "sync_all_columns"
    FAIL = "fail"


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between expected and actual schemas, ignoring column order and nullability."""

    missing: list[str]
    added: list[str]
    retyped: list[str]

    @classmethod
    def between(cls, expected: StructType, actual: StructType) -> SchemaDrift:
        old = {field.name: field.dataType.simpleString() for field in expected}
        new = {field.name: field.dataType.simpleString() for field in actual}
        return cls(
            missing=[name for name in old if name not in new],
            added=[name for name in new if name not in old],
            retyped=[name for name in old if new.get(name, old[name]) != old[name]],
        )

    @property
    def columns(self) -> list[str]:
        return sorted(self.missing + self.added + self.retyped)

    def __str__(self) -> str:
        changes = vars(self).items()
        return "; ".join(
            f"{kind}: {', '.join(columns)}" for kind, columns in changes if columns
        )


class SchemaMismatch(ValueError):
    """Raised before any data is read when ``columns`` differ from the expected names or types."""

    def __init__(self, drift: SchemaDrift):
        super().__init__(f"columns differ from the expected ones ({drift})")
        self.columns = drift.columns


def evolve_schema(
    existing: StructType, incoming: StructType, policy: str
) -> StructType:
    """Return the table's evolved schema. Type changes always require a full rebuild."""
    policy = OnSchemaChange(policy)
    drift = SchemaDrift.between(existing, incoming)
    if drift.retyped or (drift.columns and policy is OnSchemaChange.FAIL):
        raise SchemaMismatch(drift)
    if policy is OnSchemaChange.IGNORE:
        return existing
    dropped_cols = drift.missing if policy is OnSchemaChange.SYNC_ALL_COLUMNS else []
    retained_fields = [field for field in existing if field.name not in dropped_cols]
    return StructType(retained_fields + [incoming[name] for name in drift.added])
