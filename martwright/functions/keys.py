"""Key generation and column-wise row comparison."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from martwright.functions.text import quoted

ColumnNames = str | Sequence[str]

DIGEST_BYTES = 16

# Values of these types are equal iff their string forms are, and those never contain a separator.
_HASHABLE_TYPES = (IntegralType, DecimalType, BooleanType, DateType, TimestampNTZType)


def names(columns: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def structs_differ(left: Column, right: Column, fields: ColumnNames) -> Column:
    """Return true where two structs differ in any of ``fields``, using null-safe equality."""
    return any_of(~left[field].eqNullSafe(right[field]) for field in names(fields))


def surrogate_key(*columns: Column | str) -> Column:
    """Return a deterministic, non-null hash of a composite key.

    Each part is length-prefixed so that nulls and separators inside values cannot cause
    different keys to collide.
    """
    string_cols = [
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    parts = [
        F.coalesce(
            F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("null")
        )
        for value in string_cols
    ]
    return F.md5(F.concat_ws("|", *parts))


def row_digest(fields: Iterable[StructField]) -> tuple[Column, list[str]]:
    """Return a row hash (SHA-256 truncated to 128 bits) and the names of the excluded columns.

    Types whose equality differs from string equality are excluded, such as floats, nested types and
    collated strings. Rows are equal if their digests and excluded columns match (null-safe).
    """
    serialized_cols, excluded_cols = [], []
    for field in fields:
        value = F.col(quoted(field.name))
        if field.dataType == StringType():
            serialized_cols.append(
                F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            )
        elif field.dataType == TimestampType():
            serialized_cols.append(F.unix_micros(value).cast("string"))
        elif isinstance(field.dataType, _HASHABLE_TYPES):
            serialized_cols.append(value.cast("string"))
        else:
            excluded_cols.append(field.name)
    hash_input = F.concat_ws(
        "|", *(F.coalesce(column, F.lit("")) for column in serialized_cols)
    )
    return (
        F.unhex(F.substring(F.sha2(hash_input, 256), 1, 2 * DIGEST_BYTES)),
        excluded_cols,
    )
