"""Strict parsing of CSV lines.

Spark's CSV reader tolerates stray quotes, numeric signs and loosely formatted timestamps, so
corrupt lines can parse to incorrect values. Here a line either matches the declared fields
exactly or is flagged as malformed, and no line can raise an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import all_of

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# The required text format for each type. Strings are unrestricted.
_TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}",
}


@dataclass(frozen=True)
class Field:
    """A CSV field definition. Empty values parse as null, which is invalid if ``required``."""

    name: str
    type: str = "string"
    required: bool = False

    def accepts(self, text: Column) -> Column:
        """Return a non-null boolean column indicating whether the unquoted text is valid."""
        is_valid = text.try_cast(self.type).isNotNull()
        if self.type in _TYPE_PATTERNS:
            is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[self.type]}\z") & is_valid
        return F.when(text.isNull(), not self.required).otherwise(is_valid)


def parse_lines(lines: DataFrame, column: str, fields: Sequence[Field]) -> DataFrame:
    """Add ``well_formed`` and one typed column per field; a malformed line's fields are null."""
    line = F.concat(F.col(column), F.lit(","))
    has_all_fields = line.rlike(rf"\A(?:{_FIELD},){{{len(fields)}}}\z")
    tokens = F.when(
        has_all_fields, F.regexp_extract_all(line, F.lit(f"({_FIELD}),"), 1)
    )
    unquoted = {
        field.name: _unquote(F.get("_pieces", i)) for i, field in enumerate(fields)
    }
    well_formed = F.col("_pieces").isNotNull() & all_of(
        f.accepts(F.col(f.name)) for f in fields
    )
    typed = {
        f.name: F.when(F.col("well_formed"), F.col(f.name).try_cast(f.type))
        for f in fields
    }
    return (
        lines.withColumn("_pieces", tokens)
        .withColumns(unquoted)
        .withColumn("well_formed", well_formed)
        .withColumns(typed)
        .drop("_pieces")
    )


def _unquote(token: Column) -> Column:
    unescaped = F.replace(
        F.substr(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(token.startswith('"'), unescaped).otherwise(token), F.lit("")
    )
