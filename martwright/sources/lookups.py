"""Manually maintained lookup tables in CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import quoted

# Standard CSV: a header line, doubled quotes inside quoted fields, and significant whitespace.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lookup_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a lookup CSV, inferring types for columns not listed in ``column_types``.

    Declared types are parsed directly from the text, so decimals are exact and codes such as
    ``007`` remain strings. Empty fields become null, and a type mismatch raises an error.
    """
    column_types = dict(column_types or {})
    options = {
        **_DIALECT,
        "multiLine": "true",
        "lineSep": _detect_line_ending(spark, path),
    }
    header = spark.read.options(**options).csv(path).columns
    if missing_columns := sorted(set(column_types) - set(header)):
        raise ValueError(
            f"{path} lacks the declared columns {', '.join(missing_columns)}"
        )
    if set(header) - set(column_types):
        inferred_types = (
            spark.read.options(**options).csv(path, inferSchema=True).dtypes
        )
        column_types = dict(inferred_types) | column_types
    schema = ", ".join(f"{quoted(name)} {column_types[name]}" for name in header)
    return spark.read.options(**options).csv(path, schema, mode="FAILFAST")


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Export a lookup for editing, into a new folder that :func:`read_lookup_csv` can read."""
    df.write.options(**_DIALECT).csv(path, quoteAll=True, lineSep="\n")


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. Parser auto-detection would alter line breaks in values."""
    header = (
        spark.read.text(path, lineSep="\n")
        .select(F.col("value").endswith("\r"))
        .first()
    )
    return "\r\n" if header and header[0] else "\n"
