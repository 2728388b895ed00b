"""String normalization and identifier quoting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTER_OR_DIGIT = r"\p{L}\p{N}"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique by appending underscores to case-insensitive duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def title_case_sql(column: str) -> str:
    """Return the SQL expression for :func:`title_case`."""

    def capitalize_if_single_word(expr: str, fallback: str) -> str:
        capitalized = f"upper(substr({expr}, 1, 1)) || lower(substr({expr}, 2))"
        return f"if({expr} rlike r'[^{_LETTER_OR_DIGIT}]', {fallback}, {capitalized})"

    tokens_sql = f"regexp_extract_all({column}, r'[{_LETTER_OR_DIGIT}]+|[^{_LETTER_OR_DIGIT}]+', 0)"
    multi_word_sql = f"array_join(transform({tokens_sql}, run -> {capitalize_if_single_word('run', 'run')}), '')"
    # Fast path: most names are a single word and don't need splitting.
    return capitalize_if_single_word(column, multi_word_sql)


def title_case(column: str) -> Column:
    """Capitalize each alphanumeric run: ``o'NEIL-ray`` becomes ``O'Neil-Ray``.

    Spark's ``initcap`` treats only spaces as word boundaries, which is wrong for names.
    """
    return F.expr(title_case_sql(column))


def normalize_for_matching(column: str) -> Column:
    """Trim and lowercase a string for identity matching. Empty strings become null."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def url_path(column: str) -> Column:
    """Strip the query string from a URL."""
    return F.substring_index(column, "?", 1)
