"""Skew-resistant joins and deduplication by key.

Deduplication uses aggregates, so a hot key is reduced map-side before the shuffle.

Joins use null-safe equality, so null keys match each other. That also gives each side its own
shuffle, which is the only plan shape in which adaptive query execution splits a hot key; a plain
join next to an aggregation on the same key reuses its shuffle and is never split.
Where skew is expected, ``spread_by`` salts hot keys explicitly, regardless of session settings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import ColumnNames, all_of, names
from martwright.functions.text import quoted
from martwright.operators.sketches import heavy_hitters
from martwright.session import shuffle_partitions
from martwright.sources.literals import collect_as_literals

MAX_HOT_KEYS = 2_000
# Salt buckets hash to arbitrary partitions, so even a marginally hot key is split into several.
MIN_SALTS = 4
MIN_ROWS_PER_SALT = 100

SALT = "_salt"


class HotKeys:
    """The keys that would fill over half of a shuffle partition, with their salt counts."""

    def __init__(
        self, key_counts: Iterable[tuple[int, int]] = (), rows_per_salt: float = 1.0
    ):
        salt_counts = (
            (key_hash, math.ceil(count / rows_per_salt))
            for key_hash, count in key_counts
        )
        self._salts = {
            key_hash: num_salts for key_hash, num_salts in salt_counts if num_salts > 1
        }

    @classmethod
    def scan(
        cls, df: DataFrame, key: ColumnNames, sample_fraction: float = 1.0
    ) -> HotKeys:
        """Detect hot keys in one pass. ``df`` may be a ``sample_fraction`` of the table to salt."""
        key_hashes_df = df.selectExpr(f"{_key_hash_sql(key)} as key")
        threshold = _hot_key_threshold(df)
        if not (estimates := heavy_hitters(key_hashes_df, "key", threshold).collect()):
            return cls()
        rows_per_salt = max(
            threshold * estimates[0].rows / MIN_SALTS,
            MIN_ROWS_PER_SALT * sample_fraction,
        )
        return cls(((row.key, row.estimate) for row in estimates), rows_per_salt)

    @classmethod
    def counted(
        cls,
        key_counts_df: DataFrame,
        key: ColumnNames,
        count_column: str,
        total_rows: int,
    ) -> HotKeys:
        """Select hot keys from precomputed row counts per key, relative to ``total_rows``."""
        row_threshold = _hot_key_threshold(key_counts_df) * total_rows
        hot_keys_df = key_counts_df.filter(
            F.col(count_column) > row_threshold
        ).selectExpr(_key_hash_sql(key), count_column)
        return cls(
            hot_keys_df.collect(), max(row_threshold / MIN_SALTS, MIN_ROWS_PER_SALT)
        )

    def __bool__(self) -> bool:
        return bool(self._salts)

    def salts(self, key: ColumnNames) -> Column:
        """Return the salt count for a row's key: proportional to its row count if hot, else 1."""
        if not self:
            return F.lit(1)
        hash_sql = _key_hash_sql(key)
        in_list = ", ".join(f"{key_hash}L" for key_hash in self._salts)
        map_entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self._salts.items()
        )
        return F.expr(
            f"if({hash_sql} in ({in_list}), map({map_entries})[{hash_sql}], 1)"
        )

    def spread(self, df: DataFrame, key: ColumnNames, by: str) -> DataFrame:
        """Assign each row a ``SALT`` by hashing ``by``, a column that varies within a key."""
        return df.withColumn(SALT, F.pmod(F.hash(by), self.salts(key)))

    def copy(self, lookup_df: DataFrame, key: ColumnNames) -> DataFrame:
        """Replicate each row once for every ``SALT`` value of its key."""
        return lookup_df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self.salts(key) - 1))
        )


def latest_per_key(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, names(key), names(order_by), F.max_by)


def earliest_per_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, names(key), names(order_by), F.min_by)


def in_key_range(df: DataFrame, key: ColumnNames) -> Column:
    """Build a range predicate on the first key column that covers every key in ``df``.

    The bounds are collected eagerly. Recent changes tend to have clustered ids, so filtering a
    large table with this predicate before a join skips most of its files.
    """
    first_column = F.col(names(key)[0])
    min_key, max_key, has_null = collect_as_literals(
        df, F.min(first_column), F.max(first_column), F.max(first_column.isNull())
    )
    return first_column.between(min_key, max_key) | (first_column.isNull() & has_null)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join of two growing tables.

    Spark decides whether to broadcast by compressed size. Millions of ids and amounts compress
    to a few megabytes, but would be collected into a hash table of hundreds of megabytes.
    """
    return df.hint("merge")


def semi_join(
    df: DataFrame, other_df: DataFrame, key: ColumnNames, spread_by: str | None = None
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return join_by_key(df, other_df.select(*names(key)), key, "left_semi", spread_by)


def anti_join(
    df: DataFrame, other_df: DataFrame, key: ColumnNames, spread_by: str | None = None
) -> DataFrame:
    """Return the rows whose key doesn't exist in ``other_df``."""
    return join_by_key(df, other_df.select(*names(key)), key, "left_anti", spread_by)


def join_by_key(
    df: DataFrame,
    lookup_df: DataFrame,
    key: ColumnNames,
    how: str = "inner",
    spread_by: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    ``how`` is an inner join or any kind of left join. ``spread_by`` names a column that varies
    within a key, such as a row id. If it is set, ``df`` is scanned eagerly for hot keys, whose
    rows are salted across many tasks, with the matching lookup row replicated to each. Pass
    precomputed ``hot`` keys to skip that scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot join by key as {how!r}")
    key = names(key)
    if spread_by and (hot := HotKeys.scan(df, key) if hot is None else hot):
        salted_df = hot.spread(df, key, spread_by)
        replicated_df = hot.copy(lookup_df, key)
        return join_by_key(salted_df, replicated_df, [*key, SALT], how).drop(SALT)
    key_aliases = {name: f"_other_{name}" for name in key}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _hot_key_threshold(df: DataFrame) -> float:
    return 1 / min(2 * shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)


def _key_hash_sql(key: ColumnNames) -> str:
    return f"xxhash64({', '.join(map(quoted, names(key)))})"


def _deduplicate_by_key(
    df: DataFrame,
    key: list[str],
    order_by: list[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in key))
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )
