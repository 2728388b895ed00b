"""Exact, skew-resistant ``lag``, ``lead``, ``row_number`` and ``ntile``.

A window sends all rows of a key to one task, and a global window sends the entire table.
These operators first range-partition the rows into slices of roughly equal size, using sampled
boundaries, and run the window within each slice. Sampling only affects load balancing;
results are the same for any boundaries.

Sorting is ascending with nulls first; negate a number to sort descending. Inputs are read more
than once and must be deterministic, so materialize any that are expensive or nondeterministic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from martwright.functions.keys import ColumnNames, names
from martwright.session import shuffle_partitions
from martwright.sources.literals import LOSSLESS_JSON

SortKey = Sequence[Column | str]

SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLED_ROWS_PER_SLICE = 8


class RangeSlices:
    """Range partitioning by sampled boundaries. The driver collects at most ``MAX_SLICES`` of them.

    If the first ``key_parts`` sort columns are also the partition key, only hot keys that span
    more than one slice are split. Without hot keys, no boundary search is needed.
    """

    def __init__(self, rows: DataFrame, sort_key: SortKey, key_parts: int = 0):
        num_slices = min(
            SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_SLICES
        )
        keys = rows.select(*_alias_sort_columns(sort_key))
        # Taking the row with the minimum hash in each of a fixed number of buckets gives a
        # uniform sample of bounded size, in one pass and without counting the rows first.
        key_hash = F.xxhash64(*keys.columns)
        sample = keys.groupBy(
            F.pmod(key_hash, F.lit(num_slices * SAMPLED_ROWS_PER_SLICE))
        ).agg(*(F.min_by(name, key_hash).alias(name) for name in keys.columns))
        sorted_keys = F.sort_array(F.collect_list(F.struct(*keys.columns)))
        boundaries = F.filter(
            sorted_keys, lambda _, i: (i + 1) % SAMPLED_ROWS_PER_SLICE == 0
        )
        as_json = F.transform(
            boundaries, lambda boundary: F.to_json(boundary, LOSSLESS_JSON)
        )
        self._cuts = _boundaries_in_hot_keys(
            sample.agg(as_json).collect()[0][0], keys.columns[:key_parts]
        )
        self._type = ArrayType(keys.schema)

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def assign(self, rows: DataFrame, sort_key: SortKey, slice_col: str) -> DataFrame:
        """Add each row's 0-based slice index. A row on a boundary starts a new slice."""
        key = F.struct(*_alias_sort_columns(sort_key))
        rows = rows.withColumn(slice_col, F.lit(0))
        # Unroll the binary search into one projection per level so that it uses codegen.
        for level in reversed(range(len(self._cuts).bit_length())):
            stride = 1 << level
            boundary = F.get(
                self._literal(self._cuts[stride - 1 :: 2 * stride]), F.col(slice_col)
            )
            rows = rows.withColumn(
                slice_col,
                F.col(slice_col) * 2 + F.when(boundary <= key, 1).otherwise(0),
            )
        return rows

    def on_cut(self, sort_key: SortKey, slice_col: str) -> Column:
        """Return a predicate matching rows on the lower boundary of their slice."""
        boundary = F.get(self._literal(self._cuts), F.col(slice_col) - 1)
        return boundary.eqNullSafe(F.struct(*_alias_sort_columns(sort_key)))

    def _literal(self, boundaries: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), self._type, LOSSLESS_JSON
        )


def with_previous(
    rows: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    columns: Mapping[str, str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add values from the previous row per key; ``columns`` maps output names to source columns.

    ``sample_from`` is a cheaper DataFrame with the same set of key and sort values, such as
    the input of the aggregation that produced ``rows``.
    """
    return _with_adjacent_row(
        rows, names(key), names(order_by), columns, sample_from, F.lag
    )


def with_next(
    rows: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    columns: Mapping[str, str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add values from the next row per key. See :func:`with_previous`."""
    return _with_adjacent_row(
        rows, names(key), names(order_by), columns, sample_from, F.lead
    )


def with_row_number(rows: DataFrame, order_by: SortKey, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1."""
    return _number_rows(rows, order_by, output_col)[0]


def with_shuffled_row_number(
    rows: DataFrame, group: Column, row_hash: Column, output_col: str
) -> DataFrame:
    """Number all rows from 1, ordered by ``group`` (a small non-negative integer), then randomly.

    ``row_hash`` is a 64-bit hash. Hashes are uniformly distributed, so no sampling is needed.
    """
    num_slices = min(
        SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_SLICES
    )
    bucket = F.shiftright((F.shiftright(row_hash, 32) + (1 << 31)) * num_slices, 32)
    sliced = rows.withColumn("_slice", (group * num_slices + bucket).cast("int"))
    return _number_rows_by_slice(sliced, [row_hash], output_col)[0]


def with_ntile(
    rows: DataFrame, num_tiles: int, order_by: SortKey, output_col: str
) -> DataFrame:
    """Add each row's tile number, equivalent to ``ntile`` over a global window."""
    numbered, row_count = _number_rows(rows, order_by, output_col)
    return numbered.withColumn(
        output_col, ntile_for_position(F.col(output_col), row_count, num_tiles)
    )


def ntile_for_position(position: Column, row_count: int, num_tiles: int) -> Column:
    """Return the tile for a row position. Tile sizes differ by at most one, larger tiles first."""
    tile_size, remainder = divmod(row_count, num_tiles)
    upper_bounds = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    return sum(((position > bound).cast("int") for bound in upper_bounds), F.lit(1))


def top_n_rows(
    rows: DataFrame, order_by: SortKey, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Here ``order_by`` may use any sort direction.

    Each task keeps only its local top rows, so the window processes at most ``n`` rows.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )


def _with_adjacent_row(
    rows: DataFrame,
    key: list[str],
    order_by: list[str],
    columns: Mapping[str, str],
    sample_from: DataFrame | None,
    offset_fn: Callable[[str], Column],
) -> DataFrame:
    """Apply lag or lead, copying boundary rows to the prior slice so adjacent rows share one."""
    sort_key = key + order_by
    slices = RangeSlices(
        rows if sample_from is None else sample_from, sort_key, len(key)
    )
    on_boundary = F.col("_on_cut")
    own_slice = F.col("_own_slice")
    sliced = (
        slices.assign(rows, sort_key, "_own_slice")
        .withColumn("_on_cut", slices.on_cut(sort_key, "_own_slice").cast("int"))
        .withColumn("_slice", F.explode(F.sequence(own_slice - on_boundary, own_slice)))
    )
    window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    shifted = sliced.withColumns(
        {name: offset_fn(source).over(window) for name, source in columns.items()}
    )
    neighbour_slice = own_slice - on_boundary if offset_fn is F.lag else own_slice
    deduplicated = shifted.filter(F.col("_slice") == neighbour_slice)
    return deduplicated.drop("_own_slice", "_on_cut", "_slice")


def _number_rows(
    rows: DataFrame, order_by: SortKey, output_col: str
) -> tuple[DataFrame, int]:
    sliced = RangeSlices(rows, order_by).assign(rows, order_by, "_slice")
    return _number_rows_by_slice(sliced, order_by, output_col)


def _number_rows_by_slice(
    sliced: DataFrame, order_by: SortKey, output_col: str
) -> tuple[DataFrame, int]:
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    slice_ids = range(max(slice_sizes, default=0) + 1)
    offsets = list(accumulate((slice_sizes.get(i, 0) for i in slice_ids), initial=0))
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_slice")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return (
        sliced.withColumn(output_col, offset + local_row_number).drop("_slice"),
        offsets[-1],
    )


def _boundaries_in_hot_keys(boundaries: list[str], key: list[str]) -> list[str]:
    """Return the boundaries that share their partition key with another boundary."""
    by_key = groupby(
        boundaries, lambda boundary: [json.loads(boundary).get(name) for name in key]
    )
    groups = [list(group) for _, group in by_key]
    return [boundary for group in groups if len(group) > 1 for boundary in group]


def _alias_sort_columns(sort_key: SortKey) -> list[Column]:
    columns = (F.col(part) if isinstance(part, str) else part for part in sort_key)
    return [column.alias(f"part_{i}") for i, column in enumerate(columns)]
