"""Near-duplicate detection: circulant MinHash, LSH banding, exact verification, connected components.

Only connectivity matters, so the full set of pairs in a bucket is never materialized. Texts with
identical shingle sets are collapsed into one *node*, and edges are then found in two passes:

1. Each bucket is split into blocks, and each node is paired with its best candidate in its block.
   This takes linear time and connects even a cluster of millions of near-duplicates.
2. In buckets that still contain several components, every node outside the largest is compared
   with all nodes of other components, one block pair at a time, so no edge in a bucket is missed.

Both passes compare parity bitmaps within a task. A pair is emitted only if it could meet the
similarity threshold, and becomes an edge only after verification against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import to_bytes_list
from martwright.llm.shingle_sketches import (
    SKETCH_SCHEMA,
    shingle_set,
    jaccard_upper_bounds,
    sketch,
)
from martwright.llm.survivors import (
    ROW_KEY,
    broadcast_if_small,
    deduplicate_by_group,
    row_key,
)
from martwright.llm.tasks import Batches, map_batches, slice_by_bytes, sanitize_text
from martwright.operators.graphs import connected_components
from martwright.operators.keyed import HotKeys, join_by_key, semi_join, anti_join
from martwright.sources.scratch import materialize

# Target number of nodes per block. A node with a larger than typical shingle set counts as several.
BLOCK_NODES = 256
TYPICAL_SHINGLE_COUNT = 16_384

_PAIR_SCHEMA = "a long, b long, neighbourhood long"
_PAIRS_PER_BATCH = 65_536
_NODES_PER_FOREST = 500_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches texts whose sets of ``words``-word shingles are at least ``percent`` similar (Jaccard).

    Texts are tokenized on ASCII whitespace, with A-Z lower-cased. A text shorter than ``words``
    words is treated as a single shingle. Null texts and texts without words never match.

    There are no false positives. A pair with similarity s shares no bucket, and is missed, with
    probability ``(1 - s ** band_size) ** bands``: by default 1 in 8 million at 80% similarity, and
    far lower above that.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

        ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
        kept. A null id is kept only if its component has no non-null id. Duplicate rows get the
        same result. Texts may be any length, other columns are ignored, and empty input returns
        an empty DataFrame.
        """
        return self._decisions(docs).drop("text_hash", "label")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per component, preserving all columns."""
        return deduplicate_by_group(docs, self._decisions(docs), ["label"])

    def _decisions(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(*row_key(), sanitize_text("text").alias("text"))
        sketches = self._sketches(texts)
        duplicates = _find_identical_sets(sketches)
        nodes = anti_join(
            sketches.filter("n_shingles > 0"), broadcast_if_small(duplicates), "row"
        )
        nodes = nodes.withColumnRenamed("row", "node")
        members = _find_candidate_buckets(nodes)

        candidate_nodes = materialize(members.select("node").distinct(), "sharing")
        candidate_nodes = semi_join(
            nodes.drop("buckets", "digest"), broadcast_if_small(candidate_nodes), "node"
        )
        candidate_nodes = materialize(candidate_nodes, "sharing")
        bitmaps = candidate_nodes.select("node", "n_shingles", "parity")
        texts = join_by_key(
            texts, broadcast_if_small(candidate_nodes.select(*ROW_KEY, "node")), ROW_KEY
        )
        texts = materialize(texts.select("node", "text").distinct(), "texts")

        best_pairs = self._candidates(
            _build_diagonal_tiles(members), bitmaps, every_pair=False
        )
        labels = _label_components(self._confirmed(best_pairs, texts))
        remaining_pairs = self._candidates(
            _build_cross_component_tiles(members, labels), bitmaps, every_pair=True
        )
        if not remaining_pairs.isEmpty():
            known_edges = labels.selectExpr(
                "smallest as a", "node as b", "smallest as neighbourhood"
            )
            labels = _label_components(
                known_edges.union(self._confirmed(remaining_pairs, texts))
            )

        rows = sketches.select(
            *ROW_KEY, "n_shingles", "row", F.col("row").alias("label")
        )
        rows = _relabel(
            _relabel(rows, duplicates), labels, "row", HotKeys.scan(duplicates, "first")
        )
        rows = materialize(rows, "labelled")
        component_ids = rows.groupBy("label").agg(F.min("doc_id").alias("component_id"))
        return join_by_key(rows, component_ids, "label", spread_by="row").select(
            *ROW_KEY,
            "label",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def compute_sketches(batches: Batches) -> Batches:
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"]):
                    chunk = batch[row_slice]
                    sketch_columns = sketch(
                        chunk["text"], self.words, self.bands, self.band_size, self.seed
                    )
                    yield pa.record_batch(
                        {name: chunk[name] for name in ROW_KEY} | sketch_columns
                    )

        sketches = map_batches(
            texts, compute_sketches, f"doc_id long, text_hash long, {SKETCH_SCHEMA}"
        )
        return materialize(
            sketches.withColumn("row", F.monotonically_increasing_id()), "sketches"
        )

    def _candidates(
        self, tiles: DataFrame, bitmaps: DataFrame, every_pair: bool
    ) -> DataFrame:
        """Return each tile's pairs ``(a, b)`` that have different labels and pass the parity filter.

        A tile holds either one block, or two blocks (sides -1 and 1) compared against each other.
        Pairs with the same ``neighbourhood`` are likely to belong to the same component.
        """

        def generate_pairs(batches: Batches) -> Batches:
            pairs: list[tuple[int, int, int]] = []
            for _, tile_rows in groupby(_rows_of(batches), itemgetter(0, 1, 2)):
                *columns, parities = list(zip(*tile_rows, strict=True))[3:]
                sizes, nodes, labels, sides = map(np.array, columns)
                pair_mask = (labels != labels[:, None]) & (sides == -sides[:, None])
                bounds = jaccard_upper_bounds(
                    sizes, parities, np.tril(pair_mask, -1), self.percent
                )
                if every_pair:
                    row_idx, col_idx = np.nonzero(bounds)
                else:
                    row_idx = np.flatnonzero(bounds.any(axis=1))
                    col_idx = bounds[row_idx].argmax(axis=1)
                pairs += zip(
                    nodes[col_idx].tolist(),
                    nodes[row_idx].tolist(),
                    repeat(labels.min()),
                )
                if len(pairs) >= _PAIRS_PER_BATCH:
                    yield _build_pair_batch(pairs)
                    pairs = []
            yield _build_pair_batch(pairs)

        tile_key = ["bucket", "first_block", "second_block"]
        sorted_tiles = (
            join_by_key(tiles, bitmaps, "node")
            .repartition(*tile_key)
            .sortWithinPartitions(*tile_key, "n_shingles", "node")
            .select(*tile_key, "n_shingles", "node", "label", "side", "parity")
        )
        pairs = map_batches(sorted_tiles, generate_pairs, _PAIR_SCHEMA).groupBy(
            "a", "b"
        )
        return materialize(
            pairs.agg(F.min("neighbourhood").alias("neighbourhood")), "pairs"
        )

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        def verify_pairs(batches: Batches) -> Batches:
            get_shingles = lru_cache(maxsize=2)(
                lambda text: shingle_set(text, self.words)
            )

            def is_similar(text_a: bytes, text_b: bytes) -> bool:
                shingles_a = get_shingles(text_a)
                shingles_b = get_shingles(text_b)
                n_shared = len(shingles_a & shingles_b)
                return 100 * n_shared >= self.percent * (
                    len(shingles_a) + len(shingles_b) - n_shared
                )

            for batch in batches:
                match_mask = map(
                    is_similar,
                    to_bytes_list(batch["first"]),
                    to_bytes_list(batch["second"]),
                )
                yield batch.drop_columns(["first", "second"]).filter(
                    pa.array(match_mask, pa.bool_())
                )

        # Many nodes may share the same candidate ``a``, so salt that join to avoid skew.
        with_text_a = join_by_key(pairs, texts.toDF("a", "first"), "a", spread_by="b")
        with_both_texts = join_by_key(with_text_a, texts.toDF("b", "second"), "b")
        return map_batches(with_both_texts, verify_pairs, _PAIR_SCHEMA)


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each ``row`` that duplicates an earlier shingle set to the ``first`` row with that set."""
    digests = sketches.filter("n_shingles > 0").select("digest", "row")
    row_ranges = digests.groupBy("digest").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    duplicates = join_by_key(
        digests, row_ranges.filter("first < last"), "digest", spread_by="row"
    )
    return materialize(
        duplicates.filter("row != first").select("row", "first"), "copies"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members."""
    weight = F.ceil(F.col("n_shingles") / TYPICAL_SHINGLE_COUNT).alias("weight")
    members = nodes.select("node", weight, F.explode("buckets").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            F.bit_xor(F.xxhash64("node")).alias("checksum"),
        )
        .filter("first < last")
        .groupBy("total", "first", "last", "checksum")
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = broadcast_if_small(
        materialize(buckets.select("bucket", "total"), "buckets")
    )
    return materialize(
        join_by_key(members, buckets, "bucket", spread_by="node"), "members"
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    block = _assign_block(F.col("total"))
    return members.select(
        "bucket",
        block.alias("first_block"),
        block.alias("second_block"),
        "node",
        F.col("node").alias("label"),
        F.lit(0).alias("side"),
    )


def _build_cross_component_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket except those within its largest component.

    Nodes outside that component are assigned to the first blocks. Each of those blocks is paired
    with itself and with every later block.
    """
    members = _relabel(members.withColumn("label", F.col("node")), labels)
    members = materialize(members, "members")
    mixed_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("label", "weight").alias("largest"),
            F.max("weight").alias("inside"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
        .filter("outside > 0")
    )
    members = join_by_key(
        members, materialize(mixed_buckets, "mixed"), "bucket", spread_by="node"
    )
    in_largest = F.col("label") == F.col("largest")
    n_outside_blocks = _block_count(F.col("outside"))
    block = F.when(
        in_largest, n_outside_blocks + _assign_block(F.col("inside"))
    ).otherwise(_assign_block(F.col("outside")))
    n_paired_blocks = F.when(in_largest, n_outside_blocks).otherwise(
        n_outside_blocks + _block_count(F.col("inside"))
    )
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    ).select(
        "bucket",
        F.least(block, "other").alias("first_block"),
        F.greatest(block, "other").alias("second_block"),
        "node",
        "label",
        F.signum(block - F.col("other")).cast("int").alias("side"),
    )


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_NODES)


def _assign_block(weight: Column) -> Column:
    """Hash bucket and node to a block, so a node is compared with different nodes in each bucket."""
    return F.pmod(F.xxhash64("bucket", "node"), _block_count(weight))


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the ``smallest`` node of its connected component.

    Each task first contracts its local edges into stars, which saves most iterations over the
    full graph.
    """
    star_edges = map_batches(
        edges.hint("rebalance", "neighbourhood"), _contract_to_stars, "a long, b long"
    )
    return materialize(
        connected_components(star_edges).select("node", "smallest"), "labels"
    )


def _contract_to_stars(batches: Batches) -> Batches:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def flush_forest() -> pa.RecordBatch:
        roots, nodes = (
            pa.array(node_ids, pa.int64())
            for node_ids in ([*map(find_root, parents)], [*parents])
        )
        parents.clear()
        return pa.record_batch({"a": roots, "b": nodes})

    for batch in batches:
        for a, b, _ in _rows_of([batch]):
            if (root_a := find_root(a)) != (root_b := find_root(b)):
                parents[max(root_a, root_b)] = min(root_a, root_b)
        if len(parents) >= _NODES_PER_FOREST:
            yield flush_forest()
    yield flush_forest()


def _relabel(
    rows: DataFrame,
    label_mapping: DataFrame,
    spread_by: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Remap ``label`` using the (old, new) columns of ``label_mapping``, keeping unmatched labels."""
    joined = join_by_key(
        rows, label_mapping.toDF("label", "new_label"), "label", "left", spread_by, hot
    )
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from zip(*columns, strict=True)


def _build_pair_batch(pairs: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(pairs, np.int64).reshape(-1, 3).T
    return pa.record_batch(list(columns), ["a", "b", "neighbourhood"])
