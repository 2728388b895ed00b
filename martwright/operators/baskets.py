"""Compute exact item co-occurrence counts for baskets of any size.

The counts form a sparse co-occurrence matrix that is aggregated tile by tile. Each basket is split
into chunks of bounded size, and a tile is a pair of chunks, so a very large basket is distributed
across tasks. Each task pre-aggregates its tiles, so only partial counts are shuffled rather than
every item pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.keyed import join_by_key, semi_join
from martwright.session import shuffle_partitions
from martwright.sources.scratch import materialize

ITEMS_PER_CHUNK = 256


def co_occurrence(
    line_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int = 2,
    items_per_piece: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Return pairs ``a < b`` that share at least ``min_baskets`` baskets, with counts and ``lift``.

    The counts are ``baskets_both``, ``baskets_a`` and ``baskets_b``. Line items are deduplicated,
    and items with support below ``min_baskets`` are pruned before pairs are generated.
    """
    basket_items = materialize(
        line_items.select(basket_col, item_col).dropna().distinct(), "basket-members"
    )
    basket_items = basket_items.toDF("basket", "item")
    basket_sizes = basket_items.groupBy("basket").count()
    num_baskets = basket_sizes.count()
    support = basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    support = materialize(support, "item-support")

    chunks = _pieces(
        semi_join(basket_items, support, "item"), basket_sizes, items_per_piece
    )
    pairs = _pairs_within_chunks(chunks).union(_pairs_across_chunks(chunks))
    pair_counts = pairs.groupBy("a", "b").agg(F.count("*").alias("baskets_both"))
    pair_counts = pair_counts.filter(F.col("baskets_both") >= min_baskets)

    pair_stats = join_by_key(pair_counts, support.toDF("a", "baskets_a"), "a")
    pair_stats = join_by_key(pair_stats, support.toDF("b", "baskets_b"), "b")
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pair_stats.withColumn(
        "lift", F.col("baskets_both") * float(num_baskets) / support_product
    )


def _pieces(
    basket_items: DataFrame, basket_sizes: DataFrame, items_per_piece: int
) -> DataFrame:
    """Collect items into bounded-size arrays, hash-partitioning large baskets into chunks."""
    num_chunks = F.ceil(F.col("count") / items_per_piece).alias("pieces")
    large_baskets = basket_sizes.select("basket", num_chunks).filter("pieces > 1")
    chunks = (
        join_by_key(basket_items, large_baskets, "basket", "left", spread_by="item")
        .fillna({"pieces": 1})
        .groupBy(
            "basket", "pieces", F.pmod(F.xxhash64("item"), "pieces").alias("piece")
        )
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return materialize(chunks.filter("pieces > 1 or size(items) > 1"), "basket-pieces")


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    """Generate the item pairs within each chunk."""
    later_items = F.slice("items", F.col("at") + 2, F.size("items"))
    exploded = chunks.select("items", F.posexplode("items").alias("at", "a"))
    return exploded.select("a", F.explode(later_items).alias("b"))


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    """Generate the item pairs between different chunks of the same basket."""
    split_baskets = chunks.filter("pieces > 1")
    later_chunks = split_baskets.filter("piece > 0").selectExpr(
        "basket", "items as others", "explode(sequence(0, piece - 1)) as piece"
    )
    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    return (
        later_chunks.repartition(
            shuffle_partitions(chunks.sparkSession), "basket", "piece"
        )
        .join(split_baskets, ["basket", "piece"])
        .selectExpr("others", "explode(items) as x")
        .selectExpr("x", "explode(others) as y")
        .selectExpr("least(x, y) as a", "greatest(x, y) as b")
    )
