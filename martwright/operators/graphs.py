"""Connected components and PageRank, implemented with joins and aggregations.

No step collects a node's neighbours into a list, so a high-degree node is just a hot key, and is
salted. Each iteration's state is checkpointed to the shared folder, and released once the next
checkpoint is written. Losing an executor costs only the current iteration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import all_of
from martwright.operators.keyed import SALT, HotKeys, join_by_key
from martwright.session import SHUFFLE_PARTITIONS, shuffle_partitions, with_settings
from martwright.sources.scratch import materialize, rolling, scratch_path

STEPS_PER_WRITE = 8
TRANSITIONS_PER_PARTITION = 200_000
MIN_TOLERANCE = 1e-12


def build_identity_edges(
    df: DataFrame, node_column: str, identities: Sequence[Sequence[Column]]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect rows matching on all columns of any one identity.

    An identity containing a null matches nothing. Each row is linked only to the smallest node
    that shares its values, so a group of n rows produces n - 1 edges.
    """
    identity_keys = [
        F.when(
            all_of(column.isNotNull() for column in columns),
            F.array(F.lit(str(index)), *(column.cast("string") for column in columns)),
        )
        for index, columns in enumerate(identities)
    ]
    identities_df = df.select(
        F.col(node_column).alias("b"),
        F.explode(F.array(*identity_keys)).alias("identity"),
    )
    identities_df = identities_df.filter(F.isnotnull("identity"))
    groups_df = identities_df.groupBy("identity").agg(
        F.min("b").alias("a"), F.max("b").alias("largest")
    )
    edges_df = join_by_key(
        identities_df, groups_df.filter("a < largest"), "identity", spread_by="b"
    )
    return edges_df.filter("a < b").select("a", "b")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with its component's ``smallest`` node and ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node is mapped to the
    node with the lowest hash among itself and its neighbours, and nodes with the same target are
    merged. The graph shrinks by a constant factor per round, so even a long chain needs only
    logarithmically many rounds. The first round compares node ids instead of hashes, which
    contracts a star centred on its smallest node in a single round.
    """
    rounds: list[tuple[DataFrame, HotKeys]] = []
    with rolling("edges") as checkpoint:
        edges_df = checkpoint(edges_df)
        while num_edges := edges_df.count():
            sort_key = (
                F.xxhash64("other", F.lit(len(rounds))) if rounds else F.col("other")
            )
            targets_df = materialize(
                _choose_contraction_targets(edges_df, sort_key), "moves"
            )
            hot_keys = HotKeys.counted(targets_df, "node", "degree", 2 * num_edges)
            rounds.append((targets_df.drop("degree"), hot_keys))
            edges_df = checkpoint(_contract_edges(edges_df, *rounds[-1]))
    if not rounds:
        return edges_df.selectExpr("a as node", "a as smallest", "0L as size").limit(0)

    labels_df, _ = rounds.pop()
    for targets_df, hot_keys in reversed(rounds):
        joined_df = join_by_key(
            targets_df,
            labels_df.toDF("label", "final"),
            "label",
            "left",
            "node",
            hot_keys,
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    labels_df = materialize(labels_df, "labels") if rounds else labels_df
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return join_by_key(labels_df, components_df, "label", spread_by="node").drop(
        "label"
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute ``weight_in`` and ``score`` for each ``node`` in edges ``(source, target, weight)``.

    A random surfer follows an edge, chosen by weight, with probability ``damping``. Otherwise,
    or at a dangling node, the surfer teleports to a random node. Iteration stops once the L1
    error of the scores is guaranteed to be within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    if tolerance < MIN_TOLERANCE:
        raise ValueError(
            f"floating-point sums cannot reach a tolerance below {MIN_TOLERANCE}"
        )
    edges_df = materialize(edges_df, "edges")
    nodes_df = materialize(_compute_node_weights(edges_df), "nodes")
    num_nodes, num_dangling = nodes_df.agg(
        F.count("*"), F.count_if(F.col("weight_out") == 0)
    ).collect()[0]
    if num_nodes == 0:
        return nodes_df.select("node", "weight_in", F.lit(0.0).alias("score"))

    # Every iteration has the same plan and known sizes, so AQE would only split it into many small
    # jobs. Iterate in a session with AQE disabled, and pass data between sessions through files.
    spark = edges_df.sparkSession
    hot_keys = HotKeys.scan(edges_df, "source")
    required_partitions = math.ceil(
        (edges_df.count() + num_nodes) / TRANSITIONS_PER_PARTITION
    )
    num_partitions = str(min(required_partitions, shuffle_partitions(spark)))
    no_aqe_spark = with_settings(
        spark,
        {SHUFFLE_PARTITIONS: num_partitions, "spark.sql.adaptive.enabled": "false"},
    )
    transitions_df = _build_transitions(edges_df, nodes_df, hot_keys)
    scratch_dir = scratch_path(spark, "page-rank")
    transitions_df.write.parquet(f"{scratch_dir}/routes")
    transitions_df = no_aqe_spark.read.schema(transitions_df.schema).parquet(
        f"{scratch_dir}/routes"
    )
    transitions_df = transitions_df.repartition("node", SALT).persist()

    ranks_df = transitions_df.filter("dead_end is not null").select(
        "node", F.lit(1 / num_nodes).alias("rank")
    )
    total_mass = 1.0
    dangling_mass = num_dangling / num_nodes
    error_bound = 1.0
    with rolling("ranks") as checkpoint:
        while error_bound > tolerance:
            # Hold the teleport mass constant between checkpoints so the iterations form one job.
            teleport_mass = (1 - damping) * total_mass + damping * dangling_mass
            for _ in range(STEPS_PER_WRITE):
                ranks_df = _pagerank_step(
                    hot_keys.copy(ranks_df, "node"),
                    transitions_df,
                    damping,
                    teleport_mass / num_nodes,
                )
            ranks_df = checkpoint(ranks_df)
            total_mass, dangling_mass, rank_delta = ranks_df.selectExpr(
                "sum(rank)", "sum(if(dead_end, rank, 0))", "sum(abs(rank - before))"
            ).collect()[0]
            residual_bound = damping * rank_delta + abs(
                (1 - damping) * total_mass + damping * dangling_mass - teleport_mass
            )
            error_bound = residual_bound / (1 - damping) / total_mass
        scores_df = ranks_df.select("node", (F.col("rank") / total_mass).alias("score"))
        scores_df.write.parquet(f"{scratch_dir}/scores")
    transitions_df.unpersist()
    scores_df = spark.read.schema(scores_df.schema).parquet(f"{scratch_dir}/scores")
    return nodes_df.select("node", "weight_in").join(scores_df, "node")


def _choose_contraction_targets(edges_df: DataFrame, sort_key: Column) -> DataFrame:
    """Return each ``node`` with its contraction target as ``label``, and its ``degree``."""
    neighbours_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) as (node, other)"
    )
    target = F.min_by("other", F.struct(sort_key, "other"))
    return neighbours_df.groupBy("node").agg(
        target.alias("label"), F.expr("count(*) div 2 as degree")
    )


def _contract_edges(
    edges_df: DataFrame, targets_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    relabelled_df = join_by_key(
        edges_df, targets_df.toDF("a", "x"), "a", spread_by="b", hot=hot_keys
    )
    relabelled_df = join_by_key(
        relabelled_df, targets_df.toDF("b", "y"), "b", spread_by="a", hot=hot_keys
    )
    return (
        relabelled_df.filter("x != y")
        .selectExpr("least(x, y) as a", "greatest(x, y) as b")
        .distinct()
    )


def _compute_node_weights(edges_df: DataFrame) -> DataFrame:
    outgoing_df = edges_df.selectExpr(
        "source as node", "weight as weight_out", "0 as weight_in"
    )
    incoming_df = edges_df.selectExpr(
        "target as node", "0 as weight_out", "weight as weight_in"
    )
    totals = (F.sum(name).alias(name) for name in ("weight_out", "weight_in"))
    return outgoing_df.union(incoming_df).groupBy("node").agg(*totals)


def _build_transitions(
    edges_df: DataFrame, nodes_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute each edge's transition probability (``share``), and add zero-weight self-loops.

    The self-loops keep nodes without incoming edges in the result, and carry the ``dead_end`` flag.
    """
    outgoing_df = edges_df.withColumnRenamed("source", "node")
    transitions_df = join_by_key(
        outgoing_df, nodes_df, "node", spread_by="target", hot=hot_keys
    ).selectExpr("node", "target", "weight / weight_out as share", "null as dead_end")
    self_loops_df = nodes_df.selectExpr(
        "node", "node as target", "0D", "weight_out = 0"
    )
    return hot_keys.spread(transitions_df.union(self_loops_df), "node", by="target")


def _pagerank_step(
    ranks_df: DataFrame,
    transitions_df: DataFrame,
    damping: float,
    teleport_per_node: float,
) -> DataFrame:
    """Run one iteration. Transitions are pre-partitioned; only ranks and partial sums shuffle."""
    return (
        transitions_df.join(
            ranks_df.select("node", SALT, "rank").hint("shuffle_hash"), ["node", SALT]
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            (F.expr("sum(rank * share)") * damping + teleport_per_node).alias("rank"),
            F.expr("max(if(dead_end is not null, rank, null)) as before"),
            F.expr("max(dead_end) as dead_end"),
        )
    )
