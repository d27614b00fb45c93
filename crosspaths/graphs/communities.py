"""Community detection by weighted modularity, using parallel merging followed by local moves.

At each level, every community selects the neighbour it is most strongly connected to, relative to
the edge weight expected from their volumes, and the graph is contracted along those edges. The
graph shrinks by a constant factor per level. Individual nodes then move between communities while
modularity improves. Ties are broken by hashing ids, so the result does not depend on partitioning.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from crosspaths.operators.joins import join_on
from crosspaths.sources.scratch import materialize, materialize_with_metrics, release


def detect_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each node to a community and return ``(node, group)``.

    The graph is treated as undirected and must have no self-loops. The merge and move phases each
    stop when the estimated gain is at most ``tolerance`` times the modularity reached so far. With
    a tolerance of 0, no single-node move can improve the result.
    """
    symmetric = stack(lit(2), "source", "target", "target", "source").alias(
        "node", "other"
    )
    adjacency, metrics = materialize_with_metrics(
        _sum_edge_weights(edges.select(symmetric, "weight")),
        "ties",
        weight=F.sum("weight"),
    )
    total_weight = float(metrics["weight"] or 1)
    merged = _merge_communities(adjacency, total_weight, tolerance)
    refined = _move_nodes(adjacency, merged, total_weight, tolerance)
    release(adjacency, merged)
    return refined.select("node", "group")


def _merge_communities(
    edges: DataFrame, total_weight: float, tolerance: float
) -> DataFrame:
    """Contract the graph level by level, and materialize each node's ``volume`` and ``group``."""
    members = _compute_node_volumes(edges).withColumn("group", col("node"))
    contracted, total_gain, to_release = edges, 0, []
    for level in count():
        candidates = materialize(
            _find_merge_candidates(contracted, total_weight), "picks"
        )
        merges, metrics = materialize_with_metrics(
            _select_merges(candidates, total_weight, level),
            "mergers",
            gain=_exact_sum(col("gain")),
        )
        members = materialize(_relabel_nodes(members, "group", merges), "members")
        total_gain += metrics["gain"]
        if metrics["gain"] <= tolerance * total_gain:
            release(candidates, merges, *to_release)
            return members
        contracted = _relabel_nodes(
            _relabel_nodes(contracted, "node", merges), "other", merges
        )
        contracted = materialize(_sum_edge_weights(contracted), "ties")
        release(candidates, merges, *to_release)
        to_release = [members, contracted]


def _move_nodes(
    edges: DataFrame, members: DataFrame, total_weight: float, tolerance: float
) -> DataFrame:
    """Move nodes to their best neighbouring community until the gain is within tolerance.

    Moving all nodes at once would make neighbours oscillate, so each iteration samples one in
    ``modulus``. An iteration that does not increase modularity is rolled back and the next samples
    fewer nodes. Modularity therefore increases monotonically, which guarantees termination.
    """

    def evaluate_moves(members: DataFrame) -> tuple[DataFrame, dict[str, float]]:
        return materialize_with_metrics(
            _find_best_communities(edges, members, total_weight),
            "options",
            fit=_exact_sum(col("fit")),
            gain=_exact_sum(col("best_fit") - col("fit")),
            n_restless=count_if(col("best_fit") > col("fit")),
        )

    (scores, metrics), modulus = evaluate_moves(members), 2
    for iteration in count():
        if metrics["gain"] <= tolerance * max(metrics["fit"], 0):
            return scores
        should_move = (col("best_fit") > col("fit")) & (
            xxhash64("node", lit(iteration)) % modulus == 0
        )
        group = when(should_move, col("best_group")).otherwise(col("group"))
        new_scores, new_metrics = evaluate_moves(
            scores.select("node", "volume", group.alias("group"))
        )
        if new_metrics["fit"] > metrics["fit"]:
            release(scores)
            scores = new_scores
            metrics = new_metrics
            modulus = 2
        else:
            release(new_scores)
            modulus = min(2 * modulus, metrics["n_restless"])


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order; return 0 for empty input."""
    return coalesce(F.sum(value.cast("decimal(28,6)")), lit(0)).cast("double")


def _hash_coin_flip(node_col: str, seed: int) -> Column:
    return xxhash64(node_col, lit(seed)) >= 0


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _compute_node_volumes(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.sum("weight").cast("double").alias("volume"))


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = join_on(
        df, merges.select(col("node").alias(column), "host"), [column], "left"
    )
    return joined.withColumn(column, coalesce("host", column)).drop("host")


def _find_merge_candidates(edges: DataFrame, total_weight: float) -> DataFrame:
    """Find each node's best merge target ``other`` among neighbours with a positive ``gain``.

    Gains are normalized by both volumes for ranking, so hubs are not favoured by size alone.
    """
    volumes = _compute_node_volumes(edges)
    volume_product = col("volume") * col("other_volume")
    sort_key = struct(
        col("gain") / sqrt(volume_product),
        xxhash64(least("node", "other"), greatest("node", "other")),
        "other",
        "gain",
    )
    cross_edges = join_on(edges.filter(col("node") != col("other")), volumes, ["node"])
    return (
        join_on(cross_edges, volumes.toDF("other", "other_volume"), ["other"])
        .withColumn("gain", col("weight") - volume_product / total_weight)
        .filter(col("gain") > 0)
        .groupBy("node", "volume")
        .agg(F.max(sort_key).alias("pick"))
        .select("node", "volume", "pick.other", "pick.gain")
    )


def _select_merges(candidates: DataFrame, total_weight: float, level: int) -> DataFrame:
    """Select the candidate merges to apply and return ``(node, host, gain)``.

    Nodes that target each other always merge. Any other node merges if its target is in such a
    pair, if no node targets it, or if a hash-based coin flip allows it, which breaks up long
    chains. It is skipped if the volume of other nodes with the same target would cancel its gain.
    """
    incoming_volumes = candidates.groupBy("other").agg(F.sum("volume").alias("crowd"))
    joined = join_on(candidates, incoming_volumes, ["other"])
    joined = join_on(
        joined, incoming_volumes.toDF("node", "own_crowd"), ["node"], "left"
    )
    merge_targets = candidates.select("node", "other").toDF("other", "others_pick")
    joined = join_on(joined, merge_targets, ["other"], "left")
    joined = join_on(
        joined, merge_targets.toDF("others_pick", "third_pick"), ["others_pick"], "left"
    )

    is_mutual = col("others_pick") == col("node")
    joins_pair = col("third_pick") == col("other")
    can_merge = col("own_crowd").isNull() | (
        _hash_coin_flip("node", level) & ~_hash_coin_flip("other", level)
    )
    penalty = col("volume") * (col("crowd") - col("volume")) / (2 * total_weight)
    target = when(joins_pair, least("other", "others_pick")).otherwise(col("other"))
    should_merge = is_mutual | ((joins_pair | can_merge) & (col("gain") > penalty))
    return joined.filter(should_merge).select("node", target.alias("host"), "gain")


def _find_best_communities(
    edges: DataFrame, members: DataFrame, total_weight: float
) -> DataFrame:
    """Score each node's current community (``fit``) and its best candidate (``best_fit``)."""
    neighbours = members.select(
        col("node").alias("other"), col("group").alias("option")
    )
    current = members.select(
        "node", col("group").alias("option"), lit(0).alias("weight")
    )
    candidates = (
        join_on(edges, neighbours, ["other"])
        .select(current.columns)
        .unionByName(current)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = members.groupBy(col("group").alias("option")).agg(
        F.sum("volume").alias("size")
    )
    is_current = col("option") == col("group")
    remaining_volume = col("size") - when(is_current, col("volume")).otherwise(0.0)
    score = col("weight") - col("volume") * remaining_volume / total_weight
    return (
        join_on(join_on(candidates, volumes, ["option"]), members, ["node"])
        .groupBy("node", "volume", "group")
        .agg(
            F.max(when(is_current, score)).alias("fit"),
            F.max(score).alias("best_fit"),
            F.max(struct(score, "option"))["option"].alias("best_group"),
        )
    )
