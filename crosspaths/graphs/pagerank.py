"""Weighted PageRank with a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack

from crosspaths.operators.joins import LANE, join_in_lanes, join_on, lookup
from crosspaths.operators.skew import compute_salt_counts
from crosspaths.session import fits_broadcast
from crosspaths.sources.scratch import materialize, materialize_with_metrics, release

_CHECKPOINT_INTERVAL = 5

_JoinFn = Callable[[DataFrame, DataFrame], DataFrame]


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` for every node in ``edges``, with scores summing to 1.

    Each node distributes its score in proportion to its outgoing edge weights. Dangling nodes
    distribute theirs uniformly over all nodes. A hub's edges are salted across tasks, and only its
    score is replicated to each.
    """
    edges = materialize(edges, "edges")
    endpoints = stack(lit(2), "source", "weight", "target", lit(0).cast("bigint"))
    nodes, metrics = materialize_with_metrics(
        edges.select(endpoints.alias("node", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow")),
        "nodes",
        n_nodes=count("*"),
        n_dead_ends=count_if(col("outflow") == 0),
    )
    uniform_prob = 1 / max(metrics["n_nodes"], 1)
    transitions = materialize(
        _build_transitions(edges, nodes, uniform_prob, metrics["n_dead_ends"]),
        "transitions",
    )
    join_on_source = _make_source_join(transitions, nodes)
    release(edges, nodes)

    to_release = []
    scores = transitions.groupBy("target").agg(F.sum("restart")).toDF("source", "score")
    contribution = (1 - damping) * col("restart") + damping * col("share") * col(
        "score"
    )
    for iteration in range(1, iterations + 1):
        joined = join_on_source(transitions, scores)
        scores = (
            joined.groupBy("target").agg(F.sum(contribution)).toDF("source", "score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores, "scores")
            release(*to_release)
            to_release = [scores]
    return scores.filter(col("source").isNotNull()).toDF("node", "score")


def _make_source_join(edges: DataFrame, nodes: DataFrame) -> _JoinFn:
    """Build a many-to-one join on ``source`` for DataFrames with the same skew as ``edges``.

    Salt counts are computed once and reused for every join.
    """
    join_keys = ["source"]
    if fits_broadcast(nodes):
        return lambda df, node_df: join_on(df, node_df, join_keys)
    salt_args = compute_salt_counts(edges, join_keys), F.hash("target")
    return lambda df, node_df: join_in_lanes(
        df, node_df, join_keys, "inner", *salt_args
    ).drop(LANE)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float, n_dangling: int
) -> DataFrame:
    """Build ``(source, target, share, restart)`` rows so an iteration is one join and one sum.

    Every node has one row for its ``restart`` probability. A null sentinel node represents all
    dangling nodes: it receives their combined score and redistributes it uniformly, which avoids
    a separate job per iteration to sum their scores.
    """
    join_on_source = _make_source_join(edges, nodes)
    if n_dangling:
        edges = edges.unionByName(
            _sum_weights_to_dangling_nodes(edges, nodes), allowMissingColumns=True
        )
        self_loop = edges.sparkSession.range(1).select(
            lit(None), lit(n_dangling * uniform_prob)
        )
        dangling_shares = nodes.select("node", lit(uniform_prob).alias("share")).union(
            self_loop
        )
        restarts = dangling_shares.select(lit(None), "node", "share", "share")
    else:
        restarts = nodes.select("node", "node", lit(0.0), lit(uniform_prob))
    edge_transitions = join_on_source(edges, nodes.toDF("source", "outflow")).select(
        "source",
        "target",
        (col("weight") / col("outflow")).alias("share"),
        lit(0.0).alias("restart"),
    )
    return edge_transitions.union(restarts)


def _sum_weights_to_dangling_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum the weights of edges into dangling nodes by source, returning ``(source, weight)``."""
    dangling_nodes = nodes.filter(col("outflow") == 0).select(
        col("node").alias("target")
    )
    edges_to_dangling = lookup(
        edges, dangling_nodes, "target", "left_semi", deal_by=["source"]
    )
    return edges_to_dangling.groupBy("source").agg(F.sum("weight").alias("weight"))
