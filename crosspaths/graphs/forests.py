"""Roots, depths and subtree sizes of a forest, by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from crosspaths.operators.joins import join_on
from crosspaths.sources.scratch import materialize_with_metrics, release


def describe_forest(parents: DataFrame) -> DataFrame:
    """Turn acyclic ``(node, parent)`` into ``(node, parent, root, depth, n_descendants)``.

    A root has a null parent. Every iteration doubles the distance covered up and down the tree,
    so a chain of a million nodes takes twenty iterations, each with one row per node.
    """
    state = parents.select(
        "node",
        "parent",
        col("parent").alias("jump"),
        coalesce("parent", "node").alias("root"),
        col("parent").isNotNull().cast("int").alias("depth"),
        lit(1).cast("bigint").alias("n_in_sight"),
    )
    to_release = []
    while True:
        state, metrics = materialize_with_metrics(
            state, "forest", n_climbing=count("jump")
        )
        release(*to_release)
        if metrics["n_climbing"] == 0:
            n_descendants = (col("n_in_sight") - 1).alias("n_descendants")
            return state.select("node", "parent", "root", "depth", n_descendants)
        state, to_release = _pointer_jump_step(state), [state]


def _pointer_jump_step(state: DataFrame) -> DataFrame:
    """Run one pointer-doubling iteration.

    ``jump`` is the ancestor at the current jump distance, or null if the root is closer than that.
    ``root`` is the furthest ancestor reached, ``depth`` is its distance, and ``n_in_sight`` counts
    the node and its descendants closer than the jump distance.
    """
    ancestors = state.select(
        col("node").alias("jump"), struct("jump", "root", "depth").alias("beyond")
    )
    descendant_counts = (
        state.filter(col("jump").isNotNull())
        .groupBy(col("jump").alias("node"))
        .agg(F.sum("n_in_sight").alias("n_below"))
    )
    return join_on(
        state.join(descendant_counts, "node", "left"), ancestors, ["jump"], "left"
    ).select(
        "node",
        "parent",
        "beyond.jump",
        coalesce("beyond.root", "root").alias("root"),
        (col("depth") + coalesce("beyond.depth", lit(0))).alias("depth"),
        (col("n_in_sight") + coalesce("n_below", lit(0))).alias("n_in_sight"),
    )
