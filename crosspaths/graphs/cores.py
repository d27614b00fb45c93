"""Core numbers: the largest k for which a node belongs to a subgraph of minimum degree k.

Every node starts with its degree as an upper bound. Bounds are lowered until each node with bound
k has at least k neighbours with a bound of k or more (Montresor, De Pellegrini and Miorandi,
"Distributed k-Core Decomposition", 2013). Each node tracks this neighbour count as its support,
and an iteration processes only the active nodes, whose support is below their bound. A node's
edges are therefore shuffled when its bound drops, not on every iteration. Active nodes are
hash-partitioned into blocks of bounded size, and each task peels its whole block while holding
the bounds outside it fixed.

If no bound drops below k in an iteration, the k-core is final. Once the unconverged levels fit in
a single block, that block completes the computation, however far the updates cascade within it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from crosspaths.graphs.within_task import peel
from crosspaths.operators.joins import lookup
from crosspaths.session import fits_broadcast
from crosspaths.sources.scratch import materialize, materialize_with_metrics, release

BLOCK_LINKS = 1_000_000

_ARCS_PER_RUN = 256

_FEW_ARCS = 250_000


def compute_core_numbers(edges: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Compute ``(node, degree, core)`` from distinct undirected ``(source, target)`` edges.

    Each task processes about ``block_links`` arcs; the value does not affect the result. This also
    holds for high-degree nodes, as neighbours outside the block are aggregated before the shuffle.
    """
    endpoints = edges.select(explode(array("source", "target")).alias("name"))
    degrees = endpoints.groupBy("name").agg(count("*").alias("degree"))
    nodes = materialize(
        degrees.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    arcs = materialize(_build_indexed_arcs(edges, nodes), "arcs", compression="zstd")
    cores = _refine_core_bounds(arcs, block_links)
    release(arcs)
    return nodes.join(cores, "node").select(col("name").alias("node"), "degree", "core")


def _build_indexed_arcs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand each edge into two arcs, flagging whether ``neighbour`` initially supports ``node``.

    A node's arcs are clustered in runs of bounded length, so counts can be combined map-side.
    """
    for end, other in (("source", "target"), ("target", "source")):
        edges = lookup(
            edges, nodes.toDF(end, f"{end}_degree", f"{end}_no"), end, deal_by=[other]
        )
    source_degree = col("source_degree")
    target_degree = col("target_degree")
    forward = "source_no", "target_no", source_degree, target_degree >= source_degree
    reverse = "target_no", "source_no", target_degree, source_degree >= target_degree
    arcs = stack(lit(2), *forward, *reverse).alias(
        "node", "neighbour", "degree", "supports"
    )
    salt = pmod(F.hash("neighbour"), ceil(col("degree") / _ARCS_PER_RUN))
    return (
        edges.select(arcs)
        .repartition("node", salt)
        .drop("degree")
        .sortWithinPartitions("node")
    )


def _refine_core_bounds(arcs: DataFrame, block_links: int) -> DataFrame:
    """Lower the bounds until every node has enough support, and return ``(node, core)``."""
    degrees = arcs.groupBy("node").agg(
        count("*").alias("degree"), count_if("supports").alias("support")
    )
    bounds = degrees.withColumn("bound", col("degree"))
    is_hub = (col("degree") > _ARCS_PER_RUN).alias("is_hub")
    lacks_support = col("support") < col("bound")
    may_change = lit(True)
    to_release = ()
    while True:
        bounds, metrics = materialize_with_metrics(
            bounds,
            "bounds",
            short_arcs=F.sum(when(lacks_support, col("degree"))),
            unsettled_arcs=F.sum(when(may_change, col("degree"))),
            highest=F.max(when(lacks_support, col("bound"))),
        )
        release(*to_release)
        if not metrics["short_arcs"]:
            return bounds.select("node", col("bound").alias("core"))

        is_last = metrics["unsettled_arcs"] <= block_links
        is_active = may_change if is_last else lacks_support
        n_blocks = 1 if is_last else math.ceil(metrics["short_arcs"] / block_links)
        active = bounds.filter(is_active).select("node", "bound", is_hub)
        # Materialize so a late iteration's few active nodes are broadcast, avoiding an arc shuffle.
        materialized = (
            [] if fits_broadcast(active) else [active := materialize(active, "moving")]
        )
        active_arcs = materialize(
            _join_on_endpoint(arcs.drop("supports"), active, "node"),
            "moving-arcs",
            compression="zstd",
        )
        lowered, lowered_metrics = materialize_with_metrics(
            _lowered(active_arcs, bounds.select("node", "bound", is_active), n_blocks),
            "lowered",
            lowest=F.min("core") + 1,
        )
        updated = bounds.join(lowered, "node", "left").withColumn(
            "core", coalesce("core", "bound")
        )
        if is_last:
            release(active_arcs, *materialized)
            return updated.select("node", "core")

        changes = _compute_support_changes(
            active_arcs, metrics["short_arcs"], lowered, updated
        )
        to_release = bounds, active_arcs, lowered, changes, *materialized
        support = when(lacks_support, 0).otherwise(col("support")) + zeroifnull(
            "change"
        )
        bounds = updated.join(changes, "node", "left").select(
            "node", "degree", support.alias("support"), col("core").alias("bound")
        )
        may_change = col("bound").between(lowered_metrics["lowest"], metrics["highest"])


def _join_on_endpoint(arcs: DataFrame, nodes: DataFrame, end: str) -> DataFrame:
    """Join ``nodes`` to the arcs on endpoint ``end``, avoiding a shuffle if either is small."""
    if fits_broadcast(nodes):
        return arcs.join(broadcast(nodes), end)
    if fits_broadcast(arcs):
        return arcs.join(nodes, end)
    return lookup(arcs, nodes, end, deal_by=["node", "neighbour"])


def _lowered(arcs: DataFrame, neighbours: DataFrame, n_blocks: int) -> DataFrame:
    """Run one peeling iteration and return ``(node, core)`` for nodes whose bound decreased."""
    block, neighbour_block = (
        pmod(xxhash64(end), lit(n_blocks)) for end in ("node", "neighbour")
    )
    is_local = col("is_moving") & (neighbour_block == block)
    neighbour_bounds = neighbours.toDF("neighbour", "far_bound", "is_moving")
    joined = _join_on_endpoint(arcs, neighbour_bounds, "neighbour").select(
        "node",
        "bound",
        when(is_local, col("neighbour")).alias("neighbour"),
        when(~is_local, least("far_bound", "bound")).alias("far_bound"),
        "is_hub",
    )
    hub_counts = (
        joined.filter("is_hub").groupBy(joined.columns).agg(count("*").alias("n_links"))
    )
    return (
        hub_counts.union(joined.filter("NOT is_hub").withColumn("n_links", lit(1)))
        .drop("is_hub")
        .groupBy(block.alias("block"))
        .applyInArrow(peel, "node long, core long")
    )


def _compute_support_changes(
    arcs: DataFrame, n_arcs: int, lowered: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Materialize ``(node, change)``: total support for lowered nodes, negative deltas for others.

    ``arcs`` holds the arcs of the ``lowered`` nodes. ``nodes`` holds every node's bound before the
    iteration (``bound``) and after it (``core``).
    """
    bound = col("bound")
    core = col("core")
    neighbour_core = col("far_core")
    neighbours = nodes.select("node", "core", core == bound).toDF(
        "neighbour", "far_core", "stayed"
    )
    lowered_arcs = _join_on_endpoint(arcs, lowered, "node")
    materialized = []
    if n_arcs <= _FEW_ARCS and fits_broadcast(arcs):
        # Broadcast explicitly: Spark cannot infer that a many-to-one join adds no rows to the arcs.
        joined = broadcast(lowered_arcs).join(neighbours, "neighbour")
    else:
        materialized.append(neighbours := materialize(neighbours, "far-ends"))
        joined = _join_on_endpoint(lowered_arcs, neighbours, "neighbour")
    loses_support = col("stayed") & (core < neighbour_core) & (neighbour_core <= bound)
    changes = stack(lit(2), "node", lit(1), "neighbour", when(loses_support, -1))
    deltas = (
        joined.filter(neighbour_core >= core)
        .select(changes.alias("node", "change"))
        .dropna()
    )
    totals = materialize(
        deltas.groupBy("node").agg(F.sum("change").alias("change")), "changes"
    )
    release(*materialized)
    return totals
