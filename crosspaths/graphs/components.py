"""Connected components by alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the component size, and the edge count never grows. High-degree nodes,
such as the centre of a large component, are salted across tasks to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from crosspaths.operators.joins import salted_lookup
from crosspaths.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its undirected component, as ``group``."""
    edges, n_changed = materialize_with_count(
        input_edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
        .distinct(),
        "edges",
    )
    while n_changed:
        previous_edges = edges
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges.select("high", "low"))),
            "edges",
            n_moved=count_if("moved"),
        )
        release(previous_edges)
        n_changed = metrics["n_moved"]
    labels = edges.select(col("high").alias("node"), col("low").alias("group"))
    return nodes.join(labels, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    return salted_lookup(edges, min_neighbours, ["low"], col("high"), "left").select(
        "high",
        coalesce("lower", "low").alias("low"),
        col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_rewired = col("low") != col("lowest")
    return (
        salted_lookup(edges, min_neighbours, ["high"], col("low"))
        .select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def label_groups(members: DataFrame) -> DataFrame:
    """Turn ``(node, group)`` into ``(node, name, size)``; a group's name is its smallest node."""
    groups = members.groupBy("group").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    return salted_lookup(members, groups, ["group"], col("node")).select(
        "node", "name", "size"
    )
