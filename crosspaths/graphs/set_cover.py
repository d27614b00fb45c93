"""Greedy set cover of spatial points, computed in parallel across map tiles.

The greedy algorithm repeatedly selects the set with the most uncovered weight, breaking ties by
smallest id. Each choice may depend on the previous one (along a road, for example), so selection
runs within tasks: each pass partitions the map into tiles of bounded row count, and each tile
covers its own points greedily. A set spanning several tiles is selected only if all of them chose
it. The few points left uncovered lie along tile boundaries, so the next pass can use much larger
tiles.

If the input fits in one tile, the result matches the sequential algorithm exactly. Otherwise it
differs only near tile boundaries. The globally best set is chosen first by every tile it spans, so
each pass makes progress.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from crosspaths.graphs.within_task import greedy_choices
from crosspaths.operators.joins import anti_join, semi_join
from crosspaths.operators.positions import AXES, with_tiles
from crosspaths.sources.scratch import materialize, materialize_with_count, release

MAX_TILE_ROWS = 500_000


def greedy_set_cover(
    memberships: DataFrame, max_tile_rows: int = MAX_TILE_ROWS
) -> DataFrame:
    """Return ``(set_id, pass_no)`` for sets covering all points in ``(set_id, x_m, y_m, weight)``.

    Ids must be strings and weights positive. A task holds at most ``max_tile_rows`` memberships,
    unless a single point has more. The result is independent of row order and partitioning.
    """
    uncovered, n_uncovered = materialize_with_count(memberships, "uncovered")
    selected = [memberships.select("set_id", lit(0).alias("pass_no")).limit(0)]
    while n_uncovered:
        if n_uncovered > max_tile_rows:
            tiled = with_tiles(uncovered, max_tile_rows)
        else:
            tiled = uncovered.withColumn("tile", lit("whole map"))
        consensus = _select_consensus_sets(uncovered, tiled).withColumn(
            "pass_no", lit(len(selected))
        )
        selected.append(materialize(consensus, "taken-sets"))
        covered = semi_join(uncovered, selected[-1], "set_id")
        previous_uncovered = uncovered
        uncovered, n_uncovered = materialize_with_count(
            anti_join(uncovered, covered, *AXES), "uncovered"
        )
        release(previous_uncovered)
    return reduce(DataFrame.union, selected)


def _select_consensus_sets(uncovered: DataFrame, tiled: DataFrame) -> DataFrame:
    """Return the sets chosen by every tile in which they have an uncovered point."""
    gains = uncovered.groupBy("set_id").agg(
        F.sum("weight").alias("gain"), count("*").alias("n_elements")
    )
    return (
        tiled.select("tile", "set_id", concat_ws(" ", *AXES).alias("element"), "weight")
        .join(gains, "set_id")
        .groupBy("tile")
        .applyInArrow(greedy_choices, "set_id string, n_elements long, n_votes long")
        .groupBy("set_id", "n_elements")
        .agg(F.sum("n_votes").alias("n_votes"))
        .filter(col("n_votes") == col("n_elements"))
        .select("set_id")
    )
