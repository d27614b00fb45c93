"""Planar station coordinates, radius joins and adaptive spatial tiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    try_subtract,
)

from crosspaths.functions.times import floor_div

AXES = ["x_m", "y_m"]

# A tile is a square with a side of 2**power metres; power 0 is a single position.
_TILE_POWERS = [0, *range(6, 31, 2)]


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return ``(station_id, x_m, y_m)`` for stations that have both coordinates."""
    return stations.select("station_id", *AXES).dropna()


def join_within_radius(
    centres: DataFrame, points: DataFrame, radius_m: int
) -> DataFrame:
    """Join each centre to the points at most ``radius_m`` away, adding ``distance_m``.

    Both tables must have ``x_m`` and ``y_m`` and share no other column names. The result keeps the
    centre's coordinates. Only the 3x3 grid cells around each centre are searched, with the cell
    size equal to the radius.
    """
    grid_cells = {f"square_{axis}": floor_div(col(axis), radius_m) for axis in AXES}
    for name, cell in grid_cells.items():
        centres = centres.withColumn(name, explode(sequence(cell - 1, cell + 1)))
    axis_aliases = {axis: f"other_{axis}" for axis in AXES}
    dx, dy = (
        try_subtract(axis, alias).cast("double") for axis, alias in axis_aliases.items()
    )
    return (
        centres.join(
            points.withColumns(grid_cells).withColumnsRenamed(axis_aliases),
            list(grid_cells),
        )
        .withColumn("distance_m", sqrt(dx * dx + dy * dy))
        .filter(col("distance_m") <= radius_m)
        .drop(*grid_cells, *axis_aliases.values())
    )


def with_tiles(df: DataFrame, max_rows: int) -> DataFrame:
    """Add ``tile``: the row's largest hierarchical grid cell with at most ``max_rows`` rows.

    Tiles are small in dense areas and large in sparse ones. Rows at the same position always share
    a tile, even if they exceed ``max_rows``.
    """
    power = col("power")
    cell_coords = (call_function("shiftright", axis, power) for axis in AXES)
    candidate_tiles = (
        df.groupBy(*AXES)
        .count()
        .withColumn("power", explode(lit(_TILE_POWERS)))
        .withColumn("tile", concat_ws(" ", power, *cell_coords))
    )
    tile_counts = candidate_tiles.groupBy("tile", "power").agg(
        F.sum("count").alias("load")
    )
    eligible_tiles = tile_counts.filter(
        (col("load") <= max_rows) | (power == 0)
    ).select("tile")
    tiles = (
        candidate_tiles.join(eligible_tiles, "tile")
        .groupBy(*AXES)
        .agg(max_by("tile", power).alias("tile"))
    )
    return df.join(tiles, AXES)
