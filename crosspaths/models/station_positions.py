"""Estimate station coordinates from phone movements between stations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    hypot,
    lit,
    percentile_approx,
    stack,
)

from crosspaths.operators.joins import salted_lookup
from crosspaths.operators.moves import move_counts
from crosspaths.operators.positions import AXES, get_station_positions
from crosspaths.sources.scratch import materialize

# Weights are fixed-point integers (millionths), so their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class PositionEstimates:
    """The result of ``estimate_positions``."""

    rows: DataFrame

    @property
    def estimates(self) -> DataFrame:
        """``(station_id, est_x_m, est_y_m, offset_m)``, with offsets from registered positions."""
        return self.rows.select("station_id", "est_x_m", "est_y_m", "offset_m")

    def evaluate(self) -> dict[str, float | None]:
        """Return the mean offset from known positions, alongside a neighbour-median baseline."""
        metrics = self.rows.agg(
            count("offset_m").alias("n_placed"),
            avg("offset_m").alias("mean_offset_m"),
            avg("median_offset_m").alias("mean_offset_of_medians_m"),
        )
        return metrics.first().asDict()

    def completed_register(self, stations: DataFrame) -> DataFrame:
        """Impute the register's missing coordinates and stations, flagging them ``estimated``."""
        missing_position = col("x_m").isNull() | col("y_m").isNull()
        imputed = {
            axis: coalesce(axis, F.round(f"est_{axis}").try_cast("long"))
            for axis in AXES
        }
        return (
            stations.join(self.estimates, "station_id", "full")
            .withColumns(
                {**imputed, "estimated": missing_position & col("est_x_m").isNotNull()}
            )
            .select(*stations.columns, "estimated")
        )


def estimate_positions(events: DataFrame, stations: DataFrame) -> PositionEstimates:
    """Estimate each station's position as the weighted mean of its neighbours' known positions.

    Neighbours are stations linked by a move, and an estimate needs at least one with a known
    position. A neighbour's weight is the move count between the two stations divided by its degree,
    because most moves are between nearby stations while interchanges draw traffic from everywhere.
    A station's registered position is not used in its own estimate, so a large offset suggests an
    error in the register.
    """
    both_directions = stack(lit(2), "source", "target", "target", "source")
    edges = materialize(
        move_counts(events)
        .select(both_directions.alias("sought_id", "station_id"), "weight")
        .groupBy("sought_id", "station_id")
        .agg(F.sum("weight").alias("n_moves")),
        "ties",
    )
    known_positions = get_station_positions(stations)
    degrees = edges.groupBy("station_id").agg(count("*").alias("n_ties"))
    anchors = degrees.join(known_positions, "station_id")
    weight = ceil(_WEIGHT_SCALE * col("n_moves") / col("n_ties")).cast("decimal(18, 0)")

    def weighted_mean(axis: str) -> Column:
        weighted_sum = F.sum(weight * col(axis).cast("decimal(19, 0)"))
        return (weighted_sum.cast("double") / F.sum(weight)).alias(f"est_{axis}")

    def approx_median(axis: str) -> Column:
        """Compute the median from bounded-size sketches, exact up to thousands of neighbours."""
        lower, upper = (
            percentile_approx(sign * col(axis), 0.5) * sign for sign in (1.0, -1.0)
        )
        return ((lower + upper) / 2).alias(f"median_{axis}")

    def compute_offset(prefix: str) -> Column:
        return hypot(*(col(f"{prefix}_{axis}") - col(axis) for axis in AXES))

    estimates = (
        salted_lookup(edges, anchors, ["station_id"], col("sought_id"))
        .groupBy(col("sought_id").alias("station_id"))
        .agg(*map(weighted_mean, AXES), *map(approx_median, AXES))
        .join(known_positions, "station_id", "left")
        .withColumns(
            {
                "offset_m": compute_offset("est"),
                "median_offset_m": compute_offset("median"),
            }
        )
    )
    return PositionEstimates(materialize(estimates, "position-estimates"))
