"""Station usage and movement between stations, with or without an outbreak."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, stack, struct, when

from crosspaths.functions.times import night_seconds, sum_seconds
from crosspaths.graphs.communities import detect_communities
from crosspaths.graphs.components import label_groups
from crosspaths.graphs.pagerank import pagerank
from crosspaths.operators.events import TIMELINE_KEYS, drop_null_ids, with_case_flag
from crosspaths.operators.moves import move_counts, moves
from crosspaths.operators.scan import RunningSum, ordered_scan
from crosspaths.operators.skew import HotKeys, find_hot_keys
from crosspaths.operators.stays import counted_stays, stay_length, with_neighbours


def compute_station_peak_occupancy(events: DataFrame) -> DataFrame:
    """Compute each station's peak occupancy, when it was first reached, and the total dwell time.

    Stays include both endpoints. A person is counted once where two of their stays share one.
    """
    hot_keys = find_hot_keys(events)
    stays = with_neighbours(counted_stays(drop_null_ids(events), hot_keys), hot_keys)
    arrival_flag = (~col("previous_exit_ts").eqNullSafe(col("enter_ts"))).cast("int")
    departure_flag = (~col("next_enter_ts").eqNullSafe(col("exit_ts"))).cast("int")
    entry_cols = ["enter_ts", arrival_flag, lit(0), stay_length()]
    exit_cols = ["exit_ts", -departure_flag, departure_flag, lit(0).cast("bigint")]
    endpoints = stack(lit(2), *entry_cols, *exit_cols).alias(
        "ts", "change", "departs", "seconds"
    )
    occupancy_deltas = (
        stays.select("station_id", endpoints)
        .groupBy("station_id", "ts")
        .agg(
            F.sum("change").alias("change"),
            F.sum("departs").alias("n_departing"),
            sum_seconds(col("seconds")).alias("seconds"),
        )
    )
    running_occupancy = ordered_scan(
        occupancy_deltas,
        ["station_id"],
        ["ts"],
        hot_keys.stations,
        n_remaining=RunningSum("change"),
    )
    return (
        running_occupancy.groupBy(
            "station_id", (col("n_remaining") + col("n_departing")).alias("crowd")
        )
        .agg(F.min("ts").alias("ts"), sum_seconds(col("seconds")).alias("seconds"))
        .groupBy("station_id")
        .agg(
            F.max("crowd").alias("peak_people"),
            max_by("ts", "crowd").alias("peak_ts"),
            sum_seconds(col("seconds")).alias("person_seconds"),
        )
    )


def compute_station_flows(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Count total moves, distinct people and case moves for each origin-destination pair."""
    flow_keys = ["from_station_id", "to_station_id"]
    person_move_counts = (
        moves(events).groupBy(*flow_keys, "person_id").agg(count("*").alias("n_moves"))
    )
    return (
        with_case_flag(person_move_counts, seeds)
        .groupBy(*flow_keys)
        .agg(
            F.sum("n_moves").alias("n_moves"),
            count("*").alias("n_people"),
            F.sum(when(col("is_case"), col("n_moves")).otherwise(0)).alias(
                "n_case_moves"
            ),
        )
    )


def home_stations(events: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Infer each phone's home as the station with the most nighttime dwell time.

    Returns ``(person_id, station_id, night_seconds)``.
    """
    night_totals = (
        counted_stays(drop_null_ids(events), hot_keys or find_hot_keys(events))
        .withColumn("night_seconds", night_seconds(col("enter_ts"), col("exit_ts")))
        .filter(col("night_seconds") > 0)
        .groupBy(*TIMELINE_KEYS)
        .agg(F.sum("night_seconds").alias("night_seconds"))
    )
    return night_totals.groupBy("person_id").agg(
        F.min(struct(-col("night_seconds"), "station_id"))["station_id"].alias(
            "station_id"
        ),
        F.max("night_seconds").alias("night_seconds"),
    )


def compute_station_pagerank(events: DataFrame) -> DataFrame:
    """Compute each station's PageRank ``score`` in the movement graph."""
    return pagerank(move_counts(events)).toDF("station_id", "score")


def detect_mobility_zones(events: DataFrame) -> DataFrame:
    """Detect station communities in the movement graph, labeling each by its smallest station id."""
    zones = label_groups(detect_communities(move_counts(events)))
    return zones.toDF("station_id", "zone_id", "zone_size")
