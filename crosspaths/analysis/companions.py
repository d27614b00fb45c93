"""Detect people who arrive and leave together with a case at several stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from crosspaths.functions.times import MINUTE, floor_div, shift_timestamp
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.events import TIMELINE_KEYS, drop_null_ids
from crosspaths.operators.joins import anti_join, join_on
from crosspaths.operators.meetings import as_case_intervals
from crosspaths.operators.stays import counted_stays
from crosspaths.sources.scratch import materialize

_PAIR_STATION_KEYS = ["case_id", "person_id", "station_id"]


def find_travel_companions(
    events: DataFrame, seeds: DataFrame, tolerance: int = MINUTE, min_stations: int = 3
) -> DataFrame:
    """Find case-person pairs whose stays match at ``min_stations`` or more stations.

    Two stays match if their starts and their ends each differ by at most ``tolerance`` seconds.
    Returns ``(case_id, person_id, n_stations, n_matches)``.

    Hubs (hot station keys) produce many coincidental matches. A qualifying pair must also match
    outside the case's ``min_stations - 1`` busiest hubs, so those hubs are searched only for
    candidate pairs found elsewhere. This pruning never drops a qualifying pair.
    """
    valid_events = drop_null_ids(events)
    case_scan = CaseScan.of(valid_events, seeds)
    hot_keys = case_scan.hot
    case_intervals = materialize(
        as_case_intervals(counted_stays(case_scan.events, hot_keys)), "case-stays"
    )
    stays = case_scan.stays_nearby(valid_events)

    if hot_keys.stations is None:
        matches = _count_matches(_join_matching_stays(case_intervals, stays, tolerance))
    else:
        hub_stays = materialize(stays.filter(hot_keys.stations.rows), "hub-stays")
        hubs = materialize(
            _get_busiest_hubs(case_intervals, hub_stays, min_stations - 1), "hubs"
        )
        non_hub_intervals = anti_join(case_intervals, hubs, "case_id", "station_id")
        non_hub_matches = materialize(
            _count_matches(_join_matching_stays(non_hub_intervals, stays, tolerance)),
            "matches",
        )
        candidates = join_on(
            non_hub_matches.select("case_id", "person_id").distinct(), hubs, ["case_id"]
        )
        matches = non_hub_matches.unionByName(
            _count_matches_for_pairs(candidates, hub_stays, tolerance)
        )

    return (
        matches.groupBy("case_id", "person_id")
        .agg(count("*").alias("n_stations"), F.sum("n_matches").alias("n_matches"))
        .filter(col("n_stations") >= min_stations)
    )


def _join_matching_stays(
    intervals: DataFrame, stays: DataFrame, tolerance: int, *extra_keys: str
) -> DataFrame:
    """Band join on bucketed start and end times: one grid cell per stay, up to four per interval."""
    bucket_width = 2 * tolerance + 1
    within_tolerance = lit(True)
    for interval_col, stay_col, bucket_col in (
        ("from_ts", "enter_ts", "row"),
        ("to_ts", "exit_ts", "column"),
    ):
        low = shift_timestamp(col(interval_col), -tolerance)
        high = shift_timestamp(col(interval_col), tolerance)
        buckets = sequence(floor_div(low, bucket_width), floor_div(high, bucket_width))
        intervals = intervals.withColumn(bucket_col, explode(buckets))
        stays = stays.withColumn(bucket_col, floor_div(col(stay_col), bucket_width))
        within_tolerance &= col(stay_col).between(low, high)
    return join_on(
        stays,
        intervals,
        ["station_id", "row", "column", *extra_keys],
        "inner",
        within_tolerance,
    )


def _count_matches(matched_stays: DataFrame) -> DataFrame:
    return (
        matched_stays.filter(col("case_id") != col("person_id"))
        .groupBy(*_PAIR_STATION_KEYS)
        .agg(F.sum(col("copies") * col("case_copies")).alias("n_matches"))
    )


def _get_busiest_hubs(
    case_intervals: DataFrame, hub_stays: DataFrame, n: int
) -> DataFrame:
    stay_counts = hub_stays.groupBy("station_id").agg(count("*").alias("n_stays"))
    rank_window = Window.partitionBy("case_id").orderBy(desc("n_stays"), "station_id")
    return (
        join_on(
            case_intervals.select("case_id", "station_id").distinct(),
            stay_counts,
            ["station_id"],
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select("case_id", "station_id")
    )


def _count_matches_for_pairs(
    candidates: DataFrame, stays: DataFrame, tolerance: int
) -> DataFrame:
    """Count matches per candidate pair and station, joining from the side with fewer stays."""
    stay_counts = stays.groupBy(*TIMELINE_KEYS).agg(count("*").alias("n_stays"))
    case_stay_counts = stay_counts.toDF("station_id", "case_id", "n_case_stays")
    pairs_with_counts = join_on(
        join_on(candidates, stay_counts, TIMELINE_KEYS),
        case_stay_counts,
        ["station_id", "case_id"],
    )

    def with_roles_swapped(df: DataFrame) -> DataFrame:
        should_swap = col("n_stays") < col("n_case_stays")
        return df.withColumns(
            {
                "case_id": when(should_swap, col("person_id")).otherwise(
                    col("case_id")
                ),
                "person_id": when(should_swap, col("case_id")).otherwise(
                    col("person_id")
                ),
            }
        )

    pair_intervals = join_on(
        with_roles_swapped(pairs_with_counts),
        as_case_intervals(stays),
        ["station_id", "case_id"],
    )
    return _count_matches(
        with_roles_swapped(
            _join_matching_stays(pair_intervals, stays, tolerance, "person_id")
        )
    )
