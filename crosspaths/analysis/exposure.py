"""Exposure times, locations and durations per contact, with district-level aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_subtract,
)

from crosspaths.analysis.tracing import get_coverage_and_stays, find_exposed_stays
from crosspaths.functions.times import (
    DAY,
    MINUTE,
    day_number,
    shift_timestamp,
    sum_seconds,
)
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import covered_spans
from crosspaths.operators.events import (
    TIMELINE_KEYS,
    drop_null_ids,
    of_non_cases,
    with_case_flag,
)
from crosspaths.operators.interval_index import IntervalIndex
from crosspaths.operators.joins import lookup
from crosspaths.operators.meetings import clip_stays
from crosspaths.operators.scan import (
    NextNonNull,
    RunningSum,
    ordered_scan,
    materialize_if_skewed,
)
from crosspaths.operators.skew import NO_HOT_KEYS, HotKeys
from crosspaths.session import fits_broadcast
from crosspaths.sources.scratch import materialize


def with_district(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``district`` of each row's station, or null if it is missing from ``stations``."""
    districts = stations.select("station_id", "district")
    if not fits_broadcast(districts):
        df = materialize(df, "without-districts")
    return lookup(df, districts, "station_id", "left")


def summarize_contact_exposures(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each contact's first and last exposure time, first station and station count."""
    coverage, stays = get_coverage_and_stays(events, seeds)
    station_exposures = (
        coverage.last_exposure(coverage.first_exposure(stays))
        .groupBy(*TIMELINE_KEYS)
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    )
    contact_exposures = station_exposures.groupBy("person_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.min(struct("first_ts", "station_id"))["station_id"].alias("first_station_id"),
        F.max("last_ts").alias("last_ts"),
        count("*").alias("n_stations"),
    )
    return with_case_flag(contact_exposures, seeds, NO_HOT_KEYS)


def compute_contact_exposure_time(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Sum each contact's time with any case (``exposure_seconds``) and per case (``case_seconds``)."""
    coverage, stays = get_coverage_and_stays(events, seeds, with_lengths=True)
    return (
        coverage.exposure_lengths(stays)
        .groupBy("person_id")
        .agg(
            sum_seconds(col("exposure_seconds")).alias("exposure_seconds"),
            sum_seconds(col("case_seconds")).alias("case_seconds"),
        )
    )


def find_close_contacts(
    events: DataFrame,
    seeds: DataFrame,
    min_seconds: int = 15 * MINUTE,
    window_seconds: int = DAY,
) -> DataFrame:
    """Find non-cases exposed for at least ``min_seconds`` in a sliding window of ``window_seconds``.

    ``peak_seconds`` is the maximum exposure in any such window. Overlapping exposure counts once,
    regardless of how many stations or exposure windows cover it.
    """
    case_scan = CaseScan.of(events, seeds)
    hot_keys = case_scan.hot
    span_index = IntervalIndex(covered_spans(case_scan.events, hot_keys), hot_keys)
    overlaps = of_non_cases(
        span_index.overlapping(span_index.located_stays(events)), seeds, hot_keys
    )
    exposures = clip_stays(overlaps, col("from_ts"), col("to_ts"))
    return _compute_peak_exposure(exposures, window_seconds, hot_keys).filter(
        col("peak_seconds") >= min_seconds
    )


def _compute_peak_exposure(
    exposures: DataFrame, window_seconds: int, hot_keys: HotKeys
) -> DataFrame:
    """Compute each person's maximum exposure time over a sliding window.

    The total increases while the window's leading edge is inside an exposure interval and decreases
    while its trailing edge is, so the slope only changes when an edge crosses an interval endpoint.
    """
    edge_crossings = [
        struct(
            ts.alias("ts"),
            lit(front_delta).alias("front"),
            lit(rear_delta).alias("rear"),
        )
        for endpoint, sign in ((col("enter_ts"), 1), (col("exit_ts"), -1))
        for ts, front_delta, rear_delta in (
            (endpoint, sign, 0),
            (shift_timestamp(endpoint, window_seconds), 0, sign),
        )
    ]
    nonzero_exposures = exposures.filter(col("enter_ts") < col("exit_ts"))
    boundary_events = nonzero_exposures.select(
        "person_id", inline(array(*edge_crossings))
    )
    running_counts = ordered_scan(
        materialize_if_skewed(boundary_events, hot_keys.people),
        ["person_id"],
        ["ts"],
        hot_keys.people,
        under_front=RunningSum("front"),
        under_rear=RunningSum("rear"),
        next_ts=NextNonNull("ts"),
    )
    slope = (col("under_front") > 0).cast("int") - (col("under_rear") > 0).cast("int")
    exposure_delta = coalesce(slope * try_subtract("next_ts", "ts"), lit(0))
    deltas = running_counts.select(
        "person_id", "ts", exposure_delta.alias("growth")
    ).filter(col("growth") != 0)
    window_totals = ordered_scan(
        materialize_if_skewed(deltas, hot_keys.people),
        ["person_id"],
        ["ts"],
        hot_keys.people,
        content=RunningSum("growth"),
    )
    return window_totals.groupBy("person_id").agg(
        F.max("content").alias("peak_seconds")
    )


def find_station_hotspots(
    events: DataFrame, seeds: DataFrame, stations: DataFrame, per_district: int = 3
) -> DataFrame:
    """Return the top stations in each district by number of exposed non-cases."""
    valid_events = drop_null_ids(events)
    case_scan = CaseScan.of(valid_events, seeds)
    exposed_stays = case_scan.coverage().last_exposure(
        case_scan.stays_nearby(valid_events)
    )
    contact_counts = (
        of_non_cases(
            exposed_stays.select(*TIMELINE_KEYS).distinct(), seeds, case_scan.hot
        )
        .groupBy("station_id")
        .agg(count("*").alias("n_contacts"))
    )
    case_counts = case_scan.events.groupBy("station_id").agg(
        count_distinct("person_id").alias("n_cases")
    )
    # Spark also applies the row_number limit before the shuffle, so large districts are cheap.
    rank_window = Window.partitionBy("district").orderBy(
        desc("n_contacts"), "station_id"
    )
    return (
        with_district(contact_counts.join(case_counts, "station_id"), stations)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_district)
        .select("station_id", "district", "place", "n_contacts", "n_cases")
    )


def count_daily_contacts_by_district(
    events: DataFrame, seeds: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count newly exposed people per district and day (``n_new``), with a running ``n_total``.

    Each non-case contact is counted once, at the time and location of their first exposure.
    """
    first_exposures = (
        find_exposed_stays(events, seeds)
        .groupBy("person_id")
        .agg(F.min(struct("first_ts", "station_id")).alias("first"))
        .select("person_id", "first.*")
    )
    cumulative_window = Window.partitionBy("district").orderBy("day_no")
    return (
        with_district(of_non_cases(first_exposures, seeds, NO_HOT_KEYS), stations)
        .groupBy("district", day_number(col("first_ts")).alias("day_no"))
        .agg(count("*").alias("n_new"))
        .withColumn("n_total", F.sum("n_new").over(cumulative_window))
    )
