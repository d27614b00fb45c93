"""Tracing variants with broader or narrower definitions of a contact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from crosspaths.analysis.tracing import get_coverage_and_stays
from crosspaths.functions.times import DAY, MINUTE, seconds_between
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import Coverage, covered_spans
from crosspaths.operators.events import drop_null_ids
from crosspaths.operators.joins import anti_join, join_on, lookup, salted_lookup
from crosspaths.operators.meetings import clip_stays, get_stays_for_people
from crosspaths.operators.positions import (
    AXES,
    get_station_positions,
    join_within_radius,
)
from crosspaths.operators.reports import case_records, confirmed_cases
from crosspaths.operators.skew import find_hot_keys
from crosspaths.operators.stays import get_stays_at_stations
from crosspaths.sources.scratch import materialize


def find_contacts_with_lag(
    events: DataFrame, seeds: DataFrame, max_lag: int = 30 * MINUTE
) -> DataFrame:
    """Find contacts and people who arrived up to ``max_lag`` seconds after an exposure window.

    ``lag_seconds`` is the person's minimum delay after a window closed, or 0 for a direct contact.
    """
    coverage, stays = get_coverage_and_stays(events, seeds)
    lag = seconds_between(least("last_ts", "enter_ts"), col("enter_ts"))
    return (
        coverage.last_covered(stays)
        .filter(col("last_ts").isNotNull() & (lag <= max_lag))
        .groupBy("person_id")
        .agg(F.min(lag).alias("lag_seconds"))
    )


def find_contacts_in_infectious_period(
    events: DataFrame, reports: DataFrame, days_before: int = 2, days_after: int = 7
) -> DataFrame:
    """Find people exposed to a confirmed case during the infectious period around its onset.

    Returns ``(person_id, first_ts, last_ts, n_stays)``, excluding confirmed cases.
    """
    case_onsets = confirmed_cases(case_records(reports)).select("person_id", "onset_ts")
    cases = CaseScan.of(events, case_onsets)
    infectious_stays = clip_stays(
        get_stays_for_people(cases.events, case_onsets, cases.hot),
        col("onset_ts") - days_before * DAY,
        col("onset_ts") + days_after * DAY,
    )
    coverage = Coverage.of_stays(
        materialize(infectious_stays, "infectious-stays"), cases.hot
    )
    stays = cases.stays_nearby(drop_null_ids(events))
    exposed_people = (
        coverage.last_exposure(coverage.first_exposure(stays))
        .groupBy("person_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("copies").alias("n_stays"),
        )
    )
    return anti_join(exposed_people, case_onsets, "person_id")


def find_contacts_at_nearby_stations(
    events: DataFrame, seeds: DataFrame, stations: DataFrame, radius_m: int = 500
) -> DataFrame:
    """Find people whose stay overlaps an exposure window at a station within ``radius_m`` metres.

    ``distance_m`` is the minimum such distance, or 0 for a direct contact. Windows of stations
    sharing a position are merged first, so a default position in the station register cannot cause
    a join explosion.
    """
    cases = CaseScan.of(events, seeds)
    positions = get_station_positions(stations)
    site_ids = positions.groupBy(*AXES).agg(F.min("station_id").alias("site_id"))
    sites = materialize(
        salted_lookup(positions, site_ids, AXES, col("station_id")), "sites"
    )
    spans = lookup(
        covered_spans(cases.events, cases.hot), sites, "station_id", "left", cases.hot
    )
    site_spans = materialize(
        spans.select(
            coalesce("site_id", "station_id").alias("station_id"),
            col("from_ts").alias("enter_ts"),
            col("to_ts").alias("exit_ts"),
        ),
        "site-spans",
    )
    site_stations = materialize(
        _find_stations_within_radius(site_spans, positions, radius_m), "reach"
    )

    nearby_stations = materialize(
        site_stations.select("station_id").distinct(), "watched"
    )
    stays_by_site = materialize(
        lookup(
            get_stays_at_stations(events, nearby_stations, cases.hot),
            site_stations,
            "station_id",
            hot=cases.hot,
        )
        .drop("station_id")
        .withColumnRenamed("site_id", "station_id"),
        "stays-by-site",
    )
    # Recompute hot keys: a site can be skewed even if none of its stations is.
    site_intervals = stays_by_site.unionByName(site_spans, allowMissingColumns=True)
    site_hot_keys = find_hot_keys(site_intervals.withColumn("ts", col("enter_ts")))
    return (
        Coverage.of_stays(site_spans, site_hot_keys)
        .first_exposure(stays_by_site)
        .groupBy("person_id")
        .agg(F.min("distance_m").alias("distance_m"))
    )


def _find_stations_within_radius(
    site_spans: DataFrame, positions: DataFrame, radius_m: int
) -> DataFrame:
    """Return ``(site_id, station_id, distance_m)`` near each exposed site, including self-pairs."""
    exposed_sites = site_spans.select("station_id").distinct()
    centres = join_on(exposed_sites, positions, ["station_id"]).withColumnRenamed(
        "station_id", "site_id"
    )
    neighbours = join_within_radius(centres, positions, radius_m).filter(
        col("site_id") != col("station_id")
    )
    self_pairs = exposed_sites.withColumns(
        {"site_id": col("station_id"), "distance_m": lit(0.0)}
    )
    return self_pairs.unionByName(neighbours.select(self_pairs.columns))
