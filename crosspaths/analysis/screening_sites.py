"""Select a small set of screening sites with one in walking distance of every contact's home."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from crosspaths.analysis.mobility import home_stations
from crosspaths.analysis.tracing import contacts
from crosspaths.graphs.set_cover import greedy_set_cover
from crosspaths.operators.events import of_non_cases, seed_events
from crosspaths.operators.joins import semi_join, lookup, salted_lookup
from crosspaths.operators.positions import (
    AXES,
    get_station_positions,
    join_within_radius,
)
from crosspaths.operators.skew import NO_HOT_KEYS
from crosspaths.sources.scratch import materialize


def get_contact_homes(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each non-case contact with their home ``station_id``, or null if unknown."""
    contact_ids = materialize(
        of_non_cases(contacts(events, seeds), seeds, NO_HOT_KEYS), "contacts"
    )
    homes = home_stations(
        materialize(seed_events(events, contact_ids), "contact-events")
    )
    return contact_ids.join(
        homes.select("person_id", "station_id"), "person_id", "left"
    )


def plan_screening_sites(
    homes: DataFrame, stations: DataFrame, radius_m: int = 1_000
) -> DataFrame:
    """Select sites covering all homes within ``radius_m`` and assign each person to the nearest.

    Returns ``(person_id, home_station_id, site_id, distance_m)``; the last two are null if the home
    has no position in the station register. Sites are stations, chosen by greedy set cover over the
    home stations, in parallel across a large map. Stations sharing a position are deduplicated to
    their smallest id, so a default position in the register cannot cause a join explosion.
    """
    homes = materialize(homes, "homes")
    positions = get_station_positions(stations)
    home_positions = materialize(
        semi_join(positions, homes.select("station_id").distinct(), "station_id"),
        "placed-homes",
    )
    demand = home_positions.groupBy(*AXES).agg(count("*").alias("weight"))
    candidate_sites = positions.groupBy(*AXES).agg(F.min("station_id").alias("site_id"))
    sites_in_range = materialize(
        join_within_radius(demand, candidate_sites, radius_m), "reach"
    )

    memberships = sites_in_range.select(col("site_id").alias("set_id"), *AXES, "weight")
    selected_sites = greedy_set_cover(memberships).select(
        col("set_id").alias("site_id")
    )
    nearest_sites = (
        semi_join(sites_in_range, selected_sites, "site_id")
        .groupBy(*AXES)
        .agg(F.min(struct("distance_m", "site_id")).alias("nearest"))
    )
    assignments = salted_lookup(
        home_positions, nearest_sites, AXES, col("station_id")
    ).drop(*AXES)
    return lookup(
        homes, materialize(assignments, "assigned-homes"), "station_id", "left"
    ).select(
        "person_id",
        col("station_id").alias("home_station_id"),
        "nearest.site_id",
        "nearest.distance_m",
    )


def count_people_per_site(plan: DataFrame) -> DataFrame:
    """Count the people assigned to each site in a plan, as ``n_people``."""
    return (
        plan.dropna(subset="site_id")
        .groupBy("site_id")
        .agg(count("*").alias("n_people"))
    )
