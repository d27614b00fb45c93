"""Check screening sites, station positions and phone ID linkage against reference results."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from crosspaths.analysis.screening_sites import (
    plan_screening_sites,
    count_people_per_site,
)
from crosspaths.cli import main
from crosspaths.models.station_positions import estimate_positions
from crosspaths.queries.exposure import screening_site_plan
from crosspaths.queries.learning import station_position_estimate
from crosspaths.sources.id_lists import read_id_list
from crosspaths.sources.scratch import SIDE_RESULTS_DIR_KEY
from crosspaths.sources.tables import Tables
from tests.brute_force import count_transitions
from tests.support import (
    bag,
    make_events_df,
    ids,
    parse_raw_rows,
    run_reference_query,
    make_df,
    make_visit,
)
from tests.worlds import write_tables

LOCATIONS_SCHEMA = "station_id string, x_m bigint, y_m bigint"


def read_station_locations(spark, data_dir):
    rows = (
        Tables(spark, data_dir)
        .stations.select("station_id", "x_m", "y_m")
        .dropna()
        .collect()
    )
    return {station: (x, y) for station, x, y in rows}


def reference_plan(homes, locations):
    def distance(src, dst):
        return math.sqrt(
            sum((a - b) ** 2 for a, b in zip(locations[src], locations[dst]))
        )

    uncovered, sites = set(homes.values()) & locations.keys(), []
    coverage = {
        site: {home for home in uncovered if distance(site, home) <= 1_000}
        for site in locations
    }
    while uncovered:
        sites.append(
            min(locations, key=lambda site: (-len(coverage[site] & uncovered), site))
        )
        uncovered -= coverage[sites[-1]]
    for person, home in homes.items():
        candidates = [
            (distance(site, home), site) for site in sites if home in locations
        ]
        yield person, home, *min(candidates, default=(None, None))[::-1]


def test_screening_sites_match_sequential_greedy_cover(spark):
    rng = random.Random(1)
    locations = {
        f"s{n}": (200 * rng.randrange(-15, 15), 200 * rng.randrange(20))
        for n in range(150)
    }
    locations |= {f"default {n}": (0, 0) for n in range(30)}
    homes = {f"p{n}": rng.choice([*locations, None, "unplaced"]) for n in range(200)}
    station_rows = [(station, *coords) for station, coords in locations.items()]
    stations = make_df(spark, [*station_rows, ("unplaced", 5, None)], LOCATIONS_SCHEMA)

    plan = plan_screening_sites(
        make_df(spark, homes.items(), "person_id string, station_id string"), stations
    )

    expected = list(reference_plan(homes, locations))
    assert bag(plan) == bag(expected)
    assert {(site,): n for site, n in count_people_per_site(plan).collect()} == bag(
        row[2:3] for row in expected if row[2]
    )


def test_screening_plan_covers_non_case_contacts(spark, awkward_tables):
    people = run_reference_query("contacts", awkward_tables) - run_reference_query(
        "distinct_seeds", awkward_tables
    )
    home_by_person = {
        row[0]: row[1] for row in run_reference_query("home_stations", awkward_tables)
    }
    homes = {
        person: home_by_person.get(person) for (person,) in people if person is not None
    }

    plan = screening_site_plan(spark, awkward_tables)

    assert bag(plan) == bag(
        reference_plan(homes, read_station_locations(spark, awkward_tables))
    )


def test_position_model_beats_neighbour_median_and_writes_report(
    spark, medium_sample, tmp_path
):
    locations = read_station_locations(spark, medium_sample)
    neighbours = defaultdict(set)
    for transition in count_transitions(medium_sample):
        for station, neighbour in (transition, transition[::-1]):
            neighbours[station] |= {neighbour} & locations.keys()
    baseline_error = mean(
        math.dist(
            locations[station], map(median, zip(*map(locations.get, neighbour_ids)))
        )
        for station, neighbour_ids in neighbours.items()
        if neighbour_ids and station in locations
    )
    session = spark.newSession()
    session.conf.set(SIDE_RESULTS_DIR_KEY, str(tmp_path))

    rows = station_position_estimate(session, medium_sample).collect()

    errors = [
        math.dist(locations[station], (x, y))
        for station, x, y, _ in rows
        if station in locations
    ]
    assert sorted(row[0] for row in rows) == sorted(filter(neighbours.get, neighbours))
    assert mean(errors) <= 0.9 * baseline_error
    (report_path,) = tmp_path.glob("*.json")
    metrics = list(json.loads(report_path.read_text()).values())
    assert metrics == pytest.approx([len(errors), mean(errors), baseline_error])


def test_position_estimate_ignores_own_coordinates_and_imputes_only_missing_values(
    spark,
):
    events = make_events_df(
        spark, "A,1,1,p B,2,1,p B,2,1,p C,3,1,p A,1,1,q new,2,1,q C,1,1,r D,2,1,r"
    )
    stations = make_df(
        spark,
        [("A", 0, 0), ("B", 7, None), ("C", 60, 80), ("D", 0, 0)],
        LOCATIONS_SCHEMA,
    )

    model = estimate_positions(events, stations)

    assert bag(model.estimates) == bag(
        [("B", 30, 40, None), ("C", 0, 0, 100), ("D", 60, 80, 100), ("new", 0, 0, None)]
    )
    imputed_df = (
        model.completed_register(stations).filter("estimated").drop("estimated")
    )
    assert bag(imputed_df) == bag([("B", 7, 40), ("new", 0, 0)])


def test_phone_id_linkage_finds_contact_missed_by_exact_matching(spark, tmp_path):
    log = (
        "A,1,1,+12a;ext=4 A,9,2,１２A A,20,1,１２A"
        + make_visit("A", "p", 5, 6)
        + make_visit("B", "00", 5, 6)
    )
    data_dir = write_tables(
        tmp_path, presence_log=parse_raw_rows(log), infected_list=[(" 012A",), ("+",)]
    )
    output_dir = tmp_path / "linked"

    assert main(["link-phones", data_dir, str(output_dir)]) == 0
    paths = [
        output_dir / "log",
        output_dir / "infected_list",
        tmp_path / "colocated",
        tmp_path / "contacts",
    ]
    assert main(["trace", *map(str, paths)]) == 0

    assert bag(spark.read.parquet(f"{output_dir}/spellings")) == bag(
        [
            ("１２A", "１２A", 2, True),
            ("+12a;ext=4", "１２A", 1, True),
            (" 012A", "１２A", 0, False),
            ("p", "p", 2, False),
            ("00", "00", 2, False),
            ("+", "+", 0, False),
        ]
    )
    assert ids(read_id_list(spark, str(paths[-1]))) == "p １２A"
