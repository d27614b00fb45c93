"""Accuracy tests for sketches and similarity search against exact results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from crosspaths.analysis.similar_routes import approx_similar_routes
from crosspaths.functions.times import DAY, HOUR, MAX_TS
from crosspaths.queries import mobility
from crosspaths.queries.definitions import KNOWN_STAYS_SQL
from crosspaths.sources.schemas import EVENTS
from tests.brute_force import known_events, similar_pairs
from tests.support import bag, connect_duckdb, run_reference_query, make_df


@pytest.fixture(params=["medium_sample", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimates: dict, exact_sets: dict) -> None:
    def fraction_within(rel_tol: float, abs_tol: int) -> float:
        errors = (
            (abs(estimates[key] - len(ids)), len(ids))
            for key, ids in exact_sets.items()
        )
        return sum(error <= max(rel_tol * n, abs_tol) for error, n in errors) / len(
            exact_sets
        )

    assert estimates.keys() == exact_sets.keys()
    assert fraction_within(0.05, 2) >= 0.95
    assert fraction_within(0.15, 5) == 1


def test_approx_distinct_visitors_per_day_and_overall(spark, folder):
    visitors = defaultdict(set)
    for station, ts, _, person in known_events(folder):
        if ts is not None:
            visitors[station, ts // DAY].add(person)
            visitors[station, None].add(person)

    rows = mobility.approx_distinct_visitors(spark, folder).collect()

    assert len(rows) == len(visitors)
    assert_counts_are_close({(station, day): n for station, day, n in rows}, visitors)


def test_approx_case_reach_is_within_tolerance(spark, folder):
    visitors = defaultdict(set)
    stations = defaultdict(set)
    for station, _, _, person in known_events(folder):
        visitors[station].add(person)
        stations[person].add(station)
    cases = {
        case for (case,) in run_reference_query("distinct_seeds", folder)
    } & stations.keys()
    reach = {case: set().union(*map(visitors.get, stations[case])) for case in cases}

    rows = mobility.approx_case_reach(spark, folder).collect()

    assert bag(row[:2] for row in rows) == bag(
        (case, len(stations[case])) for case in cases
    )
    assert_counts_are_close({row["case_id"]: row["n_people"] for row in rows}, reach)


def test_stay_quantiles_are_observed_durations_within_one_percent_rank_error(
    spark, folder
):
    durations = defaultdict(list)
    with connect_duckdb(folder) as connection:
        stays = connection.sql(f"WITH {KNOWN_STAYS_SQL} FROM known_stays").fetchall()
    for station, _, _, entry_ts, exit_ts in stays:
        durations[station].append(min(exit_ts - entry_ts, MAX_TS))

    rows = mobility.approx_stay_quantiles(spark, folder).collect()

    assert bag(row[:2] for row in rows) == bag(
        (key, len(values)) for key, values in durations.items()
    )
    for station, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations[station]
            assert (
                sum(value < estimate for value in durations[station])
                <= (quantile + 0.01) * n
            )
            assert (
                sum(value <= estimate for value in durations[station])
                >= (quantile - 0.01) * n
            )


def assert_pair_precision_and_recall(rows: list, events: list[tuple]) -> None:
    expected_pairs = similar_pairs(events)

    assert len(expected_pairs) >= 10
    assert not bag(rows) - bag((*pair, score) for pair, score in expected_pairs.items())
    assert len(rows) >= int(0.9 * len(expected_pairs))


def test_similar_routes_precision_and_recall_on_sample(spark, medium_sample):
    rows = mobility.approx_similar_routes(spark, medium_sample).collect()

    assert_pair_precision_and_recall(rows, known_events(medium_sample))


@pytest.mark.parametrize(
    ("session_name", "band_length"),
    [("spark", 4), ("cluster_like", 4), ("spark", 6), ("spark", 8)],
)
def test_similar_routes_at_threshold_with_identical_routes_and_long_outlier(
    request, session_name, band_length
):
    rng = random.Random(4)
    short_route = [("hub", hour) for hour in range(9)]
    routes = {
        "restless": [(f"s{n % 9}", n) for n in range(300)],
        "x": short_route,
        "": short_route,
    }
    for group in range(60):
        stops = [(rng.choice(["hub", f"home {group}"]), hour) for hour in range(-5, 16)]
        for member, offset in (("a", 0), ("b", 4), ("c", 5)):
            routes[f"{group} {member}"] = stops[offset : offset + 16]
    routes.update({f"twin {i}": routes["0 a"] for i in range(5)})
    events = [
        (station, hour * HOUR + second, None, person)
        for person, stops in routes.items()
        for station, hour in stops
        for second in (0, HOUR - 1)
    ]
    events_with_nulls = [
        ("hub", 0, 1, None),
        (None, 0, 1, "0 a"),
        ("hub", None, 1, "0 b"),
    ]

    events_df = make_df(
        request.getfixturevalue(session_name), events + events_with_nulls, EVENTS
    )

    rows = approx_similar_routes(events_df, band_length=band_length).collect()

    assert_pair_precision_and_recall(rows, events)
    assert sum(row["similarity"] == 1 for row in rows) == 15
