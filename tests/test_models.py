"""Tests for model accuracy on held-out data and for data leakage into training."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, unix_seconds

from crosspaths.analysis.lost_exits import find_contacts_with_estimated_exits
from crosspaths.analysis.screening import filter_conclusive_tests
from crosspaths.analysis.tracing import colocated_events
from crosspaths.functions.times import DAY, HOUR, MAX_TS
from crosspaths.models.infection_risk import RiskScores, score_infection_risk
from crosspaths.models.station_usage import mean_profiles, station_usage_clusters
from crosspaths.models.stay_length import estimate_stay_lengths
from crosspaths.models.traffic_forecast import forecast_station_traffic
from crosspaths.models.unusual_phones import unusual_phone_scores
from crosspaths.operators.stays import repaired_stays
from crosspaths.queries.learning import (
    LOG_STARTS_TS,
    MOVEMENTS_HELD_OUT_FROM_TS,
    TESTS_HELD_OUT_FROM_TS,
)
from crosspaths.sources.schemas import STATIONS
from crosspaths.sources.tables import Tables
from tests.brute_force import (
    area_under_roc,
    best_kmeans_inertia,
    distinct_entries,
    within_cluster_sum_of_squares,
)
from tests.support import (
    bag,
    make_events_df,
    make_seeds_df,
    run_reference_query,
    make_df,
    make_visit,
)
from tests.worlds import MONDAY_TS

TRAINING_HOURS = range(LOG_STARTS_TS // HOUR, MOVEMENTS_HELD_OUT_FROM_TS // HOUR)


def compute_risk_scores(tables: Tables, test_results) -> RiskScores:
    return score_infection_risk(
        tables.events, tables.infected_list, test_results, TESTS_HELD_OUT_FROM_TS
    )


def test_risk_model_meets_auc_threshold_on_held_out_people(spark, large_sample):
    tables = Tables(spark, large_sample)
    training_ids = set()
    held_out_labels = defaultdict(bool)
    for test in filter_conclusive_tests(tables.test_results).collect():
        if test["sampled_ts"] < TESTS_HELD_OUT_FROM_TS:
            training_ids.add(test["person_id"])
        else:
            held_out_labels[test["person_id"]] |= test["outcome"] == "positive"

    model = compute_risk_scores(tables, tables.test_results)

    held_out_scores = {True: [], False: []}
    for person, in_training_set, risk in model.scores.collect():
        assert in_training_set == (person in training_ids) and 0 <= risk <= 1
        if not in_training_set and person in held_out_labels:
            held_out_scores[held_out_labels[person]].append(risk)
    auc = area_under_roc(held_out_scores[True], held_out_scores[False])
    assert auc >= 0.75
    assert model.evaluate()["auc"] == pytest.approx(auc, abs=0.005)


def test_risk_model_scores_all_non_cases_without_label_leakage(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    training_tests = tables.test_results.filter(
        unix_seconds("sampled_at") < TESTS_HELD_OUT_FROM_TS
    )

    full_data_scores, training_only_scores = (
        dict(compute_risk_scores(tables, test_results).scores.drop("trained").collect())
        for test_results in (tables.test_results, training_tests)
    )

    non_cases = run_reference_query(
        "sorted_person_ids", awkward_tables
    ) - run_reference_query("distinct_seeds", awkward_tables)
    assert full_data_scores.keys() == {person for (person,) in non_cases} - {None}
    assert full_data_scores == pytest.approx(training_only_scores, rel=1e-9)


def test_risk_is_constant_with_single_class_labels(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)

    model = compute_risk_scores(
        tables, tables.test_results.filter("outcome = 'negative'")
    )

    assert model.scores.select("risk").distinct().count() == 1
    assert model.evaluate()["auc"] is None


def test_stay_length_model_beats_median_baseline(spark, medium_sample):
    training_lengths = []
    labels = {}
    missing_exits = set()
    for station, person, enter_ts, exit_ts, status in run_reference_query(
        "repaired_stays", medium_sample
    ):
        if status == "no_exit":
            missing_exits.add((station, person, enter_ts))
        elif status == "paired" and exit_ts < MOVEMENTS_HELD_OUT_FROM_TS:
            training_lengths.append(exit_ts - enter_ts)
        elif status == "paired" and enter_ts >= MOVEMENTS_HELD_OUT_FROM_TS:
            labels[station, person, enter_ts] = math.log1p(exit_ts - enter_ts)

    stays = repaired_stays(Tables(spark, medium_sample).events)
    model = estimate_stay_lengths(stays, MOVEMENTS_HELD_OUT_FROM_TS)

    rows = model.estimates.collect()
    assert bag(row[:4] for row in rows) == bag(
        (*key, key in labels) for key in [*missing_exits, *labels]
    )
    error = fmean(
        abs(math.log1p(row[4]) - labels[row[:3]]) for row in rows if row["held_out"]
    )
    baseline = math.log1p(median(training_lengths))
    baseline_error = fmean(abs(baseline - label) for label in labels.values())
    assert error <= 0.6 * baseline_error
    assert model.evaluate() == pytest.approx(
        {
            "n_held_out": len(labels),
            "model_error": error,
            "median_error": baseline_error,
        },
        rel=0.01,
    )


def test_stay_length_model_uses_most_similar_training_stays_without_leakage(spark):
    training_log = "".join(
        make_visit("shop", person, day * DAY, day * DAY + length)
        for person, length in {"p": 600, "q": 600, "owner": 30_000}.items()
        for day in range(9)
    )
    unpaired_entries = (
        f"shop,{20 * DAY},1,owner shop,{20 * DAY},1,stranger new,{20 * DAY},1,nobody"
    )

    def predict_lengths(held_out_length: int) -> dict:
        log = (
            training_log
            + make_visit("shop", "p", 12 * DAY, 12 * DAY + held_out_length)
            + unpaired_entries
        )
        model = estimate_stay_lengths(
            repaired_stays(make_events_df(spark, log)), 10 * DAY
        )
        return dict(model.estimates.select("person_id", "predicted_seconds").collect())

    predictions = predict_lengths(held_out_length=1)

    assert predictions == pytest.approx(
        {"owner": 30_000, "stranger": 600, "nobody": 600, "p": 600}, 0.25
    )
    assert predict_lengths(held_out_length=80_000) == predictions


def test_contacts_exclude_arrivals_after_estimated_case_exit(spark):
    training_log = "".join(
        make_visit("shop", f"regular{n}", n * DAY, n * DAY + 600) for n in range(9)
    )
    case_enter_ts = 20 * DAY
    log = (
        f"{training_log} shop,{case_enter_ts},1,s"
        + make_visit("shop", "soon", case_enter_ts + 300, case_enter_ts + 900)
        + make_visit("shop", "tomorrow", case_enter_ts + DAY, case_enter_ts + DAY + 600)
        + make_visit("home", "s", 0, 9)
        + make_visit("home", "partner", 9, 20)
    )

    result_df = find_contacts_with_estimated_exits(
        make_events_df(spark, log), make_seeds_df(spark, "s")
    )

    assert bag(result_df) == bag(
        [("soon", case_enter_ts + 300, True), ("partner", 9, False)]
    )


def test_contacts_with_estimated_exits_match_brute_force(cluster_like, awkward_tables):
    tables = Tables(cluster_like, awkward_tables)
    cases = {case for (case,) in run_reference_query("distinct_seeds", awkward_tables)}
    repaired_df = repaired_stays(colocated_events(tables.events, tables.infected_list))
    stays = [
        (*row[:4], False) for row in repaired_df.collect() if row["status"] == "paired"
    ]
    for station, person, enter_ts, _, seconds in estimate_stay_lengths(
        repaired_df
    ).estimates.collect():
        stays.append(
            (
                station,
                person,
                enter_ts,
                enter_ts + min(math.ceil(seconds), MAX_TS),
                True,
            )
        )
    overlaps_by_person = defaultdict(list)
    for stay, other in product(stays, stays):
        start = max(stay[2], other[2])
        end = min(stay[3], other[3])
        if (
            stay[0] == other[0]
            and stay[1] not in cases
            and other[1] in cases
            and start <= end
        ):
            overlaps_by_person[stay[1]].append((start, stay[4] or other[4]))

    result_df = find_contacts_with_estimated_exits(tables.events, tables.infected_list)

    assert bag(result_df) == bag(
        (person, *map(min, zip(*overlaps)))
        for person, overlaps in overlaps_by_person.items()
    )


def test_station_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, medium_sample
):
    arrivals = defaultdict(lambda: np.zeros(24))
    for _, ts, station in distinct_entries(medium_sample):
        arrivals[station][ts % DAY // HOUR] += 1

    clustered_df = station_usage_clusters(Tables(spark, medium_sample).events)

    rows = clustered_df.collect()
    busy_stations = [
        (station, int(counts.sum()))
        for station, counts in arrivals.items()
        if counts.sum() >= 30
    ]
    assert bag(row[:2] for row in rows) == bag(busy_stations)
    points = np.array([arrivals[row["station_id"]] / row["n_entries"] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(points, labels) <= 1.25 * best_kmeans_inertia(
        points, 4, n_starts=10
    )
    for label, _, profile in mean_profiles(clustered_df).collect():
        assert profile == pytest.approx(points[labels == label].mean(axis=0))


@pytest.mark.parametrize("hours", [[8, 8, 8], [8, 8, 20]])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, hours):
    log = " ".join(f"s{n},{hour * HOUR},1,p" for n, hour in enumerate(hours))

    clustered_df = station_usage_clusters(make_events_df(spark, log), min_entries=1)

    assert clustered_df.select("profile", "cluster_no").distinct().count() == len(
        set(hours)
    )
    assert clustered_df.select("cluster_no").distinct().count() == len(set(hours))


def test_forecast_beats_station_mean_baseline_with_and_without_hub(
    spark, medium_sample
):
    counts = Counter(
        (station, ts // HOUR) for _, ts, station in distinct_entries(medium_sample)
    )
    training_counts = Counter(
        station for station, hour in counts.elements() if hour in TRAINING_HOURS
    )
    events = Tables(spark, medium_sample).events

    model = forecast_station_traffic(events, TRAINING_HOURS)

    rows = model.forecasts.collect()
    horizon = range(TRAINING_HOURS.stop, TRAINING_HOURS.stop + 72)
    assert bag(row[:2] for row in rows) == bag(
        (name, hour) for name in training_counts for hour in horizon
    )
    error, baseline_error = Counter(), Counter()
    for station, hour, forecast in rows:
        assert forecast >= 0
        error[station] += (forecast - counts[station, hour]) ** 2
        baseline_error[station] += (
            training_counts[station] / len(TRAINING_HOURS) - counts[station, hour]
        ) ** 2
    hub = max(training_counts, key=training_counts.get)
    assert error.total() <= 0.9 * baseline_error.total()
    assert error.total() - error[hub] <= 0.9 * (
        baseline_error.total() - baseline_error[hub]
    )
    assert model.evaluate(events) == pytest.approx(
        {"model_error": error.total(), "station_mean_error": baseline_error.total()}
    )


def test_forecast_ignores_held_out_events(spark, awkward_tables):
    events = Tables(spark, awkward_tables).events
    training_events = events.filter(col("ts") < MOVEMENTS_HELD_OUT_FROM_TS)

    full_data_model, training_only_model = (
        forecast_station_traffic(log, TRAINING_HOURS)
        for log in (events, training_events)
    )

    assert bag(full_data_model.forecasts) == bag(training_only_model.forecasts)


def test_fleet_devices_get_highest_anomaly_scores(spark, medium_sample):
    tables = Tables(spark, medium_sample)

    rows = (
        unusual_phone_scores(tables.events, tables.stations)
        .orderBy(desc("score"))
        .collect()
    )

    is_fleet = [
        row["person_id"].startswith("M2M-") and row["n_events"] > 100 for row in rows
    ]
    assert any(is_fleet) and is_fleet == sorted(is_fleet, reverse=True)


def test_each_anomaly_type_gets_expected_reason(spark):
    def make_daily_visits(person: str, *stops: tuple) -> str:
        day_starts = (MONDAY_TS + day * DAY for day in range(10))
        return "".join(
            make_visit(
                station,
                person,
                day_start + int(start * HOUR),
                day_start + int(end * HOUR),
            )
            for day_start in day_starts
            for station, start, end in stops
        )

    log = "".join(
        make_daily_visits(f"p{n}", ("work", 9, 17), ("home", 18, 30)) for n in range(20)
    )
    log += make_daily_visits("clone", ("work", 9, 17), ("home", 10, 16))
    log += make_daily_visits("owl", ("work", 1, 2), ("home", 3, 20))
    log += make_daily_visits("flash", ("home", 9, 9.01), ("far", 9.02, 17))
    station_rows = [
        (name, None, None, x, 0)
        for name, x in [("home", 0), ("work", 900), ("far", 10**5)]
    ]

    scores = unusual_phone_scores(
        make_events_df(spark, log), make_df(spark, station_rows, STATIONS)
    )

    assert dict(scores.filter("score > 3").select("person_id", "reason").collect()) == {
        "clone": "two_places_at_once",
        "owl": "moves_at_night",
        "flash": "impossible_speed",
    }
    assert scores.filter("score = 0 AND reason IS NULL").count() == 20
