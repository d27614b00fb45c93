"""Tests for the district mobility release and its exact medians."""

from __future__ import annotations

import random
from statistics import median

import pytest

from crosspaths.analysis.mobility_release import compute_district_mobility
from crosspaths.operators.medians import exact_medians
from crosspaths.queries.mobility import district_mobility_release
from crosspaths.sources.schemas import STATIONS
from crosspaths.sources.scratch import SIDE_RESULTS_DIR_KEY
from tests.support import bag, make_events_df, run_reference_query, make_df, make_visit

DAY = 86_400


def test_district_mobility_matches_hand_computed_values(spark):
    x_offset = 4 * 10**15
    station_rows = [
        ("home", "north", None, x_offset, 0),
        ("park", None, None, x_offset + 60, 80),
        ("mall", "south", None, x_offset + 600, 800),
        ("unplaced", "south", None, None, 5),
    ]
    residents_by_day = {0: "abcd", 1: "ab", 2: "abc", 7: "abc", 8: "abc", 9: "abc"}
    log = "".join(
        make_visit("home", person, day * DAY, day * DAY + 99)
        for day in residents_by_day
        for person in residents_by_day[day]
    )
    trips = [(0, "park", "a"), (0, "park", "a"), (0, "mall", "b"), (0, "unplaced", "c")]
    trips += [(day, "mall", person) for day in (1, 7, 8, 9) for person in "ab"]
    for day, station, person in trips:
        log += make_visit(station, person, day * DAY + 40_000, day * DAY + 40_099)
    log += make_visit("park", "homeless", 0, 99) + "home,40000,1,homeless"

    result_df = compute_district_mobility(
        make_events_df(spark, log), make_df(spark, station_rows, STATIONS), min_people=3
    )

    assert bag(result_df) == bag(
        [
            ("north", 0, 4, 1 / 4, 25, None),
            ("north", 2, 3, 0, 0, None),
            ("north", 7, 3, 2 / 3, 500, 20),
            ("north", 8, 3, 2 / 3, 500, None),
            ("north", 9, 3, 2 / 3, 500, None),
        ]
    )


def test_release_omits_person_ids_and_suppresses_small_groups(
    spark, medium_sample, tmp_path
):
    session = spark.newSession()
    session.conf.set(SIDE_RESULTS_DIR_KEY, str(tmp_path))

    district_mobility_release(session, medium_sample)

    (output_dir,) = tmp_path.iterdir()
    release = spark.read.parquet(str(output_dir))
    assert bag(release) == run_reference_query(
        "district_mobility_release", medium_sample
    )
    assert "person_id" not in release.columns
    assert min(row["n_people"] for row in release.collect()) >= 15


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(cluster_like, accuracy):
    rng = random.Random(6)
    groups = {
        size: [rng.expovariate(1) for _ in range(size)]
        for size in [*range(1, 40), 30_000]
    }
    groups[None] = [0.0] * 5_000 + [1.0] * 5_000
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(cluster_like, rows, "key long, value double").repartition(7)

    result_df = exact_medians(df, ["key"], "value", accuracy=accuracy)

    assert dict(result_df.collect()) == {
        key: median(values) for key, values in groups.items()
    }
