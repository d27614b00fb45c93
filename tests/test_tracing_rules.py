"""Tests for tracing rules on small, hand-checkable logs. The infected cases are ``s`` and ``t``."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from crosspaths.analysis.tracing import colocated_people, contacts
from crosspaths.operators.events import normalize_events, seed_events, sorted_person_ids
from crosspaths.operators.windows import TOLERANT_RULES, TracingRules, exposure_windows
from crosspaths.sources.schemas import ID_LIST, RAW_LOG
from tests.support import (
    make_events_df,
    ids,
    parse_raw_rows,
    make_seeds_df,
    make_df,
    make_visit,
)

# Maps each scenario to its log and the expected (co-located people, contacts, tolerant contacts).
SCENARIOS = {
    "nested stays of cases": (
        "A,10,1,s A,20,1,t A,30,2,t A,35,1,p A,36,2,p A,40,2,s A,41,1,q A,42,2,q",
        ("p q s t", "p s t", "p s t"),
    ),
    "touching either end counts": (
        "A,10,1,s A,20,2,s A,1,1,p A,10,2,p A,20,1,q A,30,2,q",
        ("p q s", "p q s", "p q s"),
    ),
    "one tick apart does not": (
        "A,10,1,s A,20,2,s A,1,1,p A,9,2,p A,21,1,p A,30,2,p",
        ("p s", "s", "s"),
    ),
    "stay contains the window": (
        "A,10,1,s A,20,2,s A,1,1,p A,30,2,p",
        ("p s", "p s", "p s"),
    ),
    "same time, other station": (
        "A,10,1,s A,20,2,s B,10,1,p B,20,2,p",
        ("s", "s", "s"),
    ),
    "visitor never exits": ("A,10,1,s A,15,1,p A,20,2,s", ("p s", "s", "p s")),
    "lone event far from any window": (
        "A,10,1,s A,20,2,s A,900,1,p",
        ("p s", "s", "p s"),
    ),
    "visitor starts with an exit": (
        "A,5,2,p A,10,1,s A,20,2,s A,30,1,p A,40,2,p",
        ("p s", "p s", "p s"),
    ),
    "case starts with an exit": (
        "A,5,2,s A,7,1,p A,8,2,p A,10,1,s A,15,1,q A,16,2,q A,20,2,s",
        ("p q s", "p s", "q s"),
    ),
    "case never exits": (
        "A,1,1,q A,2,2,q A,10,1,s A,15,1,p A,16,2,p",
        ("p q s", "p", "p s"),
    ),
    "case only exits": ("A,5,1,p A,10,2,s A,15,2,p", ("p s", "", "s")),
    "second exit of a case is lost": (
        "A,10,1,s A,12,1,p A,13,2,p A,20,2,s A,30,1,s",
        ("p s", "p s", "p s"),
    ),
    "unreadable times": (
        "A,10,1,s A,x,1,p A,15,2,p A,20,2,s A,x,1,q",
        ("p q s", "s", "p s"),
    ),
    "unknown kinds": (
        "A,10,1,s A,12,3,p A,13,3,p A,20,2,s B,10,3,s B,11,1,q B,12,2,q B,20,3,s",
        ("p q s", "p s", "p s"),
    ),
    "repeated visitor row": (
        "A,5,1,p A,5,1,p A,10,1,s A,20,2,s A,25,2,p",
        ("p s", "s", "p s"),
    ),
    "null station": (",10,1,s ,12,1,p ,13,2,p ,20,2,s", ("p s", "p s", "p s")),
    "no case in the log": ("A,10,1,p A,20,2,p", ("", "", "")),
    "fractions are cut off": (
        "A,10,1,s A,20.1,2,s A,20.9,1,p A,30,2,p",
        ("p s", "p s", "p s"),
    ),
    "rows of a case out of order": (
        "A,10,1,s A,40,2,s A,30,1,s A,20,2,s A,24,1,p A,25,2,p",
        ("p s", "s", "s"),
    ),
}

MISSING_EXIT_LOG = "A,1,1,s A,2,2,s A,10,1,s A,15,1,p A,16,2,p"


@pytest.fixture(scope="module")
def scenario_lists(spark):
    """Trace all scenarios in one log, prefixing IDs with the scenario name to isolate them."""
    rows = [
        (station and f"{name}:{station}", ts, kind, f"{name}:{person}")
        for name, (log, _) in SCENARIOS.items()
        for station, ts, kind, person in parse_raw_rows(log)
    ]
    events = normalize_events(make_df(spark, rows, RAW_LOG))
    seeds = make_df(
        spark, [(f"{name}:{case}",) for name in SCENARIOS for case in "sst"], ID_LIST
    )
    results = (
        colocated_people(events, seeds),
        contacts(events, seeds),
        contacts(events, seeds, TOLERANT_RULES),
    )
    return [
        sorted(row["person_id"].split(":") for row in people.collect())
        for people in results
    ]


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_scenario(scenario_lists, scenario):
    actual = [
        " ".join(person for name, person in people if name == scenario)
        for people in scenario_lists
    ]

    assert tuple(actual) == SCENARIOS[scenario][1]


@pytest.mark.parametrize(
    ("choice", "people", "ends"), [("open", "p s", [2, None]), ("drop", "s", [2])]
)
def test_missing_exit_policy_keeps_window_open_or_drops_it(spark, choice, people, ends):
    events = make_events_df(spark, MISSING_EXIT_LOG)
    seeds = make_seeds_df(spark, "s")
    windows = exposure_windows(seed_events(events, seeds), choice).orderBy("window_no")

    assert ids(contacts(events, seeds, TracingRules(missing_exits=choice))) == people
    assert [window["end_ts"] for window in windows.collect()] == ends


def test_missing_exit_error_policy_raises_with_station_id(spark):
    events = make_events_df(spark, MISSING_EXIT_LOG)
    seeds = make_seeds_df(spark, "s")
    strict_rules = TracingRules(missing_exits="error")

    with pytest.raises(SparkRuntimeException, match="station A and never left"):
        exposure_windows(seed_events(events, seeds), "error").count()
    with pytest.raises(SparkRuntimeException, match="station A and never left"):
        contacts(events, seeds, strict_rules).collect()
    assert (
        ids(
            contacts(
                make_events_df(spark, f"{MISSING_EXIT_LOG} A,15,2,s"),
                seeds,
                strict_rules,
            )
        )
        == "p s"
    )


def test_unknown_missing_exit_policy_is_rejected():
    with pytest.raises(ValueError, match="missing_exits"):
        TracingRules(missing_exits="close")


def test_ids_sort_as_strings_by_code_point(spark):
    expected = [None, " 7", "007", "10", "7", "7 ", "9", "Z", "a", "７", "😀"]
    people = make_df(spark, zip(expected[::-1] * 2), ID_LIST)

    assert [row["person_id"] for row in sorted_person_ids(people).collect()] == expected


TRUE_VISITS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("AB"),
        st.sampled_from("pqrstuvw"),
        st.integers(0, 30),
        st.integers(0, 6),
    ),
    min_size=12,
    max_size=40,
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(steps=TRUE_VISITS_STRATEGY, rng=st.randoms(use_true_random=False))
def test_default_and_tolerant_rules_match_ground_truth_on_complete_data(
    spark, steps, rng
):
    last_exit_ts = defaultdict(int)
    presence = defaultdict(set)
    log = []
    for station, person, gap, duration in steps:
        enter_ts = last_exit_ts[person] + gap
        last_exit_ts[person] = enter_ts + duration
        presence[person] |= {
            (station, ts) for ts in range(enter_ts, enter_ts + duration + 1)
        }
        log += make_visit(station, person, enter_ts, enter_ts + duration).split()
    rng.shuffle(log)
    case_presence = presence["s"] | presence["t"]
    expected = " ".join(
        sorted(person for person in presence if presence[person] & case_presence)
    )

    events = make_events_df(spark, " ".join(log))
    seeds = make_seeds_df(spark, "s t s")

    assert ids(contacts(events, seeds)) == expected
    assert ids(contacts(events, seeds, TOLERANT_RULES)) == expected
