"""Tests that hot keys are detected and split across tasks without changing results."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from crosspaths.analysis.encounters import build_case_itineraries
from crosspaths.analysis.spreaders import find_top_spreaders
from crosspaths.functions.times import MIN_TS, MAX_TS
from crosspaths.operators.interval_index import IntervalIndex
from crosspaths.operators.moves import moves
from crosspaths.operators.scan import (
    NextNonNull,
    Lag,
    RunningMax,
    RunningSum,
    Total,
    ordered_scan,
)
from crosspaths.operators.skew import (
    HOT_ROWS_SETTING,
    HotKeys,
    SkewSplit,
    find_hot_keys,
)
from crosspaths.operators.stays import repaired_stays, visitor_stays
from crosspaths.sources.schemas import STATIONS
from tests.support import bag, make_events_df, make_seeds_df, make_df, make_visit

RANGE_BOUNDARIES = sorted(
    [MIN_TS, *range(-400, 400, 7), *[0] * 5, *range(0, 3_000_000, 102_400), MAX_TS]
)


def make_skewed_log(spark, n_rows, **hot_values):
    """Build an event log in which a third of the rows have the given column values."""
    default_columns = {
        "station_id": (col("id") % 1_009).cast("string"),
        "ts": col("id"),
        "kind": (col("id") % 2 + 1).cast("int"),
        "person_id": (col("id") % 101).cast("string"),
    }
    is_hot = col("id") % 3 == 0
    return spark.range(n_rows).select(
        *(
            when(is_hot, lit(hot_values.get(name, value))).otherwise(value).alias(name)
            for name, value in default_columns.items()
        )
    )


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def wide(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(HOT_ROWS_SETTING, "50000")
    return session


def test_sampling_detects_only_hot_keys(wide):
    events = make_skewed_log(wide, 300_000, station_id="hub", person_id=None)

    hot_keys = find_hot_keys(events)

    assert bag(
        events.filter(hot_keys.stations.rows).select("station_id").distinct()
    ) == bag([("hub",)])
    assert bag(
        events.filter(hot_keys.people.rows).select("person_id").distinct()
    ) == bag([(None,)])
    assert events.filter(~hot_keys.timelines.rows).count() == 200_000


def test_uniform_log_has_no_hot_keys(wide):
    hot_keys = find_hot_keys(make_skewed_log(wide, 300_000))

    assert hot_keys.stations is None and hot_keys.people is None


def test_only_keys_that_fill_a_partition_are_hot_when_many_are_large(cluster_like):
    events = make_skewed_log(cluster_like, 150_000, station_id="hub")

    hot_keys = find_hot_keys(events)

    splits = (
        events.filter(hot_keys.stations.rows)
        .select("station_id", hot_keys.stations.n_parts)
        .distinct()
    )
    assert bag(splits) == bag([("hub", 512)])
    assert len(hot_keys.stations.cuts) < 1_100


@pytest.mark.parametrize(
    ("operator", "hot_values"),
    [
        (visitor_stays, {"station_id": "hub", "person_id": "fleet"}),
        (
            visitor_stays,
            {"station_id": "hub", "person_id": "fleet", "ts": 5, "kind": 1},
        ),
        (repaired_stays, {"station_id": "hub", "person_id": "fleet"}),
        (moves, {"person_id": "fleet"}),
    ],
)
def test_hot_key_is_split_across_partitions(wide, operator, hot_values):
    events = make_skewed_log(wide, 450_000, **hot_values)

    assert max_partition_fraction(operator(events, HotKeys())) > 0.25
    assert max_partition_fraction(operator(events)) < 0.12


@pytest.mark.parametrize("hot_keys", [None, ["a"], ["a", "b", "none"]])
def test_ordered_scan_gives_same_result_with_and_without_skew_split(spark, hot_keys):
    rng = random.Random(5)
    rows, expected = [], []
    for key in ("a", "b", None):
        times = [MIN_TS, *sorted(rng.sample(range(-400, 400), 40)), MAX_TS]
        values = [rng.randrange(-5, 6) for _ in times]
        rows += [(key, ts, value) for ts, value in zip(times, values)]
        running_aggs = accumulate(values), accumulate(values, max)
        scan_rows = zip(
            times, values, *running_aggs, [None, *values], [*times[1:], None]
        )
        expected += [(key, *row, sum(values)) for row in scan_rows]

    actual = ordered_scan(
        make_df(spark, rows, "key string, ts bigint, value int"),
        ["key"],
        ["ts"],
        hot_keys
        and SkewSplit(
            coalesce("key", lit("none")).isin(hot_keys), lit(1), RANGE_BOUNDARIES
        ),
        so_far=RunningSum("value"),
        highest=RunningMax("value"),
        before=Lag("value"),
        next_ts=NextNonNull("ts"),
        overall=Total("value"),
    )

    assert bag(actual) == bag(expected)


@pytest.mark.parametrize(("hubs", "ends_per_cell"), [([], 1_000), ([], 8), (["A"], 64)])
def test_interval_join_returns_each_overlapping_pair_once(spark, hubs, ends_per_cell):
    rng = random.Random(6)

    def make_intervals(n):
        starts = [
            rng.randrange(-200, 3_000) * 1_024 + rng.choice([0, 1_023])
            for _ in range(n)
        ]
        lengths = rng.choices([0, 1, 1_024, 50_000, 3_000_000], [30, 30, 30, 5, 1], k=n)
        sampled = [
            (rng.choice(["A", None]), ts, ts + length)
            for ts, length in zip(starts, lengths)
        ]
        return [*sampled, ("A", MIN_TS, 0), ("A", 10**6, MAX_TS), (f"only {n}", 0, 1)]

    intervals = make_intervals(600)
    stays = make_intervals(400)
    is_hub = coalesce(col("station_id").isin(hubs), lit(False))
    index = IntervalIndex(
        make_df(spark, intervals, "station_id string, from_ts long, to_ts long"),
        HotKeys(SkewSplit(is_hub, lit(4), RANGE_BOUNDARIES) if hubs else None),
        ends_per_cell,
    )
    located = index.locate(
        make_df(spark, stays, "station_id string, enter_ts long, exit_ts long")
    )

    pairs = index.overlapping(located)

    assert bag(
        pairs.select("station_id", "enter_ts", "exit_ts", "from_ts", "to_ts")
    ) == bag(
        (station, enter_ts, exit_ts, from_ts, to_ts)
        for station, enter_ts, exit_ts in stays
        for interval_station, from_ts, to_ts in intervals
        if interval_station == station and from_ts <= exit_ts and enter_ts <= to_ts
    )


@pytest.mark.parametrize("n", [1, 4, 9])
def test_top_spreader_ranking_is_exact_at_hot_station(cluster_like, n):
    rng = random.Random(n)
    cases = [f"c{i}" for i in range(40)]
    stays = [
        ("hub", person, enter_ts, enter_ts + rng.randrange(4))
        for person in [*cases, *(f"p{i}" for i in range(60))]
        for enter_ts in rng.sample(range(0, 400, 4), 3)
    ]
    stays += [
        ("home", person, ts, ts + 5)
        for person in ("c0", "p0")
        for ts in range(0, 400, 10)
    ]
    contacts = {
        case: {
            (other, station)
            for station, person, enter_ts, exit_ts in stays
            for other_station, other, from_ts, to_ts in (
                stays if person == case else []
            )
            if other not in cases
            and other_station == station
            and from_ts <= exit_ts
            and enter_ts <= to_ts
        }
        for case in cases
    }
    counts = {
        case: [len(set(column)) for column in zip(*contacts[case])]
        for case in cases
        if contacts[case]
    }
    ranking = sorted(counts, key=lambda case: (-counts[case][0], case))[:n]

    events = make_events_df(cluster_like, "".join(make_visit(*stay) for stay in stays))
    actual = find_top_spreaders(events, make_seeds_df(cluster_like, " ".join(cases)), n)

    assert bag(actual) == bag(
        (case, rank, *counts[case]) for rank, case in enumerate(ranking, 1)
    )


def test_contact_counts_are_exact_for_repeat_and_one_time_visitors(spark):
    rng = random.Random(7)
    stays = []
    for i in range(400):
        times = sorted(rng.choices(range(300), k=2 * rng.choice([1, 1, 2, 12])))
        stays += [("hub", f"p{i:03}", *pair) for pair in zip(times[::2], times[1::2])]
    cases = {f"p{i:03}" for i in range(80)}
    case_stays = [
        (
            case,
            enter_ts,
            exit_ts,
            {row[1] for row in stays if row[2] <= exit_ts and enter_ts <= row[3]},
        )
        for _, case, enter_ts, exit_ts in stays
        if case in cases
    ]
    contacts = {
        case: set().union(*(row[3] for row in case_stays if row[0] == case))
        for case in cases
    }
    ranking = sorted((-len(people - cases), case) for case, people in contacts.items())[
        :60
    ]

    events = make_events_df(spark, "".join(make_visit(*stay) for stay in stays))
    seeds = make_seeds_df(spark, " ".join(cases))
    itineraries = build_case_itineraries(events, seeds, make_df(spark, [], STATIONS))

    assert bag(itineraries.select("case_id", "enter_ts", "exit_ts", "n_others")) == bag(
        (*row[:3], len(row[3]) - 1) for row in case_stays
    )
    assert bag(find_top_spreaders(events, seeds, 60)) == bag(
        (case, rank, -neg_count, 1) for rank, (neg_count, case) in enumerate(ranking, 1)
    )
