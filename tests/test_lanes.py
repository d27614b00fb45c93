"""Shuffle volume and skew when joining the log with tables that are too large to broadcast."""

from __future__ import annotations

import re
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from crosspaths.analysis.tracing import colocated_events
from crosspaths.operators import joins, sieve
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.events import TIMELINE_KEYS, of_non_cases, seed_events
from crosspaths.operators.skew import find_hot_stations
from crosspaths.queries import files, tracing
from tests.support import (
    bag,
    physical_plan,
    recorded_plans,
    run_reference_query,
    make_df,
)
from tests.workload import every, write_synthetic_log
from tests.worlds import write_tables

N_ROWS = 120_000


def write_skewed_tables(
    data_dir, hub: str | None, hub_every: int, n_people: int = 19_997
) -> str:
    """Write tables in which every ``hub_every``-th log row is at a hub visited by a case."""
    log = [
        (
            hub if n % hub_every == 0 else f"s{n % n_people % 997}",
            str(n),
            "1",
            f"p{n % n_people}",
        )
        for n in range(N_ROWS)
    ]
    data_dir.mkdir()
    return write_tables(
        data_dir, presence_log=log, infected_list=[(f"p{n}",) for n in range(20)]
    )


@pytest.fixture
def laned_joins():
    """Record each salted join planned during the test as ``(keys, left_df, joined_df)``."""
    calls, original_join = [], joins.join_in_lanes

    def record_join(left_df, right_df, keys, *options):
        calls.append((keys, left_df, original_join(left_df, right_df, keys, *options)))
        return calls[-1][-1]

    with patch.object(joins, "join_in_lanes", record_join):
        yield calls


@pytest.fixture
def overfull_sieve():
    """Make every infected list exceed the Bloom filter's capacity."""
    with patch.object(sieve, "_MOST_VALUES_PER_PAGE", 0):
        yield


def count_rows_per_partition(df, condition) -> list[int]:
    """Count the rows matching ``condition`` per partition, omitting partitions with none."""
    matching_df = df.withColumn("task", spark_partition_id()).filter(condition)
    return [size for _, size in matching_df.groupBy("task").count().collect()]


@pytest.mark.parametrize("hub", ["hub", None])
def test_hot_key_rows_are_spread_across_shuffle_partitions(unaided, tmp_path, hub):
    unaided.conf.set("spark.sql.shuffle.partitions", "160")
    data_dir = write_skewed_tables(tmp_path / "town", hub, hub_every=3)

    result_df = tracing.exposed_station_events(unaided, data_dir)

    sizes = count_rows_per_partition(result_df, col("station_id").eqNullSafe(hub))
    assert len(sizes) > 140
    assert max(sizes) < sum(sizes) / 40
    assert bag(result_df) == run_reference_query("exposed_station_events", data_dir)


@pytest.mark.parametrize(("hub_every", "n_lanes"), [(3, 512), (6, 256), (12, 128)])
def test_colocation_salts_distinct_visits_in_proportion_to_hub_size(
    unaided, laned_joins, tmp_path, hub_every, n_lanes
):
    data_dir = write_skewed_tables(tmp_path / "town", "hub", hub_every)

    people = bag(tracing.colocated_people(unaided, data_dir))

    ((_, left_df, joined_df),) = (
        join for join in laned_joins if join[0] == ["station_id"]
    )
    salt_counts = dict(
        joined_df.groupBy("station_id").agg(count_distinct(joins.LANE)).collect()
    )
    assert people == run_reference_query("colocated_people", data_dir)
    assert (left_df.columns, set(bag(left_df).values())) == (TIMELINE_KEYS, {1})
    assert (salt_counts.pop("hub"), set(salt_counts.values())) == (n_lanes, {1})


def test_repeat_visits_are_deduplicated_before_shuffle(unaided, measured, tmp_path):
    data_dir = write_skewed_tables(
        tmp_path / "town", "hub", hub_every=3, n_people=1_999
    )

    metrics = measured(lambda: bag(tracing.colocated_people(unaided, data_dir)))

    assert metrics.result == run_reference_query("colocated_people", data_dir)
    assert metrics.shuffled < N_ROWS / 5


@pytest.mark.parametrize(
    "find_case_events", [seed_events, lambda *inputs: CaseScan.of(*inputs).events]
)
def test_case_event_lookup_scans_once_with_minimal_shuffle(
    unaided, measured, find_case_events
):
    events = write_synthetic_log(
        unaided, N_ROWS // 2, "id % 997", "id % 20000", "id", 5
    )

    metrics = measured(
        lambda: find_case_events(events, every(unaided, 100, 20_000)).count()
    )

    assert metrics.result == N_ROWS / 100
    assert metrics.scanned < 1.2 * N_ROWS
    assert metrics.shuffled < N_ROWS / 8


def test_case_scan_splits_skewed_case_across_tasks(unaided, measured):
    events = write_synthetic_log(
        unaided, N_ROWS // 2, "id % 997", "if(id % 3 = 0, 0, id)", "id", 5
    )

    metrics = measured(lambda: CaseScan.of(events, every(unaided, 1, 1)).events.count())

    assert metrics.result == N_ROWS / 3
    assert metrics.most_in_one_task < metrics.result / 8


def test_saturated_bloom_filter_does_not_change_results(cluster_like, tmp_path):
    log = [(f"s{n % 2_003}", str(n), "1", f"p{n % 3_001}") for n in range(6_000)]
    cases = [(f"p{n}",) for n in range(0, 3_001, 6)]
    data_dir = write_tables(tmp_path, presence_log=log, infected_list=cases)
    single_page_filter = partial(sieve.sift, max_pages=1)

    with patch.object(joins, "sift", single_page_filter):
        for name in ("colocated_people", "exposed_station_events", "seed_events"):
            assert bag(
                getattr(tracing, name)(cluster_like, data_dir)
            ) == run_reference_query(name, data_dir)


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_colocation_prunes_ts_and_kind_columns(request, session, awkward_tables):
    with recorded_plans() as plans:
        people = tracing.colocated_people(
            request.getfixturevalue(session), awkward_tables
        )

    read_schemas = ",".join(
        re.findall("ReadSchema: struct<(.*)>", "".join(plans) + physical_plan(people))
    )
    assert "station_id:string,person_id:string" in read_schemas
    assert not re.search(r"\b(ts|kind):", read_schemas)
    assert bag(people) == run_reference_query("colocated_people", awkward_tables)


def test_colocation_without_bloom_filter_scans_once_and_shuffles_only_visits(
    unaided, overfull_sieve, measured, tmp_path
):
    data_dir = write_skewed_tables(
        tmp_path / "town", "hub", hub_every=3, n_people=1_999
    )

    metrics = measured(lambda: bag(tracing.colocated_people(unaided, data_dir)))

    assert metrics.result == run_reference_query("colocated_people", data_dir)
    assert metrics.scanned < 1.2 * N_ROWS
    assert metrics.shuffled < N_ROWS / 5
    assert metrics.written < N_ROWS / 20


def test_case_scan_without_bloom_filter_does_not_materialize_log(
    unaided, overfull_sieve, measured
):
    events = write_synthetic_log(
        unaided, N_ROWS // 2, "id % 997", "if(id % 3 = 0, 1, id)", "id", 5
    )

    metrics = measured(
        lambda: CaseScan.of(events, every(unaided, 100, 60_000)).events.count()
    )

    assert metrics.result == N_ROWS / 150
    assert metrics.written < N_ROWS / 10
    assert metrics.most_in_one_task < N_ROWS / 8


@pytest.mark.parametrize(
    "name", ["colocated_people", "exposed_station_events", "seed_events", "contacts"]
)
def test_results_match_reference_when_list_exceeds_bloom_filter_capacity(
    cluster_like, overfull_sieve, awkward_tables, name
):
    assert bag(
        getattr(tracing, name)(cluster_like, awkward_tables)
    ) == run_reference_query(name, awkward_tables)


@pytest.mark.parametrize(
    ("select", "n_rows"),
    [(seed_events, 2_080), (of_non_cases, 3_920), (colocated_events, 2_080)],
)
def test_duplicate_and_null_seeds_do_not_cause_skew(unaided, measured, select, n_rows):
    events = write_synthetic_log(unaided, 3_000, "id", "if(id % 3 = 0, 0, id)", "id", 5)
    person_id_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 61 * 50 END"
    seeds = unaided.range(N_ROWS).selectExpr(f"string({person_id_expr}) AS person_id")

    metrics = measured(lambda: select(events, seeds).count())

    assert metrics.result == n_rows
    assert metrics.most_in_one_task < N_ROWS / 30


@pytest.mark.parametrize(
    ("max_pages", "most_doubtful"), [(1, 20_000), (sieve.MAX_PAGES, 1_100)]
)
def test_bloom_filter_has_no_false_negatives(spark, max_pages, most_doubtful):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)

    candidates, rejected = map(bag, sieve.sift(df, keys_df, "id", max_pages))

    assert candidates + rejected == bag(df)
    assert bag(keys_df) <= candidates
    assert len(candidates) <= most_doubtful


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_on_skewed_composite_key_matches_plain_join(cluster_like, how):
    keys = [
        ("a:b", "c"),
        ("a", "b:c"),
        (None, "c"),
        ("a", None),
        (None, None),
        ("", ""),
    ]
    log = [(*keys[min(n % 9, 5)], n) for n in range(900)]
    entries = [(*key, n) for n, key in enumerate(keys) if n not in (1, 3)]
    log_df = make_df(cluster_like, log, "station_id string, person_id string, ts long")
    lookup_df = make_df(
        cluster_like, entries, "station_id string, person_id string, entry long"
    )

    result_df = joins.lookup(log_df, lookup_df, TIMELINE_KEYS, how)

    assert bag(result_df) == bag(joins.join_on(log_df, lookup_df, TIMELINE_KEYS, how))


def test_salt_bucket_counts_are_proportional_to_exact_station_sizes(unaided):
    sizes = [("hub", 400_000), (None, 100_000), *((f"s{n}", 500) for n in range(1_000))]
    stations = make_df(unaided, sizes, "station_id string, n_rows long")

    salt_counts = stations.select(
        "station_id", find_hot_stations(stations).n_parts("station_id").alias("n")
    )

    assert bag(salt_counts.filter("n > 1")) == bag([("hub", 512), (None, 128)])


def test_exploration_job_splits_hub_using_reported_station_sizes(
    unaided, measured, tmp_path
):
    data_dir = write_skewed_tables(tmp_path / "town", "hub", hub_every=3)

    metrics = measured(lambda: bag(files.log_exploration_job(unaided, data_dir)))

    assert metrics.result == run_reference_query("log_exploration_job", data_dir)
    assert metrics.most_in_one_task < N_ROWS / 3 / 8
    assert metrics.shuffled < N_ROWS / 2
