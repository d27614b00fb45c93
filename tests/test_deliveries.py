"""Tests for incremental processing: cost as history grows, and correctness when it is skipped."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size

from crosspaths.operators.events import EVENT_COLUMNS
from crosspaths.operators.runs import MAX_RUN_LENGTH, as_runs, events_in
from crosspaths.plans.exposure_ledger import HISTORY, ExposureLedger
from crosspaths.plans.feed_merge import MergedEvents
from crosspaths.sources.schemas import FEED
from crosspaths.sources.scratch import materialize
from crosspaths.sources.stored_table import StoredTable
from crosspaths.streaming.alerts import ContactAlerts
from crosspaths.streaming.colocation import LiveColocation
from crosspaths.streaming.job import read_inbox
from crosspaths.streaming.stays import LiveStays
from crosspaths.streaming.traffic import StationTraffic
from tests.support import (
    bag,
    make_events_df,
    parse_raw_rows,
    make_seeds_df,
    run_reference_query,
    make_df,
    make_visit,
)
from tests.workload import every, write_synthetic_log
from tests.worlds import write_tables

N_PEOPLE, N_STATIONS = 3_000, 20


def make_commuter_feed(spark, first_day: int, n_days: int):
    """Generate a feed where each person spends the first half of every day at a fixed station."""
    return spark.range(
        2 * N_PEOPLE * first_day, 2 * N_PEOPLE * (first_day + n_days)
    ).selectExpr(
        "id AS record_id",
        "1 AS batch_no",
        "timestamp_seconds(0) AS sent_at",
        f"string(id % {N_PEOPLE} % {N_STATIONS}) AS station_id",
        f"string(id div {N_PEOPLE} * 43200 + id % {N_PEOPLE}) AS ts",
        f"string(1 + id div {N_PEOPLE} % 2) AS kind",
        f"string(id % {N_PEOPLE}) AS person_id",
    )


@pytest.mark.parametrize(
    "job_type", [LiveStays, StationTraffic, LiveColocation, ContactAlerts]
)
def test_scan_cost_of_in_order_batch_for_all_stations_is_independent_of_history_size(
    spark, measured, tmp_path, job_type
):
    seeds = every(spark, 1, N_STATIONS)
    inputs = {LiveStays: [], ContactAlerts: [make_events_df(spark, ""), seeds]}.get(
        job_type, [seeds]
    )

    def ingest(history_days: int, first_day: int, n_days: int) -> None:
        inbox_dir = f"{tmp_path}/inbox-{history_days}"
        make_commuter_feed(spark, first_day, n_days).write.mode("append").parquet(
            inbox_dir
        )
        job = job_type(spark, f"{tmp_path}/store-{history_days}", *inputs)
        job.catch_up(read_inbox(spark, inbox_dir, FEED))

    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda n_days: ingest(n_days, 0, n_days), (10, 40)))
    short_metrics, long_metrics = (
        measured(lambda n=n_days: ingest(n, n, 1)) for n_days in (10, 40)
    )

    assert long_metrics.scanned < 1.15 * short_metrics.scanned
    assert long_metrics.scanned < 15 * 2 * N_PEOPLE


def test_merge_skips_history_scan_even_with_duplicates_from_every_day(
    spark, measured, tmp_path
):
    history = make_commuter_feed(spark, 11_000, 20)
    duplicates = history.filter(col("record_id") % 100 == 0)
    batch = materialize(
        make_commuter_feed(spark, 11_020, 1).union(duplicates), "delivery"
    )
    merged = MergedEvents(spark, f"{tmp_path}/store")
    merged.start(history.select(*EVENT_COLUMNS))

    metrics = measured(lambda: merged.merge_feed(batch))

    assert len(merged.events.buckets_changed_by("delivery-1")) == 21
    assert metrics.scanned <= 4 * batch.count() < history.count() / 4
    by_origin = (
        merged.events.read().groupBy("first_batch", "last_batch", "n_copies").count()
    )
    assert bag(by_origin) == bag(
        [(0, 0, 1, 118_800), (0, 1, 2, 1_200), (1, 1, 1, 6_000)]
    )


def test_history_is_shuffled_only_once_across_merge_and_read(spark, measured, tmp_path):
    history = make_commuter_feed(spark, 11_000, 10)
    duplicates = materialize(history.filter(col("record_id") % 100 == 0), "delivery")
    merged = MergedEvents(spark, f"{tmp_path}/store")

    start_metrics = measured(lambda: merged.start(history.select(*EVENT_COLUMNS)))
    merged.merge_feed(duplicates)
    read_metrics = measured(
        lambda: bag(merged.events.read().select("last_batch", "n_copies"))
    )

    assert read_metrics.result == {(0, 1): 59_400, (1, 2): 600}
    assert start_metrics.shuffled < 1.1 * 60_000
    assert read_metrics.shuffled < 0.1 * 60_000


def test_heavily_duplicated_event_is_aggregated_before_shuffle(
    unaided, measured, tmp_path
):
    events = make_commuter_feed(unaided, 11_000, 5).select(*EVENT_COLUMNS)
    duplicates = unaided.range(30_000).select(*map(lit, events.first()))
    merged = MergedEvents(unaided, f"{tmp_path}/store")

    metrics = measured(lambda: merged.start(events.union(duplicates)))

    assert bag(merged.events.read().select("n_copies")) == {(1,): 29_999, (30_001,): 1}
    assert metrics.most_in_one_task < 30_000 / 4


def test_merge_rejects_log_with_different_duplicate_counts(spark, tmp_path):
    events = make_commuter_feed(spark, 11_000, 1).select(*EVENT_COLUMNS)
    MergedEvents(spark, str(tmp_path)).start(events.union(events))

    MergedEvents(spark, str(tmp_path)).start(events.union(events))
    with pytest.raises(ValueError, match="another log"):
        MergedEvents(spark, str(tmp_path)).start(events)


@pytest.mark.parametrize("totals, changed_to", [(None, 5), ({"n": F.sum}, 6)])
def test_read_shuffles_only_changed_buckets(
    unaided, measured, tmp_path, totals, changed_to
):
    schema = "id long, day long, n long"
    options = {"key": ["id", "day"], "partition_by": "day"}
    table = StoredTable(unaided, f"{tmp_path}/store", schema, totals=totals, **options)
    table.fill(
        "first", unaided.range(10_000).selectExpr("id", "id % 20 AS day", "1 AS n")
    )
    write_changes = table.append if totals else table.upsert
    write_changes("second", make_df(unaided, [(3, 3, 5), (10_000, 20, 7)], schema))

    metrics = measured(lambda: bag(table.read()))

    unchanged_rows = (
        (row_id, row_id % 20, 1) for row_id in range(10_000) if row_id != 3
    )
    assert metrics.result == bag([*unchanged_rows, (3, 3, changed_to), (10_000, 20, 7)])
    assert metrics.shuffled < 1.1 * 10_000 / 20


def exposures(ledger: ExposureLedger):
    return bag(
        ledger.exposures.read().filter(~col("person_id").startswith("s")).drop("change")
    )


def test_in_order_entry_pairs_with_earlier_unmatched_exit(spark, tmp_path):
    history = (
        "A,10,2,s"
        + make_visit("A", "p", 20, 30)
        + make_visit("A", "q", 1, 9)
        + "A,35,1,open"
    )
    ledger = ExposureLedger(spark, str(tmp_path), make_seeds_df(spark, "s"))
    ledger.start(make_events_df(spark, history))
    assert exposures(ledger) == bag([])

    ledger.append("next", make_events_df(spark, "A,40,1,s A,50,2,open"))

    assert exposures(ledger) == bag([("A", "p", 20), ("A", "open", 35)])


def test_late_event_is_traced_without_scanning_one_row_per_historical_event(
    spark, measured, tmp_path
):
    history = write_synthetic_log(spark, 40_000, "id % 10", "id % 100", "100 * id", 10)
    case_events = make_events_df(spark, make_visit("0", "s", 50, 60))
    ledger = ExposureLedger(spark, f"{tmp_path}/store", make_seeds_df(spark, "s"))

    start_metrics = measured(lambda: ledger.start(history.union(case_events)))
    append_metrics = measured(
        lambda: ledger.append("late", make_events_df(spark, "0,5,1,0"))
    )

    assert exposures(ledger) == bag([("0", "0", 50)])
    assert start_metrics.scanned < 1.1 * 80_000
    assert append_metrics.scanned < 0.1 * 80_000


def test_runs_have_bounded_length_and_preserve_duplicates_and_nulls(spark):
    events = make_events_df(
        spark, "A,1,1,p " * 1_200 + "A,2,,p ,3,2,p A,4,2, ,5,1, B,6,1,p"
    ).coalesce(1)

    runs = as_runs(events)

    assert bag(events_in(runs)) == bag(events)
    assert runs.count() == 7
    assert runs.agg(F.max(size("times"))).first()[0] == MAX_RUN_LENGTH


@pytest.mark.parametrize("as_single_events", [False, True])
def test_ledger_start_is_idempotent_for_same_history_in_any_order(
    spark, tmp_path, as_single_events
):
    history = make_events_df(spark, make_visit("A", "s", 1, 9) + "A,20,2,p")
    seeds = make_seeds_df(spark, "s")
    if as_single_events:
        ExposureLedger(spark, str(tmp_path), seeds).events.fill(HISTORY, history)
    ExposureLedger(spark, str(tmp_path), seeds).start(history)

    ledger = ExposureLedger(spark, str(tmp_path), seeds)
    ledger.start(history.orderBy(desc("ts")))
    ledger.append("late", make_events_df(spark, "A,5,1,p"))

    assert exposures(ledger) == bag([("A", "p", 5)])
    with pytest.raises(ValueError, match="another log"):
        ledger.start(history.union(history))


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_ledger_matches_full_recompute_after_each_random_batch(
    request, tmp_path, session
):
    # Each station is an independent history, with ties at batch boundaries and some late events.
    spark = request.getfixturevalue(session)
    rng = random.Random(8)

    def make_batch(batch_no: int) -> str:
        def make_event(station: int) -> str:
            ts = rng.randint(
                0 if rng.random() < 0.1 else 6 * batch_no, 6 * batch_no + 6
            )
            return f"{station},{ts},{rng.choice('11220')},{rng.choice(['s1', 's2', *'pppqr'])}"

        return " ".join(
            make_event(station)
            for station in range(600)
            for _ in range(rng.randrange(7))
        )

    cumulative_log = make_batch(0)
    ledger = ExposureLedger(spark, f"{tmp_path}/store", make_seeds_df(spark, "s1 s2"))
    ledger.start(make_events_df(spark, cumulative_log))
    for batch_no in (1, 2):
        batch = make_batch(batch_no)
        ledger.append(f"delivery-{batch_no}", make_events_df(spark, batch))
        cumulative_log += f" {batch}"
        write_tables(
            tmp_path,
            presence_log=parse_raw_rows(cumulative_log),
            infected_list=[("s1",), ("s2",)],
        )

        assert exposures(ledger) == run_reference_query(
            "stream_contact_alerts", str(tmp_path)
        )
