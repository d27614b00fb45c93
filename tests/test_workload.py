"""Tests for rows scanned, shuffle volume and task skew, measured from the Spark event log."""

from __future__ import annotations

import pytest

from crosspaths.analysis.encounters import build_case_itineraries, contact_pairs
from crosspaths.analysis.spreaders import find_top_spreaders
from crosspaths.analysis.tracing import colocated_people, contacts
from crosspaths.plans.contact_list import ContactList
from crosspaths.plans.health_codes import HealthCodes
from crosspaths.sources.schemas import CASE_REPORTS, FEED, STATIONS
from crosspaths.sources.stored_table import NUM_BUCKETS_KEY
from crosspaths.sources.tables import Tables
from crosspaths.streaming.job import read_inbox
from crosspaths.streaming.lookback import CaseLookback
from tests.support import (
    bag,
    physical_plan,
    parse_raw_rows,
    make_seeds_df,
    make_df,
    make_visit,
)
from tests.workload import every, write_synthetic_log
from tests.worlds import MONDAY, MONDAY_TS


@pytest.mark.parametrize(
    ("query", "person", "enter", "n_scans"),
    [
        (contacts, "id", "id", 2),
        (contacts, "id", "if(id % 3 = 0, id % 60, id)", 2),
        (contacts, "id", "if(id % 3 = 0, 0, id)", 2),
        (contacts, "if(id % 3 = 0 AND id > 0, -1, id)", "id", 3),
        (colocated_people, "if(id % 3 = 0 AND id > 0, -1, id)", "id", 2),
    ],
    ids=[
        "steady hub",
        "one-minute burst",
        "one instant",
        "one phone at the hub",
        "co-located",
    ],
)
def test_tracing_splits_skewed_station_across_tasks(
    unaided, measured, query, person, enter, n_scans
):
    events = write_synthetic_log(
        unaided, 45_000, "if(id % 3 = 0, -1, id % 1009)", person, enter, 2
    )

    metrics = measured(lambda: query(events, every(unaided, 100, 45_000)).count())

    assert metrics.most_in_one_task < 30_000 / 3
    assert metrics.scanned < (n_scans + 0.4) * 90_000


def test_station_list_is_broadcast_when_below_threshold(spark, large_sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    tables = Tables(session, large_sample)

    plan = physical_plan(contacts(tables.events, tables.infected_list))

    assert (plan.count("Join"), plan.count("BroadcastHashJoin")) == (1, 1)


@pytest.mark.parametrize("query", [contacts, contact_pairs])
def test_workload_scales_linearly_with_cases_at_hub_for_any_time_unit(
    spark, measured, query
):
    def measure_rows_per_stay(n_stays, time_scale):
        enter_expr = f"({MONDAY_TS} + id * {1_200_000 // n_stays}) * {time_scale}"
        events = write_synthetic_log(
            spark, n_stays, "'hub'", "id", enter_expr, f"60 * {time_scale}"
        )
        metrics = measured(lambda: query(events, every(spark, 1, n_stays)).count())
        return (metrics.scanned + metrics.shuffled) / n_stays

    baseline_rows_per_stay = measure_rows_per_stay(2_000, 1)

    for time_scale in (1_000, 1_000_000, "if(id % 1000 = 0, 1000, 1)"):
        assert measure_rows_per_stay(16_000, time_scale) < 1.1 * baseline_rows_per_stay


def test_one_time_visitors_are_counted_without_pairwise_join(spark, measured):
    def count_contacts(n_people):
        events = write_synthetic_log(
            spark, n_people, "'stadium'", "id", "id % 1000", 5_000
        )
        seeds = every(spark, 40, n_people)
        empty_stations = make_df(spark, [], STATIONS)
        contact_counts = find_top_spreaders(events, seeds).select("n_contacts")
        other_visitor_counts = build_case_itineraries(
            events, seeds, empty_stations
        ).select("n_others")
        return bag(contact_counts), bag(other_visitor_counts)

    small_run, large_run = (
        measured(lambda n=n: count_contacts(n)) for n in (20_000, 40_000)
    )

    assert large_run.result == ({(39_000,): 100}, {(39_999,): 1_000})
    assert large_run.shuffled < min(2.1 * small_run.shuffled, 20 * 40_000)


@pytest.fixture
def history(spark):
    """Return a log of 50,000 stays at 500 stations, in a session that uses 25 buckets per table."""
    session = spark.newSession()
    session.conf.set(NUM_BUCKETS_KEY, "25")
    return write_synthetic_log(
        session, 50_000, "id % 500", "id", f"{MONDAY_TS} + id", 600
    )


def test_single_station_batch_scans_small_fraction_of_history(
    history, measured, tmp_path
):
    session = history.sparkSession
    rows = parse_raw_rows(make_visit("7", "newcomer", MONDAY_TS, MONDAY_TS + 10))

    def update_contact_list(feed_rows):
        contact_list = ContactList(
            session, f"{tmp_path}/store", history, make_seeds_df(session, "7 8")
        )
        contact_list.update(make_df(session, feed_rows, FEED))
        return bag(contact_list.changes())

    update_contact_list([])
    metrics = measured(
        lambda: update_contact_list(
            [(n, 1, MONDAY, *row) for n, row in enumerate(rows)]
        )
    )

    assert metrics.result == bag([(1, "newcomer", "added")])
    assert metrics.scanned < 100_000 / 10


def test_single_case_lookback_scans_small_fraction_of_history(
    history, measured, tmp_path
):
    session = history.sparkSession
    inbox = f"{tmp_path}/inbox"

    def confirm_case(report_id, person_id):
        report = (report_id, person_id, "confirmed", None, MONDAY.replace(hour=1))
        make_df(session, [report], CASE_REPORTS).write.mode("append").parquet(inbox)
        job = CaseLookback(session, f"{tmp_path}/store", history)
        job.catch_up(read_inbox(session, inbox, CASE_REPORTS))
        return bag(job.result().drop("last_ts"))

    confirm_case(1, "unknown")
    metrics = measured(lambda: confirm_case(2, "7"))

    assert metrics.result == bag([("7", "507")])
    assert metrics.scanned < 100_000 / 10


def test_health_codes_scan_log_fewer_than_four_times(
    spark, medium_sample, measured, tmp_path
):
    tables = Tables(spark, medium_sample)
    store = HealthCodes(spark, f"{tmp_path}/store", tables.events)

    metrics = measured(lambda: store.update(tables.infected_list, tables.case_reports))

    assert metrics.scanned < 4 * tables.presence_log.count()
