"""Tests that table maintenance jobs are idempotent and can resume after a failure."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from crosspaths.operators.reports import case_records
from crosspaths.operators.stays import STAY_COLUMNS
from crosspaths.plans.case_registry import CaseRegistry
from crosspaths.plans.contact_list import ContactList
from crosspaths.plans.deliveries import split_by_id
from crosspaths.plans.exposure_ledger import ExposureLedger
from crosspaths.plans.feed_merge import MergedEvents
from crosspaths.plans.health_codes import HealthCodes
from crosspaths.plans.log_load import LoadedLog
from crosspaths.plans.retention import StayArchive
from crosspaths.queries.upkeep import RETENTION_CUTOFF_TS
from crosspaths.sources.csv_files import LogFiles
from crosspaths.sources.schemas import CASE_REPORTS, FEED
from crosspaths.sources.tables import Tables
from tests.support import (
    bag,
    make_events_df,
    ids,
    make_raw_log_df,
    parse_raw_rows,
    make_seeds_df,
    snapshot_files,
    run_reference_query,
    stop_before_commit,
    make_df,
    make_visit,
)
from tests.worlds import MONDAY, write_tables


@pytest.fixture
def tables(spark, awkward_tables) -> Tables:
    return Tables(spark, awkward_tables)


def test_load_ingests_each_file_exactly_once_across_restarts(spark, tmp_path):
    # The invalid rows are synthetic test data.
    inbox = tmp_path / "in box"
    store_path = str(tmp_path / "store")
    inbox.mkdir()
    (inbox / "day [1].txt").write_text(
        "A,1646611200,1,p\nA,1646611200,1,p\nA,n/a,1,p\n"
    )
    with stop_before_commit(3):
        LoadedLog(spark, store_path).load(LogFiles(str(inbox)))
    (inbox / "day 2%.txt").write_text("A,1646697600,2,p\n,5,1,p\n")

    LoadedLog(spark, store_path).load(LogFiles(str(inbox)))
    before = snapshot_files(tmp_path)
    LoadedLog(spark, store_path).load(LogFiles(str(inbox)))

    loaded_log = LoadedLog(spark, store_path)
    assert snapshot_files(tmp_path) == before
    assert bag(loaded_log.events.read().select("kind")) == bag([(1,), (1,), (2,)])
    quarantined = loaded_log.quarantine.read().select("ts", "verdict")
    assert bag(quarantined) == bag([("n/a", "bad_time"), ("5", "no_station")])


def test_appended_or_corrected_files_are_reloaded(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    inbox.mkdir()
    (inbox / "steady.txt").write_text("A,1646611200,1,steady\n")
    (inbox / "grows.txt").write_text("A,1646611200,1,p\n")
    (inbox / "corrected.txt").write_text("A,1646697600,9,q\n")
    LoadedLog(spark, store_path).load(LogFiles(str(inbox)))

    (inbox / "grows.txt").write_text(
        "A,1646611200,1,p\nA,1646611201,2,p\nA,1646784000,1,p\n"
    )
    (inbox / "corrected.txt").write_text("A,1646697600,1,q\n")
    loaded_log = LoadedLog(spark, store_path)
    loaded_log.load(LogFiles(str(inbox)))

    assert ids(loaded_log.events.read()) == "p p p q steady"
    assert loaded_log.quarantine.read().isEmpty()


def test_backlog_loads_in_bounded_batches_and_resumes_from_last_commit(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    inbox.mkdir()
    for person in "abcde":
        (inbox / f"{person}.txt").write_text(f"A,1646611200,1,{person}\n")

    with stop_before_commit(5):
        LoadedLog(spark, store_path, files_per_load=2).load(LogFiles(str(inbox)))
    loaded_log = LoadedLog(spark, store_path, files_per_load=2)
    assert ids(loaded_log.events.read()) == "a b"
    loaded_log.load(LogFiles(str(inbox)))

    assert ids(loaded_log.events.read()) == "a b c d e"
    assert [loaded_log.files.changes(f"load-{i}").count() for i in range(1, 5)] == [
        2,
        2,
        1,
        0,
    ]


def test_late_message_for_processed_batch_is_applied_once(spark, tmp_path):
    log = make_visit("A", "s", 1, 9)
    seeds = make_seeds_df(spark, "s")
    messages = [
        (i, 1, MONDAY, *row)
        for i, row in enumerate(parse_raw_rows(make_visit("A", "p", 2, 3)))
    ]

    for feed in (
        make_df(spark, messages[:1], FEED),
        make_df(spark, messages * 2, FEED),
    ):
        merged = MergedEvents(spark, f"{tmp_path}/merged")
        merged.start(make_raw_log_df(spark, log))
        merged.merge_feed(feed)
        contact_list = ContactList(
            spark, f"{tmp_path}/contacts", make_events_df(spark, log), seeds
        )
        contact_list.update(feed)

    copy_counts = merged.events.read().select("person_id", "n_copies")
    assert bag(copy_counts) == bag([("s", 1), ("p", 1)] * 2)
    assert bag(contact_list.changes()) == bag([(1, "p", "added")])


def test_interrupted_merge_resumes_from_last_committed_state(tables, tmp_path):
    def merge_all() -> MergedEvents:
        merged = MergedEvents(tables.spark, str(tmp_path))
        merged.start(tables.presence_log)
        merged.merge_feed(tables.presence_feed)
        return merged

    with stop_before_commit(8):
        merge_all()
    committed_events = MergedEvents(tables.spark, str(tmp_path)).events.read()
    assert committed_events.agg(F.max("last_batch")).first()[0] == 1

    merged = merge_all()
    before = snapshot_files(tmp_path)
    merge_all()

    assert snapshot_files(tmp_path) == before
    assert bag(merged.events.read().drop("event_date")) == run_reference_query(
        "feed_merge", tables.folder
    )
    n_merged = merged.events.read().agg(F.sum("n_copies")).first()[0]
    n_received = tables.presence_log.count() + tables.presence_feed.distinct().count()
    assert n_merged + merged.rejected.read().count() == n_received


def test_registry_handles_out_of_order_and_duplicate_batches(tables, tmp_path):
    registry = CaseRegistry(tables.spark, str(tmp_path))
    for i, batch in enumerate(
        reversed(split_by_id(tables.case_reports, "report_id", 4))
    ):
        registry.apply(f"delivery-{i}", batch)

    registry.apply("all again", tables.case_reports)

    assert bag(registry.records.read()) == bag(case_records(tables.case_reports))
    assert registry.records.changes("all again").isEmpty()
    invalid_reports = tables.case_reports.filter(
        "person_id IS NULL OR status IS NULL"
    ).distinct()
    assert bag(registry.rejected.read()) == bag(invalid_reports)


def test_contact_list_records_each_change_exactly_once_across_restarts(spark, tmp_path):
    # Batch 1 closes the case's open window, batch 2 changes a visitor's entry/exit pairing, and
    # batch 5 adds a case visit to a station whose visitors are already in the history.
    history = (
        "A,10,1,s"
        + make_visit("A", "p", 50, 60)
        + make_visit("A", "", 70, 80)
        + make_visit("B", "q", 1, 9)
    )
    batches = {1: "A,20,2,s", 2: "A,5,1,p", 5: make_visit("B", "s", 9, 12)}
    messages = [
        (batch_no, MONDAY, *row)
        for batch_no, text in batches.items()
        for row in parse_raw_rows(text)
    ]
    input_dir = write_tables(
        tmp_path,
        presence_log=parse_raw_rows(history),
        presence_feed=[
            (record_id, *message) for record_id, message in enumerate(messages)
        ]
        * 2,
        infected_list=[("s",)],
    )
    inputs = Tables(spark, input_dir)

    def run_update() -> ContactList:
        contact_list = ContactList(
            spark, f"{tmp_path}/store", inputs.events, inputs.infected_list
        )
        contact_list.update(inputs.presence_feed)
        return contact_list

    for commit_no in (4, 4, 3, 3):
        with stop_before_commit(commit_no):
            run_update()
    contact_list = run_update()

    assert bag(contact_list.changes()) == bag(
        [
            (1, "s", "added"),
            (1, "p", "removed"),
            (1, None, "removed"),
            (2, "p", "added"),
            (5, "q", "added"),
        ]
    )
    assert ids(contact_list.current()) == "p q s"


def test_contact_list_updates_incrementally_from_latest_batch(spark, tmp_path):
    history = make_events_df(spark, "B,5,1,q")
    seeds = make_seeds_df(spark, "s")

    for batch_no, row in enumerate(parse_raw_rows("B,1,1,s B,9,2,q"), 1):
        contact_list = ContactList(spark, str(tmp_path), history, seeds)
        contact_list.update(make_df(spark, [(batch_no, batch_no, MONDAY, *row)], FEED))

    assert bag(contact_list.changes()) == bag([(2, "q", "added")])


def test_ledger_rejects_mismatched_history_or_infected_list(spark, tmp_path):
    history = make_events_df(spark, make_visit("A", "s", 1, 2))
    ExposureLedger(spark, str(tmp_path), make_seeds_df(spark, "s t")).start(history)

    ledger = ExposureLedger(spark, str(tmp_path), make_seeds_df(spark, "t s s"))
    ledger.start(history)
    with pytest.raises(ValueError, match="another log"):
        ledger.start(make_events_df(spark, make_visit("A", "s", 1, 3)))
    with pytest.raises(ValueError, match="another infected list"):
        ExposureLedger(spark, str(tmp_path), make_seeds_df(spark, "s"))


def test_health_code_update_is_resumable_and_idempotent(tables, tmp_path):
    def run_update() -> HealthCodes:
        store = HealthCodes(tables.spark, str(tmp_path), tables.events)
        store.update(tables.infected_list, tables.case_reports)
        return store

    with stop_before_commit(2):
        run_update()
    store = run_update()
    before = snapshot_files(tmp_path)
    run_update()

    assert snapshot_files(tmp_path) == before
    assert bag(store.codes.read()) == run_reference_query(
        "health_code_upsert", tables.folder
    )
    assert store.codes.changes().filter("code = old_code").isEmpty()


def test_health_codes_update_when_infected_list_changes(spark, tmp_path):
    log = (
        make_visit("A", "s", 1, 2)
        + make_visit("A", "p", 2, 3)
        + make_visit("A", "q", 8, 9)
        + " B,5,1,t"
    )
    events = Tables(
        spark, write_tables(tmp_path, presence_log=parse_raw_rows(log))
    ).events

    def update_codes(cases: str) -> list[str]:
        store = HealthCodes(spark, f"{tmp_path}/store", events)
        store.update(make_seeds_df(spark, cases), make_df(spark, [], CASE_REPORTS))
        return [row["code"] for row in sorted(store.codes.read().collect())]

    assert update_codes("s") == ["red", "yellow", "red", "green"]
    assert update_codes("t") == ["green", "green", "green", "red"]
    assert update_codes("s") == ["red", "yellow", "red", "green"]


def test_purge_deletes_expired_stays_from_disk_and_is_idempotent(tables, tmp_path):
    archive = StayArchive(tables.spark, str(tmp_path), tables.events)
    archive.start()
    recent_partitions = {
        path: snapshot_files(path)
        for path in tmp_path.glob("*/exit_date=2022-03-1[4-9]")
    }

    assert archive.purge(tables.infected_list, RETENTION_CUTOFF_TS) == []
    assert (
        len(recent_partitions) == 6
        and {path: snapshot_files(path) for path in recent_partitions}
        == recent_partitions
    )
    before = snapshot_files(tmp_path)
    assert archive.purge(tables.infected_list, RETENTION_CUTOFF_TS) == []

    stays_on_disk = tables.spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert bag(stays_on_disk.select(STAY_COLUMNS)) == run_reference_query(
        "retention_purge", tables.folder
    )
    assert snapshot_files(tmp_path) == before


def test_purge_rejects_log_missing_original_events(spark, tmp_path):
    case_visit = make_visit("A", "case", 1, 9)
    contact_visit = make_visit("A", "contact", 2, 3)
    StayArchive(
        spark, str(tmp_path), make_events_df(spark, case_visit + contact_visit)
    ).start()
    truncated = StayArchive(spark, str(tmp_path), make_events_df(spark, contact_visit))
    reordered = StayArchive(
        spark, str(tmp_path), make_events_df(spark, contact_visit + case_visit)
    )

    with pytest.raises(ValueError, match="another log"):
        truncated.purge(make_seeds_df(spark, "case"), 100)
    reordered.purge(make_seeds_df(spark, "case"), 100)

    assert ids(reordered.stays.read()) == "case contact"


def test_purge_reports_files_from_earlier_runs_without_deleting_them(tables, tmp_path):
    StayArchive(tables.spark, f"{tmp_path}/first", tables.events).start()
    shutil.copytree(tmp_path / "first", tmp_path / "inherited")
    (old_commit_dir,) = tmp_path.glob("inherited/commit=*")
    before = snapshot_files(old_commit_dir)
    archive = StayArchive(tables.spark, f"{tmp_path}/inherited", tables.events)

    stale_paths = archive.purge(tables.infected_list, RETENTION_CUTOFF_TS)

    expected = run_reference_query("retention_purge", tables.folder)
    assert snapshot_files(old_commit_dir) == before
    assert bag(archive.stays.read().select(STAY_COLUMNS)) == expected
    active_partitions = (
        path
        for path in tmp_path.glob("inherited/*/exit*")
        if str(path) not in stale_paths
    )
    files = [
        str(file)
        for partition in active_partitions
        for file in partition.glob("*.parquet")
    ]
    assert bag(tables.spark.read.parquet(*files).select(STAY_COLUMNS)) == expected
