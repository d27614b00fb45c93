"""Tests that streaming results are unaffected by message order, batching, duplicates or crashes."""

from __future__ import annotations

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, spark_partition_id

from crosspaths.operators.events import EVENT_COLUMNS, TIMELINE_KEYS
from crosspaths.sources.schemas import CASE_REPORTS, FEED
from crosspaths.sources.tables import Tables
from crosspaths.streaming.alerts import ContactAlerts
from crosspaths.streaming.colocation import LiveColocation
from crosspaths.streaming.ingest import FeedIngest, route_messages
from crosspaths.streaming.job import StreamJob, read_inbox
from crosspaths.streaming.lookback import CaseLookback
from crosspaths.streaming.presence import CurrentPresence
from crosspaths.streaming.stays import LiveStays
from crosspaths.streaming.traffic import StationTraffic
from tests.support import (
    bag,
    make_events_df,
    parse_raw_rows,
    make_seeds_df,
    run_reference_query,
    stop_before_commit,
    make_df,
    make_visit,
)
from tests.worlds import MONDAY, MONDAY_TS

# Maps each query name to its job class and the job's static input tables.
JOBS = {
    "stream_colocated_people": (LiveColocation, ["infected_list"]),
    "stream_stays": (LiveStays, []),
    "stream_contact_alerts": (ContactAlerts, ["events", "infected_list"]),
    "stream_station_traffic": (StationTraffic, ["infected_list"]),
    "stream_current_presence": (CurrentPresence, []),
    "stream_case_lookback": (CaseLookback, ["events"]),
}


def deliver_out_of_order(source_path: str, inbox) -> None:
    """Write the messages in random order to three Parquet files, duplicating some across files."""
    messages = pq.read_table(source_path)
    indices = random.Random(3).sample(range(len(messages)), len(messages))
    chunk_size = len(indices) // 3 + 1
    inbox.mkdir()
    for part in range(3):
        part_indices = (
            indices[part * chunk_size : (part + 1) * chunk_size] + indices[:10]
        )
        pq.write_table(messages.take(part_indices), inbox / f"{part}.parquet")


def deliver(job: StreamJob, inbox, first_id: int, text: str) -> None:
    messages = [
        (n, 1, MONDAY, *row) for n, row in enumerate(parse_raw_rows(text), first_id)
    ]
    make_df(job.spark, messages, FEED).write.mode("append").parquet(str(inbox))
    job.catch_up(read_inbox(job.spark, str(inbox), FEED))


@pytest.mark.parametrize(
    ("name", "failing_commit"),
    [
        ("stream_colocated_people", 6),
        ("stream_stays", 3),
        ("stream_stays", 4),
        ("stream_contact_alerts", 12),
        ("stream_contact_alerts", 13),
        ("stream_station_traffic", 2),
        ("stream_current_presence", 2),
        ("stream_case_lookback", 9),
    ],
)
def test_recovers_from_crash_in_second_batch_without_loss_or_duplicates(
    spark, awkward_tables, tmp_path, name, failing_commit
):
    job_class, table_names = JOBS[name]
    reads_reports = job_class is CaseLookback
    source, schema = (
        ("case_reports", CASE_REPORTS) if reads_reports else ("presence_feed", FEED)
    )
    deliver_out_of_order(f"{awkward_tables}/{source}.parquet", tmp_path / "inbox")
    inputs = [
        getattr(Tables(spark, awkward_tables), table_name) for table_name in table_names
    ]

    def run_job() -> StreamJob:
        job = job_class(spark, f"{tmp_path}/store", *inputs)
        job.catch_up(read_inbox(spark, f"{tmp_path}/inbox", schema, files_per_batch=1))
        return job

    with stop_before_commit(failing_commit):
        run_job()

    assert [path.name for path in tmp_path.glob("store/checkpoint/commits/[0-9]*")] == [
        "0"
    ]
    assert bag(run_job().result()) == run_reference_query(name, awkward_tables)


def test_replaying_written_batch_is_idempotent(spark, tmp_path):
    class FailAfterWriteJob(LiveStays):
        def apply(self, label, batch):
            super().apply(label, batch)
            raise InterruptedError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        deliver(
            FailAfterWriteJob(spark, f"{tmp_path}/store"),
            tmp_path / "inbox",
            1,
            "A,10,1,p",
        )
    job = LiveStays(spark, f"{tmp_path}/store")
    deliver(job, tmp_path / "inbox", 1, "A,10,1,p A,20,2,p")

    assert bag(job.result()) == bag([("A", "p", 1, 10, 20)])


def test_late_event_rewrites_only_affected_stays(spark, tmp_path):
    job = LiveStays(spark, f"{tmp_path}/store")
    deliver(job, tmp_path / "inbox", 1, "A,1,1,p A,2,2,p A,10,1,p A,30,1,p A,40,2,p")
    assert bag(job.result().drop(*TIMELINE_KEYS)) == bag(
        [(1, 1, 2), (2, 10, 30), (3, 40, None)]
    )

    deliver(job, tmp_path / "inbox", 9, "A,20,2,p")

    updated_stays = job.stays.changes("micro-batch-1")
    assert bag(updated_stays.drop(*TIMELINE_KEYS)) == bag([(2, 10, 20), (3, 30, 40)])


def test_alert_is_withdrawn_when_late_exit_invalidates_it(spark, tmp_path):
    history = make_events_df(spark, "A,10,1,s")
    seeds = make_seeds_df(spark, "s")
    job = ContactAlerts(spark, f"{tmp_path}/store", history, seeds)

    deliver(job, tmp_path / "inbox", 1, make_visit("A", "p", 50, 60))
    assert bag(job.result()) == bag([("A", "p", 50)])

    deliver(job, tmp_path / "inbox", 9, "A,20,2,s")
    assert bag(job.result()) == bag([])
    assert bag(job.notices()) == bag(
        [("A", "p", 50, "raised"), ("A", "p", 50, "withdrawn")]
    )


def test_ingest_partitions_by_route_and_keeps_raw_values_of_rejected_rows(
    spark, tmp_path
):
    job = FeedIngest(spark, f"{tmp_path}/store")
    on_time = f"A,{MONDAY_TS - 3_600},1,p"
    late = f"A,{MONDAY_TS - 3_601},1,p"

    deliver(job, tmp_path / "inbox", 1, f"{on_time} {late}")
    deliver(job, tmp_path / "inbox", 2, f"{late} {late} A,n/a,in,p")

    assert bag(job.result().select("record_id", "route", "raw_ts", "raw_kind")) == bag(
        [
            (1, "on_time", None, None),
            (2, "late", None, None),
            (3, "late", None, None),
            (4, "rejected", "n/a", "in"),
        ]
    )
    assert len(list(tmp_path.glob("store/messages/route=*"))) == 3


def test_ingest_recovers_from_partial_write_without_loss_or_duplicates(
    spark, awkward_tables, tmp_path
):
    deliver_out_of_order(f"{awkward_tables}/presence_feed.parquet", tmp_path / "later")
    (tmp_path / "inbox").mkdir()

    def ingest_parts(*parts: int) -> FeedIngest:
        for part in parts:
            (tmp_path / f"later/{part}.parquet").rename(
                tmp_path / f"inbox/{part}.parquet"
            )
        job = FeedIngest(spark, f"{tmp_path}/store")
        job.catch_up(read_inbox(spark, f"{tmp_path}/inbox", FEED))
        return job

    def route_with_task_failure(feed):
        partition_check = assert_true(spark_partition_id() != 7, "stopped by the test")
        return route_messages(feed).filter(partition_check.isNull())

    first_batch = bag(ingest_parts(0).result())
    with patch("crosspaths.streaming.ingest.route_messages", route_with_task_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            ingest_parts(1)

    assert bag(FeedIngest(spark, f"{tmp_path}/store").result()) == first_batch
    routed = ingest_parts(2).result().select("record_id", "route", *EVENT_COLUMNS)
    assert bag(routed) == run_reference_query("stream_feed_ingest", awkward_tables)
