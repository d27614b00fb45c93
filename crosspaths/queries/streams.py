"""Queries that run the streaming jobs by replaying a table in the shared scratch directory.

The table is replayed in two batches. The job stops after the first and resumes from its checkpoint
for the second. Each query returns the final stored result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crosspaths.operators.events import EVENT_COLUMNS
from crosspaths.plans.deliveries import split_by_id
from crosspaths.queries.definitions import (
    CASES_SQL,
    FEED_SQL,
    LOG_SQL,
    MEETINGS_SQL,
    RECORDS_SQL,
    floor_div_sql,
    tracing_sql,
)
from crosspaths.sources.scratch import new_scratch_path
from crosspaths.sources.tables import Tables
from crosspaths.streaming.alerts import ContactAlerts
from crosspaths.streaming.colocation import LiveColocation
from crosspaths.streaming.ingest import FeedIngest
from crosspaths.streaming.job import StreamJob, read_inbox
from crosspaths.streaming.lookback import CaseLookback
from crosspaths.streaming.presence import CurrentPresence
from crosspaths.streaming.stays import LiveStays
from crosspaths.streaming.traffic import StationTraffic

_DELIVERIES = 2


def _replay_stream(
    messages: DataFrame,
    id_column: str,
    job_factory: Callable[..., StreamJob],
    *inputs: DataFrame,
) -> DataFrame:
    spark = messages.sparkSession
    inbox_path = new_scratch_path(spark, "inbox")
    job = job_factory(spark, new_scratch_path(spark, "stream"), *inputs)
    for batch in split_by_id(messages, id_column, _DELIVERIES):
        batch.write.mode("append").parquet(inbox_path)
        job.catch_up(read_inbox(spark, inbox_path, messages.schema))
    return job.result()


STREAM_FEED_INGEST_SQL = f"""WITH {FEED_SQL}
SELECT record_id,
       CASE WHEN (station_id IS NOT NULL AND person_id IS NOT NULL AND kind IN (1, 2)
                  AND ts BETWEEN 946684800 AND 4102444799) IS NOT TRUE THEN 'rejected'
            WHEN {floor_div_sql("epoch_us(sent_at)", 1_000_000)} - ts > 3600 THEN 'late'
            ELSE 'on_time' END AS route,
       station_id, ts, kind, person_id
FROM feed"""


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed feed messages, each routed as on time, late or rejected."""
    routed = _replay_stream(
        Tables(spark, data_dir).presence_feed, "record_id", FeedIngest
    )
    return routed.select("record_id", "route", *EVENT_COLUMNS)


STREAM_COLOCATED_PEOPLE_SQL = f"""WITH {FEED_SQL}, {CASES_SQL}, {tracing_sql("feed")}
SELECT person_id, count(DISTINCT [station_id]) AS n_stations FROM exposed_rows GROUP BY ALL"""


def stream_colocated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-located people in the feed, with the number of exposed stations each visited."""
    tables = Tables(spark, data_dir)
    return _replay_stream(
        tables.presence_feed, "record_id", LiveColocation, tables.infected_list
    )


STREAM_STAYS_SQL = (
    f"WITH {FEED_SQL}, {CASES_SQL}, {tracing_sql('feed')} SELECT * FROM pairings"
)


def stream_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stay in the feed, including open stays."""
    return _replay_stream(Tables(spark, data_dir).presence_feed, "record_id", LiveStays)


STREAM_CONTACT_ALERTS_SQL = f"""WITH {LOG_SQL}, {FEED_SQL}, {CASES_SQL},
whole_log AS (FROM log UNION ALL BY NAME FROM feed), {tracing_sql("whole_log")}
SELECT station_id, person_id, min(first_ts) AS first_ts
FROM hits WHERE person_id IS NOT NULL AND person_id NOT IN (FROM cases) GROUP BY ALL"""


def stream_contact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts still active after applying the feed on top of the stored log."""
    tables = Tables(spark, data_dir)
    return _replay_stream(
        tables.presence_feed,
        "record_id",
        ContactAlerts,
        tables.events,
        tables.infected_list,
    )


STREAM_STATION_TRAFFIC_SQL = f"""WITH {FEED_SQL}, {CASES_SQL}
SELECT station_id, {floor_div_sql("ts", 3_600)} AS hour_no,
       count(*) FILTER (kind = 1) AS n_entries, count(*) FILTER (kind = 2) AS n_exits,
       count(cases.person_id) FILTER (kind = 1) AS n_case_entries
FROM feed LEFT JOIN cases ON cases.person_id = feed.person_id
WHERE ts IS NOT NULL AND kind IN (1, 2) GROUP BY ALL"""


def stream_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's entries, exits and case entries per station and hour."""
    tables = Tables(spark, data_dir)
    return _replay_stream(
        tables.presence_feed, "record_id", StationTraffic, tables.infected_list
    )


STREAM_CURRENT_PRESENCE_SQL = f"""WITH {FEED_SQL}
SELECT person_id, station_id, ts AS last_ts, kind = 1 AS inside
FROM feed
WHERE station_id IS NOT NULL AND person_id IS NOT NULL AND ts IS NOT NULL AND kind IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY ts DESC, kind, station_id) = 1"""


def stream_current_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest station in the feed and whether they are still there."""
    return _replay_stream(
        Tables(spark, data_dir).presence_feed, "record_id", CurrentPresence
    )


STREAM_CASE_LOOKBACK_SQL = f"""WITH {MEETINGS_SQL}, {RECORDS_SQL}
SELECT case_id, m.person_id, max(least(parted_ts, reported_ts)) AS last_ts
FROM meetings m JOIN confirmed c ON c.person_id = m.case_id
WHERE greatest(met_ts, onset_ts - 2 * 86400) <= least(parted_ts, reported_ts) GROUP BY ALL"""


def stream_case_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts of currently confirmed cases from two days before onset to report time."""
    tables = Tables(spark, data_dir)
    return _replay_stream(tables.case_reports, "report_id", CaseLookback, tables.events)
