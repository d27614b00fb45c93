"""Queries that run the table maintenance jobs from an empty state in the shared scratch directory.

Each query returns the stored result after its job completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from crosspaths.plans.case_registry import CaseRegistry
from crosspaths.plans.contact_list import ContactList
from crosspaths.plans.deliveries import split_by_id
from crosspaths.plans.feed_merge import MergedEvents
from crosspaths.plans.health_codes import HealthCodes
from crosspaths.plans.log_load import LoadedLog
from crosspaths.plans.retention import StayArchive
from crosspaths.queries.definitions import (
    CASES_SQL,
    FEED_SQL,
    LOG_SQL,
    RECORDS_SQL,
    TRACED_CSV_SQL,
    TRACED_LOG_SQL,
    floor_div_sql,
    tracing_sql,
)
from crosspaths.sources.csv_files import write_presence_log
from crosspaths.sources.scratch import new_scratch_path, scratch_scope
from crosspaths.sources.tables import Tables

# 14 March 2022, 00:00 UTC: one week before the end of the exported log.
RETENTION_CUTOFF_TS = 1_647_216_000

_REPORT_DELIVERIES = 3

LOG_LOAD_WITH_QUARANTINE_SQL = f"""WITH {TRACED_CSV_SQL},
dated AS (
  SELECT *, CASE WHEN ts BETWEEN 946684800 AND 4102444799
                 THEN DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) END AS event_date
  FROM log)
SELECT CASE WHEN station_id IS NULL THEN 'no_station'
            WHEN person_id IS NULL THEN 'no_person'
            WHEN event_date IS NULL THEN 'bad_time'
            WHEN kind IN (1, 2) THEN 'loaded' ELSE 'bad_kind' END AS verdict,
       event_date, count(*) AS n_rows, count(DISTINCT person_id) AS n_people
FROM dated GROUP BY ALL"""


def log_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV log and summarize loaded and quarantined rows by validation result and day."""
    loaded_log = LoadedLog(spark, new_scratch_path(spark, "loaded-log"))
    with scratch_scope(spark):
        raw_log = Tables(spark, data_dir).presence_log
        for csv_files in write_presence_log(
            raw_log, new_scratch_path(spark, "log-csv")
        ):
            loaded_log.load(csv_files)
    return loaded_log.summary()


FEED_MERGE_SQL = f"""WITH {LOG_SQL}, {FEED_SQL}
SELECT station_id, ts, kind, person_id, min(batch_no) AS first_batch, max(batch_no) AS last_batch,
       count(*) AS n_copies
FROM (SELECT *, 0 AS batch_no FROM log UNION ALL BY NAME FROM feed)
WHERE station_id IS NOT NULL AND person_id IS NOT NULL AND ts IS NOT NULL AND kind IN (1, 2)
GROUP BY ALL"""


def feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every feed batch into the log's events and return the resulting table."""
    tables = Tables(spark, data_dir)
    merged = MergedEvents(spark, new_scratch_path(spark, "merged-events"))
    merged.start(tables.presence_log)
    merged.merge_feed(tables.presence_feed)
    return merged.events.read().drop("event_date")


CASE_REGISTRY_UPSERT_SQL = f"""WITH {RECORDS_SQL}
SELECT person_id, report_id, status, onset_date,
       {floor_div_sql("confirmed_us", 1_000_000)} AS confirmed_ts
FROM records"""


def case_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the case reports in three batches and return each person's current record."""
    registry_path = new_scratch_path(spark, "case-registry")
    registry = CaseRegistry(spark, registry_path)
    reports = Tables(spark, data_dir).case_reports
    for batch_no, batch in enumerate(
        split_by_id(reports, "report_id", _REPORT_DELIVERIES)
    ):
        registry.apply(f"delivery-{batch_no}", batch)
    registry.write_infected_list(f"{registry_path}/infected_list")
    confirmed_ts = unix_seconds("confirmed_at").alias("confirmed_ts")
    return registry.records.read().select(
        "person_id", "report_id", "status", "onset_date", confirmed_ts
    )


# Key stations by log snapshot so that a single tracing pass covers all snapshots.
INCREMENTAL_CONTACTS_SQL = f"""WITH {LOG_SQL}, {FEED_SQL}, {CASES_SQL},
states AS (
  SELECT batch_no, row_number() OVER (ORDER BY batch_no NULLS FIRST) AS state
  FROM (SELECT batch_no FROM feed UNION SELECT NULL)),
copies AS (
  SELECT struct_pack(state, station_id) AS station_id, ts, kind, person_id
  FROM states s JOIN (FROM log UNION ALL BY NAME FROM feed) e
    ON e.batch_no IS NULL OR e.batch_no <= s.batch_no),
{tracing_sql("copies")},
lists AS (SELECT DISTINCT station_id.state, person_id FROM hits),
earlier_lists AS (SELECT state + 1 AS state, person_id FROM lists),
changes AS (
  SELECT *, 'added' AS change_type FROM (FROM lists EXCEPT FROM earlier_lists)
  UNION ALL
  SELECT *, 'removed' FROM (FROM earlier_lists EXCEPT FROM lists))
SELECT batch_no, person_id, change_type FROM changes JOIN states USING (state) WHERE state > 1"""


def incremental_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact list additions and removals for each feed batch."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "contact-list")
    contact_list = ContactList(spark, output_path, tables.events, tables.infected_list)
    contact_list.update(tables.presence_feed)
    return contact_list.changes()


HEALTH_CODE_UPSERT_SQL = f"""WITH {TRACED_LOG_SQL}, {RECORDS_SQL},
new_cases AS (
  (FROM cases UNION SELECT person_id FROM confirmed)
  EXCEPT SELECT person_id FROM records WHERE status = 'withdrawn'),
{tracing_sql(cases="new_cases", prefix="new_")}
SELECT person_id,
       CASE WHEN person_id IN (FROM cases UNION FROM contacts) THEN 'red'
            WHEN person_id IN (FROM colocated) THEN 'yellow' ELSE 'green' END AS old_code,
       CASE WHEN person_id IN (FROM new_cases UNION FROM new_contacts) THEN 'red'
            WHEN person_id IN (FROM new_colocated) THEN 'yellow' ELSE 'green' END AS code
FROM (SELECT DISTINCT person_id FROM log WHERE person_id IS NOT NULL)"""


def health_code_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's health code before and after case reports update the infected list."""
    tables = Tables(spark, data_dir)
    store = HealthCodes(spark, new_scratch_path(spark, "health-codes"), tables.events)
    store.update(tables.infected_list, tables.case_reports)
    return store.codes.read()


RETENTION_PURGE_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT * FROM stays WHERE exit_ts >= {RETENTION_CUTOFF_TS} OR person_id IN (FROM cases)
UNION
SELECT station_id, person_id, stay_no, enter_ts, exit_ts FROM hits"""


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired stays not needed as tracing evidence and return the remaining stays."""
    tables = Tables(spark, data_dir)
    archive = StayArchive(spark, new_scratch_path(spark, "stay-archive"), tables.events)
    archive.purge(tables.infected_list, RETENTION_CUTOFF_TS)
    return archive.stays.read().drop("exit_date")
