"""Data profiling and data quality queries for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosspaths.analysis import profile, quality
from crosspaths.operators import events, stays
from crosspaths.queries.definitions import (
    KNOWN_STAYS_SQL,
    LINE_FIELDS_SQL,
    LOG_SQL,
    REPAIRED_SQL,
    TRACED_LOG_SQL,
    disjoint_sql,
    length_sum_sql,
    whole_number_sql,
)
from crosspaths.sources.tables import Tables

PREVIEW_SQL = f"""WITH {LOG_SQL}
SELECT * FROM log WHERE ts IS NOT NULL
ORDER BY ts, station_id NULLS FIRST, person_id NULLS FIRST, kind NULLS FIRST LIMIT 20"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest events as a preview of the log."""
    timestamped_events = events.drop_null_timestamps(Tables(spark, data_dir).events)
    return profile.preview(
        timestamped_events, order_by=["ts", "station_id", "person_id", "kind"]
    )


TIME_EXTENT_SQL = f"WITH {LOG_SQL} SELECT min(ts) AS min_ts, max(ts) AS max_ts FROM log"


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's minimum and maximum timestamps."""
    return profile.time_extent(Tables(spark, data_dir).events)


EXPOSED_STATION_COUNT_SQL = (
    f"WITH {TRACED_LOG_SQL} SELECT count(*) AS n_stations FROM exposed"
)


def exposed_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stations visited by cases."""
    return profile.count_exposed_stations(Tables(spark, data_dir).case_events)


SORTED_PERSON_IDS_SQL = (
    "SELECT DISTINCT person_id FROM presence_log ORDER BY 1 NULLS FIRST"
)


def sorted_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's distinct person IDs in the same sort order as the result lists."""
    return events.sorted_person_ids(Tables(spark, data_dir).presence_log)


DISTINCT_STATIONS_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id, count(*) AS n_rows, count(DISTINCT log.person_id) AS n_people,
       count(DISTINCT cases.person_id) AS n_cases, count(cases.person_id) > 0 AS exposed,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM log LEFT JOIN cases ON log.person_id = cases.person_id GROUP BY station_id"""


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's traffic and time range, and flag those visited by a case."""
    tables = Tables(spark, data_dir)
    return profile.profile_stations(tables.events, tables.infected_list)


CASE_LIST_AUDIT_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT c.person_id,
       (SELECT count(*) FROM infected_list i WHERE i.person_id = c.person_id) AS n_listed,
       count(log.person_id) AS n_rows,
       count(DISTINCT [station_id]) FILTER (log.person_id IS NOT NULL) AS n_stations,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM cases c LEFT JOIN log ON log.person_id = c.person_id GROUP BY c.person_id"""


def case_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log coverage for each listed case to identify those that cannot be traced."""
    tables = Tables(spark, data_dir)
    return profile.audit_case_list(tables.events, tables.infected_list)


LOG_QUALITY_REPORT_SQL = f"""WITH {LOG_SQL},
texts AS (SELECT DISTINCT * FROM presence_log),
odd AS (SELECT station_id FROM log GROUP BY station_id, person_id HAVING count(ts) % 2 = 1)
SELECT station_id, count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM texts t WHERE t.station_id IS NOT DISTINCT FROM log.station_id)
    AS n_repeats,
  count(*) - count(ts) AS n_bad_time,
  count(*) FILTER (kind IS NULL OR kind NOT IN (1, 2)) AS n_bad_kind,
  count(*) - count(person_id) AS n_no_person,
  (SELECT count(*) FROM odd WHERE odd.station_id IS NOT DISTINCT FROM log.station_id)
    AS n_odd_timelines,
  EXISTS (FROM stations s WHERE s.station_id = log.station_id) AS registered
FROM log GROUP BY station_id"""


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by station and type to identify faulty stations."""
    tables = Tables(spark, data_dir)
    return quality.build_log_quality_report(tables.presence_log, tables.stations)


MALFORMED_LINES_SQL = f"""WITH {LINE_FIELDS_SQL}
SELECT file_name, line_no,
       CASE WHEN len(fields) < 4 THEN 'too_few_fields'
            WHEN len(fields) > 4 THEN 'too_many_fields'
            WHEN list_contains(fields, '') THEN 'empty_field'
            WHEN {whole_number_sql("fields[2]", "BIGINT")} IS NULL THEN 'bad_time'
            WHEN coalesce({whole_number_sql("fields[3]", "INTEGER")}, 0) NOT IN (1, 2)
            THEN 'bad_kind' END AS problem,
       CAST(len(fields) AS INTEGER) AS n_fields, line
FROM line_fields WHERE problem IS NOT NULL"""


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines in a carrier's raw files, with file name and line number."""
    return quality.find_malformed_lines(Tables(spark, data_dir).log_lines)


REPAIRED_STAYS_SQL = f"WITH {LOG_SQL}, {REPAIRED_SQL} SELECT * FROM repaired"


def repaired_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair events into stays by ``kind``, keeping and flagging unmatched entries and exits."""
    return stays.repaired_stays(Tables(spark, data_dir).events)


MERGED_STAYS_SQL = f"""WITH {KNOWN_STAYS_SQL},
gaps AS (
  SELECT *, CAST(enter_ts AS HUGEINT)
            - lag(exit_ts) OVER (PARTITION BY station_id, person_id ORDER BY stay_no) AS gap
  FROM known_stays),
visits AS (
  SELECT *, count(*) FILTER (gap > 300)
              OVER (PARTITION BY station_id, person_id ORDER BY stay_no) AS visit_no
  FROM gaps)
SELECT station_id, person_id, min(enter_ts) AS enter_ts, max(exit_ts) AS exit_ts,
       count(*) AS n_stays
FROM visits GROUP BY station_id, person_id, visit_no"""


def merged_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize stays into visits, merging across gaps of up to five minutes."""
    return stays.merged_stays(Tables(spark, data_dir).events)


CONFLICTING_STAYS_SQL = f"""WITH {KNOWN_STAYS_SQL},
clashes AS (
  SELECT a.person_id, greatest(a.enter_ts, b.enter_ts) AS first_ts,
         least(a.exit_ts, b.exit_ts) AS last_ts
  FROM known_stays a JOIN known_stays b ON a.person_id = b.person_id AND a.station_id < b.station_id
  WHERE first_ts < last_ts),
stretches AS ({disjoint_sql("clashes", "person_id")})
SELECT person_id, {length_sum_sql("first_ts", "last_ts")} AS conflict_seconds,
       min(first_ts) AS first_ts,
       (SELECT count(*) FROM known_stays k WHERE k.person_id = s.person_id) AS n_stays
FROM stretches s GROUP BY person_id"""


def conflicting_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones with overlapping stays at different stations and their total overlap time."""
    return quality.find_conflicting_stays(Tables(spark, data_dir).events)


STATION_SILENCES_SQL = f"""WITH {LOG_SQL}
SELECT *, end_ts - start_ts AS gap_seconds FROM (
  SELECT station_id, ts AS start_ts, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS end_ts
  FROM log WHERE station_id IS NOT NULL AND ts BETWEEN 946684800 AND 4102444799)
WHERE gap_seconds > 86400"""


def station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one day between a station's consecutive events."""
    return quality.find_station_gaps(Tables(spark, data_dir).events)
