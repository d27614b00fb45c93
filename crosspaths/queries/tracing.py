"""Queries for the contact tracing results and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosspaths.analysis import lost_exits, tracing
from crosspaths.operators import events, stays, windows
from crosspaths.queries.definitions import (
    CASES_SQL,
    LOG_SQL,
    REPAIRED_SQL,
    TRACED_LOG_SQL,
)
from crosspaths.sources.tables import Tables

NORMALIZE_EVENTS_SQL = f"""WITH {LOG_SQL}
SELECT *, if(kind = 1, ts, NULL) AS enter_ts, if(kind = 2, ts, NULL) AS exit_ts FROM log"""


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with numeric ``ts`` and ``kind``, plus entry and exit time columns."""
    return events.split_enter_exit(Tables(spark, data_dir).events)


SPLIT_ENTER_EXIT_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id, person_id, if(kind = 1, ts, NULL) AS enter_ts, if(kind = 2, ts, NULL) AS exit_ts
FROM case_rows"""


def split_enter_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split case event times into the entry and exit columns used to build exposure windows."""
    return events.split_enter_exit(Tables(spark, data_dir).case_events).drop(
        "ts", "kind"
    )


DISTINCT_SEEDS_SQL = f"WITH {CASES_SQL} SELECT * FROM cases"


def distinct_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the infected list and drop blank entries."""
    return events.distinct_seeds(Tables(spark, data_dir).infected_list)


SEED_EVENTS_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM case_rows"


def seed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed log events for all cases."""
    return Tables(spark, data_dir).case_events


EXPOSED_STATIONS_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM exposed"


def exposed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations visited by any case, sorted by station ID."""
    return events.exposed_stations(Tables(spark, data_dir).case_events).orderBy(
        "station_id"
    )


EXPOSED_STATION_EVENTS_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM exposed_rows"


def exposed_station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed events at stations visited by any case."""
    tables = Tables(spark, data_dir)
    return tracing.colocated_events(tables.events, tables.infected_list)


STATION_SEED_TIMES_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id,
       coalesce(list(ts ORDER BY ts) FILTER (kind = 1 AND ts IS NOT NULL), []) AS starts,
       coalesce(list(ts ORDER BY ts) FILTER (kind = 2 AND ts IS NOT NULL), []) AS ends
FROM case_rows GROUP BY station_id"""


def station_seed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case entry and exit times for each exposed station."""
    return windows.station_seed_times(Tables(spark, data_dir).case_events)


TRIM_SURPLUS_EXITS_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id, ts AS exit_ts, count(*) FILTER (i > surplus) AS n_kept,
       count(*) FILTER (i <= surplus) AS n_dropped
FROM case_times WHERE kind = 2 GROUP BY ALL"""


def trim_surplus_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which case exits the tolerant rules keep and which they drop as surplus."""
    return windows.trim_surplus_exits(Tables(spark, data_dir).case_events)


VISITOR_TIMELINES_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id, person_id, coalesce(list(ts ORDER BY ts) FILTER (ts IS NOT NULL), []) AS times
FROM exposed_rows GROUP BY station_id, person_id"""


def visitor_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted event times per person and exposed station, for auditing tracing results."""
    return stays.visitor_timelines(exposed_station_events(spark, data_dir))


VISITOR_STAYS_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM stays"


def visitor_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stays by pairing each person's sorted event times at each station."""
    return stays.visitor_stays(Tables(spark, data_dir).events)


EXPOSURE_WINDOWS_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM windows"


def exposure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals when cases were at each station, under the main and tolerant rules."""
    return windows.exposure_windows(Tables(spark, data_dir).case_events)


UNBALANCED_STATIONS_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id, count(ts) FILTER (kind = 1) AS n_starts, count(ts) FILTER (kind = 2) AS n_ends
FROM case_rows GROUP BY station_id HAVING n_starts <> n_ends"""


def unbalanced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations where case entry and exit counts differ."""
    return windows.unbalanced_stations(Tables(spark, data_dir).case_events)


UNPAIRED_VISITS_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id, person_id, count(ts) AS n_times,
       EXISTS (FROM exposed x WHERE x.station_id IS NOT DISTINCT FROM log.station_id) AS exposed
FROM log GROUP BY station_id, person_id HAVING n_times % 2 = 1"""


def unpaired_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (station, person) pairs with an odd event count, flagging exposed stations."""
    tables = Tables(spark, data_dir)
    return tracing.flag_unpaired_visit_exposure(tables.events, tables.infected_list)


INTERVALS_OVERLAP_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT DISTINCT station_id, person_id, stay_no, enter_ts, exit_ts FROM hits"""


def intervals_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual stays that overlap an exposure window at the same station."""
    tables = Tables(spark, data_dir)
    return tracing.find_overlapping_stays(tables.events, tables.infected_list)


OVERLAPPING_VISITS_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT station_id, person_id, count(DISTINCT stay_no) AS n_stays FROM hits GROUP BY ALL"""


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays that overlap an exposure window, per station and contact."""
    tables = Tables(spark, data_dir)
    return tracing.find_overlapping_visits(tables.events, tables.infected_list)


COLOCATED_PEOPLE_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM colocated"


def colocated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return everyone who visited the same station as a case, regardless of time."""
    tables = Tables(spark, data_dir)
    return tracing.colocated_people(tables.events, tables.infected_list)


CONTACTS_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM contacts"


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return everyone who was at a station at the same time as a case."""
    tables = Tables(spark, data_dir)
    return tracing.contacts(tables.events, tables.infected_list)


CONTACTS_TOLERANT_SQL = f"WITH {TRACED_LOG_SQL} SELECT * FROM tolerant_contacts"


def contacts_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts under the tolerant rules, intended for logs with unpaired events."""
    tables = Tables(spark, data_dir)
    return tracing.contacts(tables.events, tables.infected_list, windows.TOLERANT_RULES)


CONTACT_RULE_COMPARISON_SQL = f"""WITH {TRACED_LOG_SQL}, {REPAIRED_SQL},
met_by_kind AS (
  SELECT a.person_id FROM repaired a JOIN repaired b
    ON a.station_id = b.station_id AND a.enter_ts <= b.exit_ts AND b.enter_ts <= a.exit_ts
  WHERE b.person_id IN (FROM cases))
SELECT person_id,
  EXISTS (FROM hits x WHERE x.person_id IS NOT DISTINCT FROM c.person_id) AS by_main,
  EXISTS (FROM hits x WHERE x.person_id IS NOT DISTINCT FROM c.person_id AND NOT endless)
    AS by_closed_windows,
  EXISTS (FROM tolerant_contacts x WHERE x.person_id IS NOT DISTINCT FROM c.person_id)
    AS by_tolerant,
  EXISTS (FROM met_by_kind x WHERE x.person_id = c.person_id) AS by_repaired
FROM colocated c"""


def contact_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each co-located person's contact status across the rules for unpaired events."""
    tables = Tables(spark, data_dir)
    return tracing.compare_contact_rules(tables.events, tables.infected_list)


OPEN_WINDOW_IMPACT_SQL = f"""WITH {TRACED_LOG_SQL},
people AS (
  SELECT station_id, bool_and(endless) AS doubtful FROM hits GROUP BY station_id, person_id),
open_windows AS (
  SELECT station_id, count(*) AS n_open, min(start_ts) AS open_since
  FROM windows WHERE end_ts IS NULL GROUP BY station_id)
SELECT w.*, count(doubtful) AS n_contacts, count(*) FILTER (doubtful) AS n_doubtful
FROM open_windows w LEFT JOIN people p ON p.station_id IS NOT DISTINCT FROM w.station_id
GROUP BY ALL"""


def open_window_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts matched only by open windows at each station with a missing case exit."""
    tables = Tables(spark, data_dir)
    return lost_exits.compute_open_window_impact(tables.events, tables.infected_list)


def contacts_estimated_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts after imputing missing exit times instead of leaving windows open."""
    tables = Tables(spark, data_dir)
    return lost_exits.find_contacts_with_estimated_exits(
        tables.events, tables.infected_list
    )
