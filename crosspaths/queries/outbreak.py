"""Outbreak queries for case contacts, exposure chains, clusters and transmission trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosspaths.analysis import companions, encounters, outbreak, spreaders
from crosspaths.queries.definitions import (
    KNOWN_STAYS_SQL,
    MEETINGS_SQL,
    RECORDS_SQL,
    floor_div_sql,
    length_sum_sql,
)
from crosspaths.sources.tables import Tables

CONTACT_PAIRS_SQL = f"""WITH {MEETINGS_SQL}
SELECT case_id, person_id, count(*) AS n_meetings,
       {length_sum_sql("met_ts", "parted_ts")} AS shared_seconds,
       min(met_ts) AS first_ts, max(parted_ts) AS last_ts
FROM meetings WHERE case_id IN (FROM cases) GROUP BY ALL"""


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate meetings into one row per (case, contact) pair."""
    tables = Tables(spark, data_dir)
    return encounters.contact_pairs(tables.events, tables.infected_list)


TOP_SPREADERS_SQL = f"""WITH {MEETINGS_SQL},
counts AS (
  SELECT case_id, count(DISTINCT person_id) AS n_contacts, count(DISTINCT station_id) AS n_stations
  FROM meetings WHERE case_id IN (FROM cases) AND person_id NOT IN (FROM cases) GROUP BY case_id)
SELECT case_id, CAST(row_number() OVER (ORDER BY n_contacts DESC, case_id) AS INTEGER) AS place,
       n_contacts, n_stations
FROM counts QUALIFY place <= 100"""


def top_spreaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cases by number of distinct non-case contacts."""
    tables = Tables(spark, data_dir)
    return spreaders.find_top_spreaders(tables.events, tables.infected_list)


CASE_ITINERARIES_SQL = f"""WITH {MEETINGS_SQL}
SELECT s.person_id AS case_id,
       row_number() OVER (PARTITION BY s.person_id ORDER BY enter_ts, exit_ts, s.station_id)
         AS seq_no,
       s.station_id, district, site_type, enter_ts, exit_ts,
       (SELECT count(DISTINCT m.person_id) FROM meetings m
        WHERE m.case_id = s.person_id AND m.station_id = s.station_id
          AND m.case_stay_no = s.stay_no) AS n_others
FROM known_stays s LEFT JOIN stations ON stations.station_id = s.station_id
WHERE s.person_id IN (FROM cases)"""


def case_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's sequence of stays, with station details and contact counts."""
    tables = Tables(spark, data_dir)
    return encounters.build_case_itineraries(
        tables.events, tables.infected_list, tables.stations
    )


TRAVEL_COMPANIONS_SQL = f"""WITH {KNOWN_STAYS_SQL},
case_stays AS MATERIALIZED (FROM known_stays WHERE person_id IN (FROM cases))
SELECT a.person_id AS case_id, b.person_id, count(DISTINCT a.station_id) AS n_stations,
       count(*) AS n_matches
FROM case_stays a JOIN known_stays b ON a.station_id = b.station_id AND a.person_id <> b.person_id
WHERE abs(CAST(a.enter_ts AS HUGEINT) - b.enter_ts) <= 60
  AND abs(CAST(a.exit_ts AS HUGEINT) - b.exit_ts) <= 60
GROUP BY ALL HAVING n_stations >= 3"""


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who arrived and left with a case at three or more stations."""
    tables = Tables(spark, data_dir)
    return companions.find_travel_companions(tables.events, tables.infected_list)


COMMON_SOURCE_STATIONS_SQL = f"""WITH {KNOWN_STAYS_SQL}, {RECORDS_SQL},
visits AS (SELECT *, {floor_div_sql("ts", 86_400)} AS day_no FROM known_entries)
SELECT station_id, day_no,
       count(DISTINCT person_id) FILTER (onset_ts // 86400 - day_no BETWEEN 1 AND 7) AS n_cases,
       count(DISTINCT person_id) AS n_visitors
FROM visits LEFT JOIN confirmed USING (person_id) GROUP BY ALL HAVING n_cases >= 2"""


def common_source_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (station, day) pairs shared by multiple confirmed cases in the week before onset."""
    tables = Tables(spark, data_dir)
    return outbreak.find_common_source_stations(tables.events, tables.case_reports)


MULTI_HOP_CONTACTS_SQL = f"""WITH RECURSIVE {MEETINGS_SQL},
links AS MATERIALIZED (SELECT DISTINCT case_id AS a, person_id AS b FROM meetings),
reached(person_id, hops) USING KEY (person_id) AS (
  SELECT person_id, 0 FROM cases
  UNION ALL
  SELECT DISTINCT b, hops + 1 FROM reached JOIN links ON a = person_id
  WHERE b NOT IN (SELECT person_id FROM recurring.reached))
SELECT * FROM reached"""


def multi_hop_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all direct and indirect contacts by breadth-first search from the cases."""
    tables = Tables(spark, data_dir)
    return outbreak.find_multi_hop_contacts(tables.events, tables.infected_list)


EARLIEST_EXPOSURE_CHAINS_SQL = f"""WITH RECURSIVE {MEETINGS_SQL},
chains(person_id, exposed_ts, n_links) AS (
  SELECT person_id, met_ts, 1 FROM meetings WHERE case_id IN (FROM cases)
  UNION
  SELECT m.person_id, min(greatest(met_ts, exposed_ts)), n_links + 1
  FROM chains c JOIN meetings m ON m.case_id = c.person_id AND parted_ts >= exposed_ts
  WHERE n_links < 3 GROUP BY m.person_id, n_links)
SELECT * FROM chains WHERE person_id NOT IN (FROM cases)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY exposed_ts, n_links) = 1"""


def earliest_exposure_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's earliest exposure within three time-ordered hops of a case."""
    tables = Tables(spark, data_dir)
    return outbreak.find_earliest_exposure_chains(tables.events, tables.infected_list)


CASE_CLUSTERS_SQL = f"""WITH RECURSIVE {MEETINGS_SQL},
links AS MATERIALIZED (
  SELECT DISTINCT case_id AS a, person_id AS b FROM meetings
  WHERE case_id IN (FROM cases) AND person_id IN (FROM cases)),
joined(case_id, other) AS (
  SELECT person_id, person_id FROM cases
  UNION
  SELECT case_id, b FROM joined JOIN links ON a = other)
SELECT case_id, min(other) AS cluster_id, count(*) AS cluster_size FROM joined GROUP BY case_id"""


def case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outbreak clusters as connected components of the case-to-case contact graph."""
    tables = Tables(spark, data_dir)
    return outbreak.find_case_clusters(tables.events, tables.infected_list)


TRANSMISSION_TREES_SQL = f"""WITH RECURSIVE {MEETINGS_SQL}, {RECORDS_SQL},
shared AS (
  SELECT m.person_id, m.case_id AS source_id,
         {length_sum_sql("met_ts", "least(parted_ts, late.onset_ts)")} AS seconds
  FROM meetings m
  JOIN confirmed early ON early.person_id = m.case_id
  JOIN confirmed late ON late.person_id = m.person_id
  WHERE early.onset_ts < late.onset_ts AND met_ts < least(parted_ts, late.onset_ts) GROUP BY ALL),
sources AS MATERIALIZED (
  FROM shared
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seconds DESC, source_id) = 1),
ancestry(case_id, ancestor, distance) AS (
  SELECT person_id, person_id, 0 FROM confirmed
  UNION ALL
  SELECT case_id, source_id, distance + 1 FROM ancestry JOIN sources ON person_id = ancestor)
SELECT case_id, min(ancestor) FILTER (distance = 1) AS source_id,
       arg_max(ancestor, distance) AS root_id, max(distance) AS generation,
       (SELECT count(*) - 1 FROM ancestry d WHERE d.ancestor = a.case_id) AS n_descendants
FROM ancestry a GROUP BY case_id"""


def transmission_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each confirmed case to its most likely source and trace back to the root case."""
    tables = Tables(spark, data_dir)
    return outbreak.build_transmission_trees(tables.events, tables.case_reports)
