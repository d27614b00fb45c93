"""Queries for exposure summaries and metrics, tracing variants and screening follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosspaths.analysis import exposure, screening, screening_sites, variants
from crosspaths.queries.definitions import (
    MEETINGS_SQL,
    RECORDS_SQL,
    TRACED_LOG_SQL,
    disjoint_sql,
    floor_div_sql,
    length_sum_sql,
)
from crosspaths.sources.side_results import write_side_table
from crosspaths.sources.tables import Tables

_NON_CASE_HITS_SQL = f"""{TRACED_LOG_SQL},
non_case_hits AS (FROM hits WHERE person_id IS NOT NULL AND person_id NOT IN (FROM cases))"""

_EXPOSURE_TIMES_SQL = f"""{TRACED_LOG_SQL},
covered AS ({disjoint_sql("hits", "station_id, person_id, stay_no")}),
exposure_times AS (
  SELECT person_id, {length_sum_sql("first_ts", "last_ts")} AS exposure_seconds
  FROM covered GROUP BY person_id)"""

CONTACT_EVIDENCE_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT person_id, min(first_ts) AS first_ts,
       first(station_id ORDER BY first_ts, station_id NULLS FIRST) AS first_station_id,
       max(last_ts) AS last_ts, count(DISTINCT [station_id]) AS n_stations,
       EXISTS (FROM cases WHERE cases.person_id = hits.person_id) AS is_case
FROM hits GROUP BY person_id"""


def contact_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize when and where each contact was exposed."""
    tables = Tables(spark, data_dir)
    return exposure.summarize_contact_exposures(tables.events, tables.infected_list)


CONTACT_EXPOSURE_TIME_SQL = f"""WITH {_EXPOSURE_TIMES_SQL}
SELECT t.person_id, exposure_seconds, {length_sum_sql("first_ts", "last_ts")} AS case_seconds
FROM exposure_times t JOIN hits ON t.person_id IS NOT DISTINCT FROM hits.person_id GROUP BY ALL"""


def contact_exposure_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contact's exposure duration to prioritize screening by risk."""
    tables = Tables(spark, data_dir)
    return exposure.compute_contact_exposure_time(tables.events, tables.infected_list)


CLOSE_CONTACTS_24H_SQL = f"""WITH {_NON_CASE_HITS_SQL},
pieces AS (
  SELECT person_id, CAST(first_ts AS HUGEINT) AS first_ts, last_ts
  FROM ({disjoint_sql("non_case_hits", "person_id")}) WHERE first_ts < last_ts),
days AS (
  SELECT a.person_id, sum(least(b.last_ts, a.first_ts + 86400) - b.first_ts) AS seconds
  FROM pieces a JOIN pieces b
    ON a.person_id = b.person_id AND b.first_ts BETWEEN a.first_ts AND a.first_ts + 86400
  GROUP BY a.person_id, a.first_ts)
SELECT person_id, CAST(max(seconds) AS BIGINT) AS peak_seconds
FROM days GROUP BY person_id HAVING peak_seconds >= 900"""


def close_contacts_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people exposed for at least 15 minutes within any rolling 24-hour window."""
    tables = Tables(spark, data_dir)
    return exposure.find_close_contacts(tables.events, tables.infected_list)


CONTACTS_LINGERING_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT person_id, CAST(min(greatest(CAST(enter_ts AS HUGEINT) - hi, 0)) AS BIGINT) AS lag_seconds
FROM stays s JOIN spans w ON s.station_id IS NOT DISTINCT FROM w.station_id
WHERE lo <= exit_ts AND CAST(enter_ts AS HUGEINT) - hi <= 1800 GROUP BY person_id"""


def contacts_lingering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts, including people who arrived up to 30 minutes after a case left."""
    tables = Tables(spark, data_dir)
    return variants.find_contacts_with_lag(tables.events, tables.infected_list)


CONTACTS_INFECTIOUS_PERIOD_SQL = f"""WITH {MEETINGS_SQL}, {RECORDS_SQL},
infectious AS (
  SELECT m.person_id, station_id, stay_no, greatest(met_ts, onset_ts - 2 * 86400) AS from_ts,
         least(parted_ts, onset_ts + 7 * 86400) AS to_ts
  FROM meetings m JOIN confirmed c ON m.case_id = c.person_id)
SELECT person_id, min(from_ts) AS first_ts, max(to_ts) AS last_ts,
       count(DISTINCT (station_id, stay_no)) AS n_stays
FROM infectious WHERE from_ts <= to_ts AND person_id NOT IN (SELECT person_id FROM confirmed)
GROUP BY person_id"""


def contacts_infectious_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people exposed to a confirmed case during that case's infectious period."""
    tables = Tables(spark, data_dir)
    return variants.find_contacts_in_infectious_period(
        tables.events, tables.case_reports
    )


CONTACTS_NEARBY_STATIONS_SQL = f"""WITH {TRACED_LOG_SQL},
near AS (
  SELECT a.station_id AS exposed_id, b.station_id,
         sqrt((CAST(a.x_m AS HUGEINT) - b.x_m) ** 2 + (CAST(a.y_m AS HUGEINT) - b.y_m) ** 2) AS d
  FROM stations a JOIN stations b
    ON b.x_m BETWEEN CAST(a.x_m AS HUGEINT) - 500 AND CAST(a.x_m AS HUGEINT) + 500
  UNION ALL
  SELECT station_id, station_id, 0 FROM exposed)
SELECT person_id, min(d) AS distance_m
FROM near
JOIN stays s ON s.station_id IS NOT DISTINCT FROM near.station_id
JOIN spans w ON w.station_id IS NOT DISTINCT FROM exposed_id AND lo <= exit_ts AND hi >= enter_ts
WHERE d <= 500 GROUP BY person_id"""


def contacts_nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who were within 500 metres of a station while a case was there."""
    tables = Tables(spark, data_dir)
    return variants.find_contacts_at_nearby_stations(
        tables.events, tables.infected_list, tables.stations
    )


STATION_HOTSPOTS_SQL = f"""WITH {_NON_CASE_HITS_SQL},
counts AS (
  SELECT station_id, count(DISTINCT person_id) AS n_contacts,
         (SELECT count(DISTINCT c.person_id) FROM case_rows c WHERE c.station_id = h.station_id)
           AS n_cases
  FROM non_case_hits h WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT station_id, district,
       CAST(row_number() OVER (PARTITION BY district ORDER BY n_contacts DESC, station_id)
            AS INTEGER) AS place,
       n_contacts, n_cases
FROM counts LEFT JOIN stations USING (station_id) QUALIFY place <= 3"""


def station_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stations in each district by number of people exposed."""
    tables = Tables(spark, data_dir)
    return exposure.find_station_hotspots(
        tables.events, tables.infected_list, tables.stations
    )


DISTRICT_DAILY_CONTACTS_SQL = f"""WITH {_NON_CASE_HITS_SQL},
firsts AS (
  FROM non_case_hits
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY first_ts, station_id NULLS FIRST) = 1),
days AS (
  SELECT district, {floor_div_sql("first_ts", 86_400)} AS day_no, count(*) AS n_new
  FROM firsts LEFT JOIN stations USING (station_id) GROUP BY ALL)
SELECT *, CAST(sum(n_new) OVER (PARTITION BY district ORDER BY day_no) AS BIGINT) AS n_total
FROM days"""


def district_daily_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly exposed people per district and day, with a running total."""
    tables = Tables(spark, data_dir)
    return exposure.count_daily_contacts_by_district(
        tables.events, tables.infected_list, tables.stations
    )


SCREENING_FOLLOW_UP_SQL = f"""WITH {_NON_CASE_HITS_SQL},
exposures AS (SELECT person_id, max(last_ts) AS exposed_ts FROM non_case_hits GROUP BY person_id),
tests AS (
  SELECT *, {floor_div_sql("epoch_us(sampled_at)", 1_000_000)} AS sampled_ts
  FROM test_results WHERE outcome IN ('positive', 'negative'))
SELECT e.person_id, exposed_ts, test_id, outcome,
       CASE WHEN test_id IS NOT NULL
            THEN CAST(least(CAST(sampled_ts AS HUGEINT) - exposed_ts, 9223372036854775807)
                      AS BIGINT) END AS wait_seconds
FROM exposures e LEFT JOIN tests t ON t.person_id = e.person_id AND sampled_ts >= exposed_ts
QUALIFY row_number() OVER (PARTITION BY e.person_id ORDER BY sampled_at, test_id) = 1"""


def screening_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's first conclusive test after their last exposure, if any."""
    tables = Tables(spark, data_dir)
    return screening.find_follow_up_tests(
        tables.events, tables.infected_list, tables.test_results
    )


POSITIVITY_BY_EXPOSURE_SQL = f"""WITH {_EXPOSURE_TIMES_SQL},
people AS (
  SELECT DISTINCT person_id FROM log WHERE person_id IS NOT NULL AND person_id NOT IN (FROM cases)),
outcomes AS (
  SELECT person_id, bool_or(outcome = 'positive') AS positive
  FROM test_results WHERE outcome IN ('positive', 'negative') GROUP BY person_id)
SELECT CASE WHEN exposure_seconds >= 900 THEN 'long'
            WHEN person_id IN (FROM contacts) THEN 'brief'
            WHEN person_id IN (FROM colocated) THEN 'colocated' ELSE 'none' END AS band,
       count(*) AS n_people, count(positive) AS n_tested, count(*) FILTER (positive) AS n_positive,
       n_positive / nullif(n_tested, 0) AS positivity
FROM people LEFT JOIN exposure_times USING (person_id) LEFT JOIN outcomes USING (person_id)
GROUP BY band"""


def positivity_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positivity rate per exposure band to validate the tracing results."""
    tables = Tables(spark, data_dir)
    return screening.compute_positivity_by_exposure(
        tables.events, tables.infected_list, tables.test_results
    )


def screening_site_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contact a screening site near home and write per-site counts as a side output."""
    tables = Tables(spark, data_dir)
    homes = screening_sites.get_contact_homes(tables.events, tables.infected_list)
    site_assignments = screening_sites.plan_screening_sites(homes, tables.stations)
    write_side_table(
        screening_sites.count_people_per_site(site_assignments), "screening-sites"
    )
    return site_assignments
