"""Occupancy, flow, home station and mobility zone queries, both exact and sketch-based."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosspaths.analysis import mobility, network, screening, similar_routes, sketches
from crosspaths.analysis.exposure import with_district
from crosspaths.analysis.mobility_release import compute_district_mobility
from crosspaths.queries.definitions import (
    KNOWN_STAYS_SQL,
    LOG_SQL,
    RECORDS_SQL,
    REPAIRED_SQL,
    floor_div_sql,
    length_sum_sql,
)
from crosspaths.sources.scratch import materialize
from crosspaths.sources.side_results import write_side_table
from crosspaths.sources.tables import Tables

_MOVES_SQL = f"""{KNOWN_STAYS_SQL},
moves AS (
  SELECT person_id, station_id AS from_station_id,
         lead(station_id) OVER (PARTITION BY person_id ORDER BY ts, station_id) AS to_station_id
  FROM known_entries QUALIFY from_station_id <> to_station_id)"""

# Shift timestamps by two hours so each night (22:00-06:00) is the first eight hours of a day.
_HOMES_SQL = f"""{KNOWN_STAYS_SQL},
clock_ahead AS (
  SELECT station_id, person_id, CAST(enter_ts AS HUGEINT) + 7200 AS t, -1 AS sign FROM known_stays
  UNION ALL
  SELECT station_id, person_id, CAST(exit_ts AS HUGEINT) + 7200, 1 FROM known_stays),
nights AS (
  SELECT person_id, station_id,
         CAST(sum(sign * (day_no * 28800 + least(t - day_no * 86400, 28800))) AS BIGINT)
           AS night_seconds
  FROM (SELECT *, {floor_div_sql("t", 86_400)} AS day_no FROM clock_ahead) GROUP BY ALL),
homes AS (
  FROM nights WHERE night_seconds > 0
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY night_seconds DESC, station_id) = 1)"""

STATION_PEAK_OCCUPANCY_SQL = f"""WITH {KNOWN_STAYS_SQL},
crowds AS (
  SELECT a.station_id, count(DISTINCT b.person_id) AS peak_people, a.enter_ts AS peak_ts
  FROM known_stays a JOIN known_stays b
    ON a.station_id = b.station_id AND a.enter_ts BETWEEN b.enter_ts AND b.exit_ts GROUP BY ALL),
totals AS (
  SELECT station_id, {length_sum_sql("enter_ts", "exit_ts")} AS person_seconds
  FROM known_stays GROUP BY station_id)
SELECT * FROM crowds JOIN totals USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY peak_people DESC, peak_ts) = 1"""


def station_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's peak occupancy and the time it was first reached."""
    return mobility.compute_station_peak_occupancy(Tables(spark, data_dir).events)


STATION_FLOWS_SQL = f"""WITH {_MOVES_SQL}
SELECT from_station_id, to_station_id, count(*) AS n_moves,
       count(DISTINCT moves.person_id) AS n_people, count(cases.person_id) AS n_case_moves
FROM moves LEFT JOIN cases ON cases.person_id = moves.person_id GROUP BY ALL"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total moves and moves by cases for each origin-destination station pair."""
    tables = Tables(spark, data_dir)
    return mobility.compute_station_flows(tables.events, tables.infected_list)


HOME_STATIONS_SQL = f"""WITH {_HOMES_SQL}
SELECT homes.*, district FROM homes LEFT JOIN stations USING (station_id)"""


def home_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each person's home station from nighttime stays and add its district."""
    tables = Tables(spark, data_dir)
    return with_district(mobility.home_stations(tables.events), tables.stations)


ISOLATION_BREACHES_SQL = f"""WITH {_HOMES_SQL}, {RECORDS_SQL}
SELECT person_id, homes.station_id AS home_station_id, count(*) AS n_breaches,
       count(DISTINCT e.station_id) AS n_stations, min(ts) AS first_ts
FROM known_entries e JOIN confirmed USING (person_id) JOIN homes USING (person_id)
WHERE e.station_id <> homes.station_id
  AND CAST(ts AS HUGEINT) * 1000000 - confirmed_us BETWEEN 0 AND 604799999999
GROUP BY ALL"""


def isolation_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed cases who left home in the week after their diagnosis."""
    tables = Tables(spark, data_dir)
    return screening.find_isolation_breaches(tables.events, tables.case_reports)


DISTRICT_MOBILITY_RELEASE_SQL = f"""WITH {_HOMES_SQL},
residents AS (SELECT person_id, district FROM homes JOIN stations USING (station_id)),
places AS (
  SELECT *, x_m - avg(x_m) OVER own_day AS dx, y_m - avg(y_m) OVER own_day AS dy
  FROM (SELECT DISTINCT person_id, {floor_div_sql("ts", 86_400)} AS day_no, station_id FROM log)
  JOIN stations USING (station_id)
  WHERE day_no IS NOT NULL AND x_m IS NOT NULL AND y_m IS NOT NULL
  WINDOW own_day AS (PARTITION BY person_id, day_no)),
days AS (
  SELECT r.district, day_no, person_id, sqrt(avg(dx * dx + dy * dy)) AS radius_m,
         bool_or(p.district <> r.district) AS away
  FROM places p JOIN residents r USING (person_id) WHERE r.district IS NOT NULL GROUP BY ALL),
published AS (
  SELECT district, day_no, count(*) AS n_people, count(*) FILTER (away) / count(*) AS away_share,
         median(radius_m) AS median_radius_m
  FROM days GROUP BY ALL HAVING count(*) >= 15)
SELECT a.*, a.median_radius_m / nullif(b.median_radius_m, 0) AS week_ratio
FROM published a LEFT JOIN published b ON a.district = b.district AND a.day_no = b.day_no + 7"""


def district_mobility_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily mobility metrics by home district, suppressing small groups."""
    tables = Tables(spark, data_dir)
    return write_side_table(
        compute_district_mobility(tables.events, tables.stations), "mobility-release"
    )


CLOSE_LINKS_SQL = f"""WITH {LOG_SQL}, {REPAIRED_SQL},
paired AS (FROM repaired WHERE status = 'paired')
SELECT DISTINCT a.person_id, b.person_id AS other_id
FROM paired a JOIN paired b ON a.station_id = b.station_id AND a.person_id < b.person_id
WHERE CAST(least(a.exit_ts, b.exit_ts) AS HUGEINT) - greatest(a.enter_ts, b.enter_ts) >= 900"""


def contact_network_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core numbers in the close-contact graph and write its edges to a side table."""
    events = Tables(spark, data_dir).events
    edges = write_side_table(network.find_close_links(events), "contact-network")
    return network.compute_network_cores(events, edges)


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank over the graph of moves between stations."""
    return mobility.compute_station_pagerank(Tables(spark, data_dir).events)


def mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zones with mostly internal movement, as candidate areas for local restrictions."""
    return mobility.detect_mobility_zones(Tables(spark, data_dir).events)


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct visitors per station from stored daily sketches."""
    daily_sketches = sketches.build_daily_visitor_sketches(
        Tables(spark, data_dir).events
    )
    return sketches.approx_distinct_visitors(
        materialize(daily_sketches, "visitor-sketches")
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stay duration quantiles per station to distinguish transit from long stays."""
    return sketches.approx_stay_quantiles(Tables(spark, data_dir).events)


def approx_case_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people co-located with each individual case."""
    tables = Tables(spark, data_dir)
    return sketches.approx_case_reach(tables.presence_log, tables.infected_list)


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of phones with near-identical routes, such as two carried by one person."""
    return similar_routes.approx_similar_routes(Tables(spark, data_dir).events)
