"""DuckDB common table expressions (CTEs) and SQL helpers shared by the reference queries."""

from __future__ import annotations


def whole_number_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses the string ``expr`` as an integer, truncating any fractional part."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?\.[0-9]+') THEN 0
         WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(split_part({trimmed}, '.', 1) AS {data_type}) END"""


def parsed_sql(source: str) -> str:
    """Build SQL that selects from ``source`` with ``ts`` and ``kind`` parsed as integers."""
    return f"""SELECT * REPLACE ({whole_number_sql("ts", "BIGINT")} AS ts,
                      {whole_number_sql("kind", "INTEGER")} AS kind) FROM {source}"""


def floor_div_sql(expr: str, divisor: int) -> str:
    """Build SQL for exact integer floor division (rounding towards negative infinity)."""
    return f"(({expr}) // {divisor} - CAST(({expr}) % {divisor} < 0 AS BIGINT))"


def length_sum_sql(start: str, end: str) -> str:
    """Build SQL that sums interval durations, capped at the maximum BIGINT value."""
    return f"CAST(least(sum(CAST({end} AS HUGEINT) - {start}), 9223372036854775807) AS BIGINT)"


def tracing_sql(events: str = "log", cases: str = "cases", prefix: str = "") -> str:
    """Build the CTEs for stays, exposure windows and result lists from one log and set of cases."""
    return f"""
{prefix}case_rows AS (SELECT * FROM {events} WHERE person_id IN (FROM {cases})),
{prefix}exposed AS (SELECT DISTINCT station_id FROM {prefix}case_rows),
{prefix}exposed_rows AS (
  SELECT e.* FROM {events} e
  JOIN {prefix}exposed x ON e.station_id IS NOT DISTINCT FROM x.station_id),
{prefix}colocated AS (SELECT DISTINCT person_id FROM {prefix}exposed_rows),
{prefix}pairings AS (
  SELECT station_id, person_id, (row_number() OVER w + 1) // 2 AS stay_no,
         ts AS enter_ts, lead(ts) OVER w AS exit_ts
  FROM {events} WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY station_id, person_id ORDER BY ts)
  QUALIFY row_number() OVER w % 2 = 1),
{prefix}stays AS (FROM {prefix}pairings WHERE exit_ts IS NOT NULL),
{prefix}case_times AS (
  SELECT station_id, kind, ts, row_number() OVER (PARTITION BY station_id, kind ORDER BY ts) AS i,
         greatest(sum(2 * kind - 3) OVER (PARTITION BY station_id), 0) AS surplus
  FROM {prefix}case_rows WHERE ts IS NOT NULL AND kind IN (1, 2)),
{prefix}windows AS (
  SELECT s.station_id, s.i AS window_no, s.ts AS start_ts, e.ts AS end_ts, t.ts AS trimmed_end_ts
  FROM (FROM {prefix}case_times WHERE kind = 1) s
  LEFT JOIN (FROM {prefix}case_times WHERE kind = 2) e
    ON e.station_id IS NOT DISTINCT FROM s.station_id AND e.i = s.i
  LEFT JOIN (FROM {prefix}case_times WHERE kind = 2) t
    ON t.station_id IS NOT DISTINCT FROM s.station_id AND t.i = s.i + s.surplus),
{prefix}spans AS (
  SELECT station_id, end_ts IS NULL AS endless,
         least(start_ts, coalesce(end_ts, 9223372036854775807)) AS lo,
         greatest(start_ts, coalesce(end_ts, 9223372036854775807)) AS hi,
         least(start_ts, coalesce(trimmed_end_ts, 9223372036854775807)) AS trimmed_lo,
         greatest(start_ts, coalesce(trimmed_end_ts, 9223372036854775807)) AS trimmed_hi
  FROM {prefix}windows),
{prefix}hits AS (
  SELECT s.*, endless, greatest(enter_ts, lo) AS first_ts, least(exit_ts, hi) AS last_ts
  FROM {prefix}stays s JOIN {prefix}spans w
    ON s.station_id IS NOT DISTINCT FROM w.station_id AND lo <= exit_ts AND hi >= enter_ts),
{prefix}contacts AS (SELECT DISTINCT person_id FROM {prefix}hits),
{prefix}tolerant_contacts AS (
  SELECT person_id FROM {prefix}stays s JOIN {prefix}spans w
    ON s.station_id IS NOT DISTINCT FROM w.station_id
   AND trimmed_lo <= exit_ts AND trimmed_hi >= enter_ts
  UNION
  SELECT person_id FROM {prefix}exposed_rows
  GROUP BY station_id, person_id HAVING count(ts) % 2 = 1)"""


def disjoint_sql(source: str, keys: str) -> str:
    """Build SQL that trims each key's ``first_ts`` to ``last_ts`` intervals to remove overlaps."""
    return f"""
  SELECT {keys}, least(greatest(first_ts, max(last_ts) OVER earlier), last_ts) AS first_ts, last_ts
  FROM {source} i
  WINDOW earlier AS (PARTITION BY {keys} ORDER BY i.first_ts, i.last_ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


LOG_SQL = f"log AS ({parsed_sql('presence_log')})"

FEED_SQL = f"feed AS ({parsed_sql('(SELECT DISTINCT * FROM presence_feed)')})"

CASES_SQL = "cases AS (SELECT DISTINCT person_id FROM infected_list WHERE person_id IS NOT NULL)"

TRACED_LOG_SQL = f"{LOG_SQL}, {CASES_SQL}, {tracing_sql()}"

KNOWN_STAYS_SQL = f"""{TRACED_LOG_SQL},
known_stays AS (FROM stays WHERE station_id IS NOT NULL AND person_id IS NOT NULL),
known_entries AS (
  SELECT DISTINCT station_id, person_id, ts FROM log
  WHERE station_id IS NOT NULL AND person_id IS NOT NULL AND ts IS NOT NULL AND kind = 1)"""

MEETINGS_SQL = f"""{KNOWN_STAYS_SQL},
meetings AS (
  SELECT a.person_id AS case_id, b.person_id, a.station_id, a.stay_no AS case_stay_no, b.stay_no,
         greatest(a.enter_ts, b.enter_ts) AS met_ts, least(a.exit_ts, b.exit_ts) AS parted_ts
  FROM known_stays a JOIN known_stays b
    ON a.station_id = b.station_id AND a.person_id <> b.person_id
   AND a.enter_ts <= b.exit_ts AND b.enter_ts <= a.exit_ts)"""

RECORDS_SQL = f"""
records AS (
  SELECT person_id, report_id, status, onset_date,
         {floor_div_sql("epoch_us(reported_at)", 1_000_000)} AS reported_ts,
         min(CASE WHEN status = 'confirmed' THEN epoch_us(reported_at) END)
           OVER (PARTITION BY person_id) AS confirmed_us
  FROM case_reports WHERE person_id IS NOT NULL AND status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY reported_at DESC, report_id DESC) = 1),
confirmed AS (
  SELECT *, 86400 * coalesce(onset_date - DATE '1970-01-01',
                             {floor_div_sql("reported_ts", 86_400)}) AS onset_ts
  FROM records WHERE status = 'confirmed')"""

REPAIRED_SQL = """
neighbours AS (
  SELECT *, lag(kind) OVER w AS previous_kind, lead(kind) OVER w AS next_kind,
         lead(ts) OVER w AS next_ts
  FROM (SELECT DISTINCT * FROM log WHERE station_id IS NOT NULL AND person_id IS NOT NULL
                                     AND ts IS NOT NULL AND kind IN (1, 2))
  WINDOW w AS (PARTITION BY station_id, person_id ORDER BY ts, kind)),
repaired AS (
  SELECT station_id, person_id, ts AS enter_ts, if(next_kind = 2, next_ts, NULL) AS exit_ts,
         if(next_kind = 2, 'paired', 'no_exit') AS status
  FROM neighbours WHERE kind = 1
  UNION ALL
  SELECT station_id, person_id, NULL, ts, 'no_entry'
  FROM neighbours WHERE kind = 2 AND previous_kind IS DISTINCT FROM 1)"""

LINE_FIELDS_SQL = r"""
line_fields AS (
  SELECT *, [regexp_replace(field, '^"(.*)"$', '\1')
             FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
  FROM log_lines WHERE regexp_matches(line, '\S')),
second_carrier AS (
  SELECT nullif(fields[1], '') AS station_id, nullif(fields[2], '') AS ts,
         nullif(fields[3], '') AS kind, nullif(fields[4], '') AS person_id
  FROM line_fields)"""

# CSV does not distinguish empty strings from nulls.
CSV_INPUTS_SQL = """
csv_log AS (SELECT nullif(COLUMNS(*), '') FROM presence_log),
cases AS (SELECT DISTINCT person_id FROM infected_list WHERE person_id <> '')"""

TRACED_CSV_SQL = f"{CSV_INPUTS_SQL}, log AS ({parsed_sql('csv_log')}), {tracing_sql()}"
