"""Queries that run the file readers, writers and jobs on CSV table copies in the shared directory.

Each query reads back and returns the job's output files.
"""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosspaths.analysis.tracing import colocated_people
from crosspaths.operators.events import seed_events
from crosspaths.operators.joins import flag_matching
from crosspaths.operators.windows import DEFAULT_RULES, TOLERANT_RULES, TracingRules
from crosspaths.plans.exploration_job import run_exploration_job
from crosspaths.plans.linkage_job import run_linkage_job
from crosspaths.plans.tracing_job import (
    COLOCATED,
    CONTACTS,
    DRAFTED,
    read_run_record,
    run_tracing_job,
)
from crosspaths.queries.definitions import (
    CASES_SQL,
    CSV_INPUTS_SQL,
    LINE_FIELDS_SQL,
    TRACED_CSV_SQL,
    TRACED_LOG_SQL,
    parsed_sql,
    tracing_sql,
)
from crosspaths.sources import csv_files, id_lists, schemas
from crosspaths.sources.scratch import new_scratch_path, scratch_scope
from crosspaths.sources.tables import Tables


def _write_log_files(tables: Tables) -> list[csv_files.LogFiles]:
    return csv_files.write_presence_log(
        tables.presence_log, new_scratch_path(tables.spark, "log-csv")
    )


def _write_seed_files(tables: Tables) -> csv_files.SeedListFiles:
    return csv_files.write_seed_list(
        tables.infected_list, new_scratch_path(tables.spark, "seeds-csv")
    )


def _write_second_carrier_files(tables: Tables) -> csv_files.LogFiles:
    path = new_scratch_path(tables.spark, "log-lines")
    csv_files.write_log_lines(tables.log_lines, path)
    return csv_files.LogFiles(path)


def _make_output_paths(spark: SparkSession) -> dict[str, str]:
    output_dir = new_scratch_path(spark, "lists")
    return {name: f"{output_dir}/{name}" for name in (COLOCATED, CONTACTS)}


def _read_output_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    output_dfs = (
        id_lists.read_numbered_id_list(spark, path).select(
            lit(name).alias("list_name"),
            "*",
            lit(read_run_record(spark, path)["run_no"]).alias("run_no"),
        )
        for name, path in paths.items()
    )
    return reduce(DataFrame.unionByName, output_dfs)


def _run_tracing_on_files(tables: Tables, rules: TracingRules) -> DataFrame:
    spark = tables.spark
    paths = _make_output_paths(tables.spark)
    with scratch_scope(spark):
        inputs = _write_log_files(tables), _write_seed_files(tables)
        run_tracing_job(spark, *inputs, *paths.values(), rules=rules)
    return _read_output_lines(spark, paths).drop("run_no")


def _both_lists_sql(contacts_cte: str) -> str:
    return f"""WITH {TRACED_CSV_SQL}
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY person_id NULLS FIRST) AS line_no,
       person_id
FROM (SELECT 'colocated' AS list_name, person_id FROM colocated
      UNION ALL SELECT 'contacts', person_id FROM {contacts_cte})"""


READ_PRESENCE_LOG_SQL = f"WITH {LINE_FIELDS_SQL} SELECT * FROM second_carrier"


def read_presence_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of raw log files as four string columns, tolerating malformed lines."""
    return csv_files.read_presence_log(
        spark, _write_second_carrier_files(Tables(spark, data_dir)).path
    )


READ_SEED_LIST_SQL = "SELECT person_id FROM infected_list WHERE person_id <> ''"


def read_seed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the infected list's IDs, preserving duplicates and padding but dropping blank lines."""
    return _write_seed_files(Tables(spark, data_dir)).read(spark).dropna()


WRITE_ID_LIST_SQL = f"""WITH {TRACED_LOG_SQL}
SELECT row_number() OVER (ORDER BY c.person_id NULLS FIRST) AS line_no,
       nullif(person_id, '') AS person_id
FROM colocated c"""


def write_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the co-located IDs to a single sorted text file and return its numbered lines."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "id-list")
    id_lists.write_id_list(colocated_people(tables.events, tables.infected_list), path)
    return id_lists.read_numbered_id_list(spark, path)


WRITE_SINGLE_CSV_SQL = f"""WITH {CASES_SQL}
SELECT nullif(COLUMNS(*), '') FROM presence_log WHERE person_id IN (FROM cases)"""


def write_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cases' raw log rows to a single CSV file with a header and read it back."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "export")
    csv_files.write_single_csv(
        seed_events(tables.presence_log, tables.infected_list), path
    )
    return csv_files.read_single_csv(spark, path, schemas.RAW_LOG)


TRACING_JOB_SQL = _both_lists_sql("contacts")


def tracing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based tracing job and return the lines of the co-located and contact lists."""
    return _run_tracing_on_files(Tables(spark, data_dir), DEFAULT_RULES)


TRACING_JOB_TOLERANT_SQL = _both_lists_sql("tolerant_contacts")


def tracing_job_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tracing job with rules that tolerate unpaired events and return both lists."""
    return _run_tracing_on_files(Tables(spark, data_dir), TOLERANT_RULES)


TRACING_JOB_RESTART_SQL = f"""
SELECT *, if(list_name = 'colocated', 1, 2) AS run_no FROM ({TRACING_JOB_SQL})"""


def tracing_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the job's second write, then resume it and read both lists."""

    def interrupt_second_write(list_name: str, state: str) -> None:
        if (list_name, state) == (CONTACTS, DRAFTED):
            raise InterruptedError("stopped for the drill")

    tables = Tables(spark, data_dir)
    paths = _make_output_paths(spark)
    with scratch_scope(spark):
        inputs = _write_log_files(tables), _write_seed_files(tables)
        with suppress(InterruptedError):
            run_tracing_job(
                spark, *inputs, *paths.values(), on_progress=interrupt_second_write
            )
        run_tracing_job(spark, *inputs, *paths.values(), resume=True)
    return _read_output_lines(spark, paths)


TRACING_JOB_TWO_CARRIERS_SQL = f"""WITH {CSV_INPUTS_SQL}, {LINE_FIELDS_SQL},
log AS ({parsed_sql("(FROM csv_log UNION ALL FROM second_carrier)")}), {tracing_sql()}
SELECT person_id,
       EXISTS (FROM contacts x WHERE x.person_id IS NOT DISTINCT FROM c.person_id) AS is_contact
FROM colocated c"""


def tracing_job_two_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the union of both carriers' logs to include cross-carrier exposures."""
    tables = Tables(spark, data_dir)
    paths = _make_output_paths(spark)
    with scratch_scope(spark):
        logs = [*_write_log_files(tables), _write_second_carrier_files(tables)]
        run_tracing_job(spark, logs, _write_seed_files(tables), *paths.values())
    colocated, contacts = (
        id_lists.read_id_list(spark, path) for path in paths.values()
    )
    return flag_matching(colocated, contacts, "person_id", name="is_contact")


LOG_EXPLORATION_JOB_SQL = f"""WITH {TRACED_CSV_SQL}
SELECT count(*) AS n_rows, min(ts) AS min_ts, max(ts) AS max_ts,
       (SELECT count(*) FROM cases) AS n_cases,
       (SELECT count(*) FROM case_rows) AS n_case_rows,
       (SELECT count(*) FROM exposed) AS n_exposed_stations,
       (SELECT count(*) FROM exposed_rows) AS n_exposed_rows
FROM log"""


def log_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the log's size, time range, and case and exposure counts."""
    tables = Tables(spark, data_dir)
    output_path = f"{new_scratch_path(spark, 'exploration')}/findings"
    with scratch_scope(spark):
        return run_exploration_job(
            spark, _write_log_files(tables), _write_seed_files(tables), output_path
        )


PHONE_ID_LINKAGE_SQL = r"""WITH ids AS (
  SELECT person_id FROM presence_log UNION SELECT person_id FROM presence_feed
  UNION SELECT person_id FROM infected_list UNION SELECT person_id FROM case_reports
  UNION SELECT person_id FROM test_results),
spellings AS (
  SELECT person_id,
         ltrim(translate(regexp_extract(person_id, '^[\s\v]*([^;]*?)[\s\v]*(;|$)', 1),
                         '０１２３４５６７８９abcdefghijklmnopqrstuvwxyz',
                         '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '+0') AS plain,
         (SELECT count(*) FROM presence_log l WHERE l.person_id = ids.person_id) AS n_log_rows,
         EXISTS (FROM infected_list i WHERE i.person_id = ids.person_id) AS listed
  FROM ids WHERE person_id IS NOT NULL)
SELECT person_id, first(person_id ORDER BY n_log_rows DESC, person_id) OVER phone AS main_id,
       n_log_rows, NOT listed AND bool_or(listed) OVER phone AS missed_case
FROM spellings WINDOW phone AS (PARTITION BY plain, if(plain = '', person_id, ''))"""


def phone_id_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the tracing inputs with canonical phone IDs and return each variant's mapping."""
    return run_linkage_job(
        Tables(spark, data_dir), f"{new_scratch_path(spark, 'linkage')}/linked"
    )
