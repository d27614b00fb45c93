"""Main tracing job: read logs and an infected list from files and write two sorted ID lists."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from crosspaths.analysis.tracing import filter_exposed_or_open_stays
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.events import normalize_events
from crosspaths.operators.stays import counted_stays
from crosspaths.operators.windows import DEFAULT_RULES, TracingRules
from crosspaths.sources import filesystem
from crosspaths.sources.csv_files import SeedListFiles, LogFiles, read_logs
from crosspaths.sources.digests import compute_content_digest, read_file_metadata
from crosspaths.sources.filesystem import published
from crosspaths.sources.id_lists import write_id_list
from crosspaths.sources.scratch import materialize, scratch_scope

COLOCATED, CONTACTS = "colocated", "contacts"
DRAFTED = "drafted"
FINISHED = "finished"
KEPT = "kept"

_RUN_RECORD = "_run.json"

logger = logging.getLogger(__name__)


def _log_progress(list_name: str, state: str) -> None:
    logger.info("%s list %s", list_name, state)


def run_tracing_job(
    spark: SparkSession,
    logs: Sequence[LogFiles],
    seed_files: SeedListFiles,
    colocated_path: str,
    contacts_path: str,
    *,
    rules: TracingRules = DEFAULT_RULES,
    resume: bool = False,
    single_file: bool = True,
    on_progress: Callable[[str, str], None] = _log_progress,
) -> None:
    """Trace the cases in ``seed_files`` across ``logs`` and write the co-located and contact lists.

    Each list is staged next to its output path and moved into place once complete. An existing
    output raises an error before anything is written, unless ``resume`` is set, in which case
    lists that a previous run completed with the same inputs and rules are skipped. Inputs match
    when the seed IDs and the log files' sizes and modification times are unchanged.
    ``on_progress`` is called with each list's name and state (drafted, finished or kept).
    """
    if filesystem.qualify_path(spark, colocated_path) == filesystem.qualify_path(
        spark, contacts_path
    ):
        raise ValueError("the two lists need different output paths")
    events = normalize_events(read_logs(spark, logs))
    seeds = seed_files.read(spark)
    log_metadata = read_file_metadata(spark, *(log.path for log in logs))
    input_digest = compute_content_digest(
        log_metadata.unionByName(seeds, allowMissingColumns=True)
    )
    provenance = {"inputs": input_digest, **asdict(rules)}

    pending_outputs, run_no = {}, 1
    for name, path in ((COLOCATED, colocated_path), (CONTACTS, contacts_path)):
        if resume and filesystem.exists(spark, path):
            run_no = max(
                run_no, _get_resumable_run_no(spark, path, name, provenance) + 1
            )
            on_progress(name, KEPT)
        else:
            filesystem.require_absent(spark, path)
            pending_outputs[name] = path
    if not pending_outputs:
        return

    with scratch_scope(spark):
        case_scan = CaseScan.of(events, seeds)
        working_set = materialize(
            case_scan.events_nearby(events).drop("kind"), "working-set"
        )
        stays = counted_stays(working_set, case_scan.hot, keep_open=rules.tolerant)
        output_dfs = {
            COLOCATED: working_set,
            CONTACTS: filter_exposed_or_open_stays(case_scan.coverage(rules), stays),
        }
        for name, path in pending_outputs.items():
            run_record = json.dumps(
                {"list": name, "run_no": run_no, "origin": provenance}
            )
            with published(spark, path) as staging_path:
                write_id_list(output_dfs[name], staging_path, single_file=single_file)
                on_progress(name, DRAFTED)
                filesystem.write_text(
                    spark, f"{staging_path}/{_RUN_RECORD}", run_record
                )
            on_progress(name, FINISHED)


def read_run_record(spark: SparkSession, list_path: str) -> dict | None:
    """Return the run number and provenance of the list at ``list_path``, or ``None`` if incomplete."""
    path = f"{list_path}/{_RUN_RECORD}"
    return (
        json.loads(filesystem.read_text(spark, path))
        if filesystem.exists(spark, path)
        else None
    )


def _get_resumable_run_no(
    spark: SparkSession, path: str, list_name: str, provenance: dict
) -> int:
    run_record = read_run_record(spark, path)
    if run_record is None:
        raise FileExistsError(f"{path} exists but is not a finished list")
    if (run_record["list"], run_record["origin"]) != (list_name, provenance):
        raise FileExistsError(f"{path} holds a list made from other inputs or rules")
    return run_record["run_no"]
