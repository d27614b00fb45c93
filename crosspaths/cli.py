"""Trace contacts in cell-station presence logs, and keep the results up to date."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from crosspaths.operators.events import seed_events
from crosspaths.operators.windows import (
    DEFAULT_RULES,
    MISSING_EXIT_CHOICES,
    TracingRules,
)
from crosspaths.plans.case_registry import CaseRegistry
from crosspaths.plans.contact_list import ContactList
from crosspaths.plans.exploration_job import run_exploration_job
from crosspaths.plans.feed_merge import MergedEvents
from crosspaths.plans.health_codes import HealthCodes
from crosspaths.plans.linkage_job import run_linkage_job
from crosspaths.plans.log_load import LoadedLog
from crosspaths.plans.retention import StayArchive
from crosspaths.plans.tracing_job import run_tracing_job
from crosspaths.queries.catalog import QUERIES
from crosspaths.session import build_session
from crosspaths.sources import schemas
from crosspaths.sources.csv_files import (
    SeedListFiles,
    LogFiles,
    read_presence_log,
    write_single_csv,
)
from crosspaths.sources.digests import compute_content_digest
from crosspaths.sources.filesystem import published
from crosspaths.sources.scratch import scratch_scope
from crosspaths.sources.tables import Tables
from crosspaths.streaming.alerts import ContactAlerts
from crosspaths.streaming.colocation import LiveColocation
from crosspaths.streaming.ingest import FeedIngest
from crosspaths.streaming.job import read_inbox
from crosspaths.streaming.lookback import CaseLookback
from crosspaths.streaming.presence import CurrentPresence
from crosspaths.streaming.stays import LiveStays
from crosspaths.streaming.traffic import StationTraffic

logger = logging.getLogger(__name__)

SUCCEEDED, FAILED, ERASURE_UNFINISHED = 0, 1, 3

# Stream name -> (job class, message schema, required static tables).
_STREAMING_JOBS = {
    "ingest": (FeedIngest, schemas.FEED, ()),
    "colocation": (LiveColocation, schemas.FEED, ("infected_list",)),
    "stays": (LiveStays, schemas.FEED, ()),
    "alerts": (ContactAlerts, schemas.FEED, ("events", "infected_list")),
    "traffic": (StationTraffic, schemas.FEED, ("infected_list",)),
    "presence": (CurrentPresence, schemas.FEED, ()),
    "lookback": (CaseLookback, schemas.CASE_REPORTS, ("events",)),
}

_PATH_ARG_HELP = {
    "log": "file, folder or pattern of headerless CSV: station,time,kind,person",
    "infected": "file or folder with one infected phone per line",
    "colocated_out": "new folder for everyone who shared a station with a case",
    "contacts_out": "new folder for everyone who did so at the same time",
    "out": "new folder for the result",
    "tables": "folder with presence_log.parquet and the other tables",
    "store": "folder in which the job keeps its tables from run to run",
    "reports": "Parquet file or folder with one delivery of notices",
    "inbox": "folder into which Parquet files of messages are delivered",
}


def _run_trace(spark: SparkSession, args: Namespace) -> None:
    """Write the co-located list and the contact list."""
    run_tracing_job(
        spark,
        [
            LogFiles(path, args.strict, args.multiline)
            for path in (args.log, *args.also_log)
        ],
        SeedListFiles(args.infected, args.multiline),
        args.colocated_out,
        args.contacts_out,
        rules=TracingRules(tolerant=args.tolerant, missing_exits=args.missing_exits),
        resume=args.resume,
        single_file=not args.part_files,
    )


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Profile a log and extract the stations and rows that the cases touch."""
    logs = [LogFiles(args.log, args.strict, args.multiline)]
    infected = SeedListFiles(args.infected, args.multiline)
    run_exploration_job(
        spark, logs, infected, args.out, show_preview=args.preview
    ).show()


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the cases' log rows as one CSV file with a header."""
    raw_log = read_presence_log(
        spark, args.log, strict=args.strict, multiline=args.multiline
    )
    seeds = SeedListFiles(args.infected, args.multiline).read(spark)
    with published(spark, args.out) as staging_path:
        write_single_csv(seed_events(raw_log, seeds), staging_path)


def _run_link_phones(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the log and the infected list with one id per phone, ready for tracing."""
    run_linkage_job(Tables(spark, args.tables), args.out)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load new and changed log files into a typed table, quarantining invalid rows."""
    LoadedLog(spark, args.store).load(LogFiles(args.log, args.strict, args.multiline))


def _run_merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed's new messages into a table of distinct events."""
    tables = Tables(spark, args.tables)
    merged_events = MergedEvents(spark, args.store)
    merged_events.start(tables.presence_log)
    merged_events.merge_feed(tables.presence_feed)


def _run_apply_reports(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of health office case reports to the case registry."""
    registry = CaseRegistry(spark, args.store)
    reports = spark.read.schema(schemas.CASE_REPORTS).parquet(args.reports)
    registry.apply(compute_content_digest(reports), reports)
    if args.infected_out:
        registry.write_infected_list(args.infected_out)


def _run_update_contacts(spark: SparkSession, args: Namespace) -> None:
    """Update the stored contact list with the feed's new messages."""
    tables = Tables(spark, args.tables)
    contact_list = ContactList(spark, args.store, tables.events, tables.infected_list)
    contact_list.update(tables.presence_feed)
    contact_list.changes().groupBy("batch_no", "change_type").count().orderBy(
        "batch_no"
    ).show()


def _run_update_codes(spark: SparkSession, args: Namespace) -> None:
    """Update every phone's health code from the infected list and the case reports to date."""
    tables = Tables(spark, args.tables)
    HealthCodes(spark, args.store, tables.events).update(
        tables.infected_list, tables.case_reports
    )


def _run_purge(spark: SparkSession, args: Namespace) -> int:
    """Delete stored stays that are neither recent nor evidence of an exposure."""
    tables = Tables(spark, args.tables)
    archive = StayArchive(spark, args.store, tables.events)
    leftover_dirs = archive.purge(tables.infected_list, args.cutoff)
    for path in leftover_dirs:
        logger.warning(
            "an earlier run left purged stays in %s; delete that folder", path
        )
    return ERASURE_UNFINISHED if leftover_dirs else SUCCEEDED


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that are delivered to a folder."""
    job_class, schema, required_tables = _STREAMING_JOBS[args.job]
    if required_tables and not args.tables:
        raise ValueError(f"the {args.job} stream needs --tables")
    inputs = [getattr(Tables(spark, args.tables), name) for name in required_tables]
    messages = read_inbox(spark, args.inbox, schema, args.files_per_batch)
    job_class(spark, args.store, *inputs).start(messages, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write the result as Parquet."""
    with published(spark, args.out) as staging_path:
        QUERIES[args.name](spark, args.tables).write.parquet(staging_path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crosspaths", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        command: str,
        run: Callable[..., int | None],
        *path_args: str,
        **choices: Sequence,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for argument, values in choices.items():
            subparser.add_argument(
                argument, choices=values, metavar=argument, help="%(choices)s"
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        if "log" in path_args:
            subparser.add_argument(
                "--strict", action="store_true", help="insist on four fields"
            )
            subparser.add_argument(
                "--multiline", action="store_true", help="allow quoted newlines"
            )
        return subparser

    trace = add_command(
        "trace", _run_trace, "log", "infected", "colocated_out", "contacts_out"
    )
    trace.add_argument(
        "--also-log", action="append", default=[], help="another carrier's log"
    )
    trace.add_argument(
        "--tolerant", action="store_true", help="use the rules for unpaired events"
    )
    trace.add_argument(
        "--missing-exits",
        choices=MISSING_EXIT_CHOICES,
        default=DEFAULT_RULES.missing_exits,
        help="what becomes of a case's entry without an exit (default: %(default)s)",
    )
    trace.add_argument(
        "--resume", action="store_true", help="keep a list that is already finished"
    )
    trace.add_argument(
        "--part-files", action="store_true", help="write each list in parallel"
    )

    explore = add_command("explore", _run_explore, "log", "infected", "out")
    explore.add_argument(
        "--preview", action="store_true", help="print five rows of the log"
    )

    add_command("export", _run_export, "log", "infected", "out")
    add_command("link-phones", _run_link_phones, "tables", "out")
    add_command("load", _run_load, "log", "store")
    add_command("merge-feed", _run_merge_feed, "tables", "store")
    add_command("update-contacts", _run_update_contacts, "tables", "store")
    add_command("update-codes", _run_update_codes, "tables", "store")

    reports = add_command("apply-reports", _run_apply_reports, "reports", "store")
    reports.add_argument(
        "--infected-out", help="new folder for the list of confirmed people"
    )

    purge = add_command("purge", _run_purge, "tables", "store")
    purge.add_argument("--cutoff", type=int, required=True, help="seconds since 1970")

    stream = add_command(
        "stream", _run_stream, "inbox", "store", job=list(_STREAMING_JOBS)
    )
    stream.add_argument("--tables", help=_PATH_ARG_HELP["tables"])
    stream.add_argument(
        "--every", help='keep polling at this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    add_command("query", _run_query, "tables", "out", name=sorted(QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crosspaths").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("crosspaths")
    try:
        with scratch_scope(spark):
            return args.run(spark, args) or SUCCEEDED
    except (
        AnalysisException,
        SparkRuntimeException,
        FileExistsError,
        ValueError,
    ) as error:
        logger.error("%s", error)
        return FAILED
