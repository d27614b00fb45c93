"""End-to-end tests that run the jobs through the CLI."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from crosspaths.cli import main
from crosspaths.operators.events import distinct_seeds
from crosspaths.operators.reports import case_records, confirmed_cases
from crosspaths.plans.tracing_job import read_run_record
from crosspaths.queries.catalog import QUERIES
from crosspaths.sources.csv_files import read_seed_list
from crosspaths.sources.tables import Tables
from tests.support import bag, snapshot_files, stop_before_commit, make_visit
from tests.worlds import write_tables

LOG = (
    make_visit("A", "100", 100, 200)
    + make_visit("A", "9", 10, 100)
    + make_visit("A", "21", 50, 150)
    + make_visit("A", "26", 201, 300)
    + make_visit("B", "28", 100, 200)
    + " A,900,1,30 A,120,1, A,130,2,"
)
COLOCATED_TEXT = "\n100\n21\n26\n30\n9\n"
CONTACTS_TEXT = "\n100\n21\n9\n"


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_single_file(output_dir: Path) -> str:
    (part_file,) = output_dir.glob("part-*")
    return part_file.read_text()


@pytest.fixture
def inputs(tmp_path) -> list[Path]:
    (tmp_path / "log.txt").write_text("\n".join(LOG.split()) + "\n")
    (tmp_path / "cases.txt").write_text("100\n\n100\n999\n")
    return [tmp_path / "log.txt", tmp_path / "cases.txt"]


@pytest.fixture
def outputs(tmp_path) -> list[Path]:
    return [tmp_path / "out" / "colocated", tmp_path / "out" / "contacts"]


def test_trace_writes_two_sorted_files(inputs, outputs):
    assert run("trace", *inputs, *outputs) == 0

    assert [read_single_file(path) for path in outputs] == [
        COLOCATED_TEXT,
        CONTACTS_TEXT,
    ]


def test_trace_supports_tolerant_mode_and_second_carrier_log(inputs, outputs, tmp_path):
    (tmp_path / "other.txt").write_text("B,150,1,999\nB,160,2,999\n")

    assert (
        run(
            "trace",
            *inputs,
            *outputs,
            "--tolerant",
            "--also-log",
            tmp_path / "other.txt",
        )
        == 0
    )

    assert read_single_file(outputs[1]) == "\n100\n21\n28\n30\n9\n999\n"


@pytest.mark.parametrize("options", [[], ["--resume"]])
@pytest.mark.parametrize("taken", [0, 1])
def test_trace_fails_without_writing_when_unrecognized_output_exists(
    inputs, outputs, tmp_path, taken, options
):
    outputs[taken].mkdir(parents=True)
    (outputs[taken] / "part-00000.txt").write_text("half a list")
    snapshot = snapshot_files(tmp_path)

    assert run("trace", *inputs, *outputs, *options) == 1
    assert snapshot_files(tmp_path) == snapshot


def test_trace_fails_without_writing_when_input_is_missing(inputs, outputs, tmp_path):
    assert run("trace", tmp_path / "nowhere", inputs[1], *outputs) == 1
    assert not outputs[0].parent.exists()


def test_interrupted_trace_resumes_without_rewriting_committed_output(
    spark, inputs, outputs
):
    with stop_before_commit(2):
        run("trace", *inputs, *outputs)
    committed_snapshot = snapshot_files(outputs[0])
    assert not outputs[1].exists()

    assert run("trace", *inputs, *outputs) == 1
    assert run("trace", *inputs, *outputs, "--resume", "--tolerant") == 1
    assert run("trace", *inputs, *outputs, "--resume") == 0

    assert snapshot_files(outputs[0]) == committed_snapshot
    assert [read_single_file(path) for path in outputs] == [
        COLOCATED_TEXT,
        CONTACTS_TEXT,
    ]
    assert [read_run_record(spark, str(path))["run_no"] for path in outputs] == [1, 2]

    final_snapshot = snapshot_files(outputs[0].parent)
    assert run("trace", *inputs, *outputs, "--resume") == 0
    inputs[1].write_text("21\n")
    assert run("trace", *inputs, *outputs, "--resume") == 1
    assert snapshot_files(outputs[0].parent) == final_snapshot


@pytest.mark.parametrize("edited", [0, 1])
def test_trace_rejects_resume_after_same_size_input_edit(inputs, outputs, edited):
    with stop_before_commit(2):
        run("trace", *inputs, *outputs)

    inputs[edited].write_text(inputs[edited].read_text().replace("100\n", "101\n"))

    assert run("trace", *inputs, *outputs, "--resume") == 1
    assert [path.name for path in outputs[0].parent.iterdir()] == ["colocated"]


def test_trace_finds_contacts_when_case_id_contains_newline(spark, tmp_path):
    people = ["a\nb", "p", "url-encoded:%"]
    log = [("A", ts, ts, person) for person in people for ts in "12"]
    tables_dir = write_tables(tmp_path, presence_log=log, infected_list=[("a\nb",)])

    assert bag(QUERIES["tracing_job"](spark, tables_dir)) == bag(
        (name, *line)
        for name in ("colocated", "contacts")
        for line in enumerate(people, 1)
    )


@pytest.mark.parametrize("options", [[], ["--preview"]])
def test_explore_writes_results_and_prints_rows_only_with_preview(
    spark, inputs, tmp_path, capsys, options
):
    assert run("explore", *inputs, tmp_path / "out", *options) == 0

    assert bag(spark.read.parquet(f"{tmp_path}/out/summary")) == bag(
        [(13, 10, 900, 2, 2, 1, 11)]
    )
    assert read_single_file(tmp_path / "out" / "exposed_stations") == "A\n"
    assert spark.read.parquet(f"{tmp_path}/out/exposed_rows").count() == 11
    assert capsys.readouterr().out.count("|A ") == (5 if options else 0)


def test_export_writes_log_rows_for_cases(inputs, tmp_path):
    assert run("export", *inputs, tmp_path / "out") == 0

    header, *rows = read_single_file(tmp_path / "out").splitlines()
    assert (header, sorted(rows)) == ("station_id,ts,kind,person_id", LOG.split()[:2])


def test_apply_reports_writes_seed_list_readable_by_tracing_job(
    spark, awkward_tables, tmp_path
):
    reports_path = f"{awkward_tables}/case_reports.parquet"
    seeds_path = tmp_path / "listed"

    assert (
        run(
            "apply-reports",
            reports_path,
            tmp_path / "store",
            "--infected-out",
            seeds_path,
        )
        == 0
    )

    confirmed_df = confirmed_cases(
        case_records(Tables(spark, awkward_tables).case_reports)
    )
    expected_df = confirmed_df.select("person_id").filter("person_id <> ''")
    assert bag(distinct_seeds(read_seed_list(spark, str(seeds_path)))) == bag(
        expected_df
    )


def test_load_partitions_events_by_date(tmp_path):
    (tmp_path / "log.txt").write_text("A,1646611200,1,p\n")

    assert run("load", tmp_path / "log.txt", tmp_path / "store") == 0
    assert list(tmp_path.glob("store/events/*/event_date=2022-03-07/*.parquet"))


@pytest.mark.parametrize(
    "command",
    [["merge-feed"], ["update-contacts"], ["update-codes"], ["purge", "--cutoff", 0]],
)
def test_maintenance_commands_create_store(empty_tables, tmp_path, command):
    assert run(*command, empty_tables, tmp_path) == 0
    assert list(tmp_path.rglob("_commits/*.json"))


def test_purge_exit_code_reports_old_files_it_cannot_delete(awkward_tables, tmp_path):
    assert run("purge", awkward_tables, tmp_path / "first", "--cutoff", 0) == 0
    shutil.copytree(tmp_path / "first", tmp_path / "inherited")

    assert run("purge", awkward_tables, tmp_path / "inherited", "--cutoff", 2**31) == 3


def test_stream_ingests_directory_and_requires_tables_option(
    spark, small_sample, tmp_path
):
    Tables(spark, small_sample).presence_feed.write.parquet(f"{tmp_path}/inbox")
    paths = [tmp_path / "inbox", tmp_path / "store"]

    assert run("stream", "traffic", *paths) == 1
    assert run("stream", "traffic", *paths, "--tables", small_sample) == 0
    assert list(tmp_path.glob("store/hours/*/bucket=*/*.parquet"))


def test_query_writes_parquet(spark, small_sample, tmp_path):
    assert run("query", "time_extent", small_sample, tmp_path / "out") == 0

    expected_df = QUERIES["time_extent"](spark, small_sample)
    assert bag(spark.read.parquet(f"{tmp_path}/out")) == bag(expected_df)


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()

    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
