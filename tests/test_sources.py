"""Tests for file readers and writers, scratch storage and stored tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosspaths.sources import filesystem
from crosspaths.sources.csv_files import (
    read_logs,
    read_presence_log,
    read_seed_list,
    read_single_csv,
    write_log_lines,
    write_presence_log,
    write_seed_list,
    write_single_csv,
)
from crosspaths.sources.id_lists import read_numbered_id_list, write_id_list
from crosspaths.sources.schemas import ID_LIST, LOG_LINES, RAW_LOG
from crosspaths.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
)
from crosspaths.sources.stored_table import NUM_BUCKETS_KEY, StoredTable
from tests.support import bag, snapshot_files, stop_before_commit, make_df

# These IDs and the malformed lines below are synthetic test data.
EDGE_CASE_IDS = [
    " 7 ",
    "007",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "#1",
    "７😀",
    "  ",
    "null",
]


def read_part_lines(directory: Path) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()


def test_log_reader_tolerates_malformed_lines(spark, tmp_path):
    (tmp_path / "day one").mkdir()
    (tmp_path / "day one" / "a.txt").write_text('A,1\n\n \t\n"A,B","2",1,""\n')
    (tmp_path / "b.txt").write_text(
        "# note\n A ,03,1,p,extra\r\n,,,\n" + "7," * 260_000
    )
    (tmp_path / "c.txt").write_text('\x01\n"open,1,1,p\n"q",' + '"8",' * 260_000)

    assert bag(read_presence_log(spark, str(tmp_path))) == bag(
        [
            ("A", "1", None, None),
            ("A,B", "2", "1", None),
            ("# note", None, None, None),
            (" A ", "03", "1", "p"),
            (None, None, None, None),
            ("7", "7", "7", "7"),
            ("\x01", None, None, None),
            ('"open', "1", "1", "p"),
            ("q", "8", "8", "8"),
        ]
    )


def test_written_log_lines_are_readable_for_any_file_name(spark, tmp_path):
    names = ["day.csv._COPYING_", "_day", ".day", "a/b", "", "long" * 100]
    lines = make_df(
        spark, [(name, 1, f"A,{i}") for i, name in enumerate(names)], LOG_LINES
    )

    write_log_lines(lines, f"{tmp_path}/log")

    assert read_presence_log(spark, f"{tmp_path}/log").count() == len(names)


@pytest.mark.parametrize("line", ["A,2,1", "A,2,1,p,extra"])
def test_strict_mode_rejects_wrong_field_count_despite_column_pruning(
    spark, tmp_path, line
):
    (tmp_path / "good.txt").write_text("A,1,1,\n\n")
    assert read_presence_log(spark, str(tmp_path), strict=True).count() == 1

    (tmp_path / "bad.txt").write_text(f"{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_presence_log(spark, str(tmp_path), strict=True).select(
            "station_id"
        ).collect()


@pytest.mark.parametrize("time_text", [" 1", "1\n", "\r\n1\r"])
def test_logs_and_seed_lists_round_trip(spark, tmp_path, time_text):
    rows = [
        (id_value, time_text, None, id_value) for id_value in [*EDGE_CASE_IDS, None]
    ]
    log = make_df(spark, rows, RAW_LOG)

    log_files = write_presence_log(log, f"{tmp_path}/log")
    seed_list = write_seed_list(log, f"{tmp_path}/seeds")

    assert [part.multiline for part in log_files] == [False, True][
        : 1 + (time_text != " 1")
    ]
    assert bag(read_logs(spark, log_files)) == bag(rows)
    assert bag(seed_list.read(spark).dropna()) == bag(zip(EDGE_CASE_IDS))


def test_seed_id_with_newline_requires_multiline_option(spark, tmp_path):
    seed_list = write_seed_list(
        make_df(spark, zip(["a\nb", "c"]), ID_LIST), f"{tmp_path}/seeds"
    )

    assert bag(seed_list.read(spark)) == bag(zip(["a\nb", "c"]))
    with pytest.raises(Exception, match="needs the multiline option"):
        read_seed_list(spark, seed_list.path).collect()


def test_failed_publish_removes_staging_directory(spark, tmp_path):
    with pytest.raises(InterruptedError), filesystem.published(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        spark.range(1).write.parquet(staging_dir)
        raise InterruptedError

    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("names", [[*EDGE_CASE_IDS, "two\nlines", "\r\n\r", None], []])
def test_csv_export_writes_one_file_with_one_header(spark, tmp_path, names):
    header = ("station_id", "ts", "kind", "person_id")
    rows = [row for name in names for row in [(name, "1", "2", name), header]]

    write_single_csv(make_df(spark, rows, RAW_LOG).repartition(4), f"{tmp_path}/out")

    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().startswith(",".join(header) + "\n")
    assert bag(read_single_csv(spark, f"{tmp_path}/out", RAW_LOG)) == bag(rows)


@pytest.mark.parametrize("single_file", [True, False])
def test_id_list_is_sorted_deduplicated_and_numbered_across_splits(
    spark, tmp_path, single_file
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    person_ids = sorted([*EDGE_CASE_IDS, *map(str, range(1_000))])
    people = make_df(session, zip([*person_ids[::-1], *person_ids, None]), ID_LIST)

    write_id_list(people, f"{tmp_path}/list", single_file=single_file)

    assert read_part_lines(tmp_path / "list") == ["", *person_ids]
    assert (len(list(tmp_path.glob("list/part-*"))) == 1) == single_file
    numbered_ids = read_numbered_id_list(session, f"{tmp_path}/list")
    assert bag(numbered_ids) == bag(enumerate([None, *person_ids], 1))


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_data(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    outer_df = materialize(session.range(3), "outer")

    with scratch_scope(session):
        materialize(outer_df, "inner")
        assert len(list(tmp_path.iterdir())) == 2

    assert [path.name.split("-")[1] for path in tmp_path.iterdir()] == ["outer"]
    assert outer_df.count() == 3
    release(outer_df)
    assert list(tmp_path.iterdir()) == []


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_discard_skips_directories_not_created_by_library(spark, tmp_path):
    assert not filesystem.discard(spark, str(tmp_path))
    assert tmp_path.exists()


class TestStoredTable:
    SCHEMA = "name string, value int"

    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: StoredTable(
            spark, str(tmp_path), self.SCHEMA, key=["name"], compact_after=3
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: make_df(spark, values, self.SCHEMA)

    def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(
        self, open_table, rows
    ):
        assert bag(open_table().read()) == bag([])
        initial_rows = [("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)]
        open_table().replace("first", rows(*initial_rows))

        open_table().upsert(
            "second", rows(("a", 3), ("b", 0), (None, 2)), col("value") == 0
        )

        table = open_table()
        assert bag(table.read()) == bag([("a", 3), ("c", 1), (None, 2)])
        assert bag(table.read(before="second")) == bag(initial_rows)
        assert bag(table.lookup(rows(("a", 9), ("b", 9)))) == bag([("a", 3)])
        assert bag(table.changes()) == bag([("a", 3), ("b", 0), (None, 2)])

    def test_append_is_idempotent_per_label(self, open_table, rows, tmp_path):
        open_table().append("only", rows(("a", 1)))
        before = snapshot_files(tmp_path)

        open_table().append("only", rows(("a", 1)))

        assert snapshot_files(tmp_path) == before

    def test_uncommitted_write_is_not_visible(self, open_table, rows):
        open_table().upsert("first", rows(("a", 1)))

        with stop_before_commit(1):
            open_table().upsert("second", rows(("a", 2)))

        assert bag(open_table().read()) == bag([("a", 1)])
        open_table().upsert("second", rows(("a", 2)))
        assert bag(open_table().read()) == bag([("a", 2)])
        assert open_table().drop_superseded() == []
        assert len(list(Path(open_table().path).glob("commit=*"))) == 2

    def test_compaction_preserves_rows_and_bounds_read_amplification(
        self, open_table, rows
    ):
        table = open_table()
        for value in range(8):
            table.upsert(
                f"change-{value}", rows(("a", value), (f"new {value % 2}", value))
            )

        assert table.drop_superseded() == []
        current_df = open_table().read()
        assert bag(current_df) == bag([("a", 7), ("new 0", 6), ("new 1", 7)])
        assert len({Path(name).parent for name in current_df.inputFiles()}) <= 3
        assert open_table().has("change-0")

    def test_retains_all_changes_but_only_two_snapshots(self, open_table, rows):
        table = open_table()
        for value in range(13):
            table.upsert(f"change-{value}", rows(("a", value)))

        assert bag(table.read()) == bag([("a", 12)])
        assert table.changes().count() == 13
        assert len(list(Path(table.path).glob("commit=*"))) == 13 + 2

    def test_metadata_reads_on_open_do_not_grow_with_history(self, open_table, rows):
        table = open_table()
        for value in range(7):
            table.append(f"change-{value}", rows(("a", value)))

        with patch.object(
            filesystem, "read_text", wraps=filesystem.read_text
        ) as read_text_spy:
            reopened = open_table()
            assert reopened.has("change-2") and not reopened.has("change-7")
            assert reopened.read().count() == reopened.n_changes == 7

        assert read_text_spy.call_count == 2

    def test_lookup_and_compaction_skip_unaffected_buckets(self, spark, tmp_path):
        session = spark.newSession()
        session.conf.set(NUM_BUCKETS_KEY, "5")
        options = {"key": ["name"], "bucket_by": ["name"], "compact_after": 2}
        initial_df = make_df(
            session, [(f"name {n}", n) for n in range(100)], self.SCHEMA
        )
        StoredTable(session, str(tmp_path), self.SCHEMA, **options).replace(
            "all", initial_df
        )

        table = StoredTable(spark, str(tmp_path), self.SCHEMA, **options)
        initial_files = set(table.read().inputFiles())
        for value in (-1, -2):
            updates_df = make_df(spark, [("name 7", value)], self.SCHEMA)
            table.upsert(f"change{value}", updates_df)

        files = set(table.read().inputFiles())
        assert (len(files), len(files & initial_files)) == (5, 4)
        assert set(table.lookup(updates_df).inputFiles()) == files - initial_files
        assert bag(table.lookup(updates_df)) == bag([("name 7", -2)])
        assert table.read().count() == 100

    def test_increments_are_aggregated_on_read_and_compaction(
        self, spark, rows, tmp_path
    ):
        options = {"key": ["name"], "totals": {"value": F.max}, "compact_after": 2}
        table = StoredTable(spark, str(tmp_path), self.SCHEMA, **options)

        for value in (3, 9, 5, 4):
            table.append(
                f"change-{value}", rows(("a", value), ("a", 0), (None, -value))
            )

        assert bag(table.read()) == bag([("a", 9), (None, -3)])
        assert bag(table.lookup(rows((None, 0)))) == bag([(None, -3)])
        assert table.increments(["bucket=0"]).count() == 4

    def test_compaction_skips_large_base_layer_and_preserves_tombstones(
        self, open_table, rows
    ):
        initial_values = {f"name {n}": n for n in range(5_000)}
        table = open_table()
        table.replace("all", rows(*initial_values.items()))
        base_files = set(table.read().inputFiles())
        changes = [
            ("name 1", None),
            ("name 2", -2),
            ("name 3", None),
            ("name 3", -3),
            ("new", 0),
        ]

        for i, change in enumerate(changes):
            table.upsert(f"change-{i}", rows(change), remove=col("value").isNull())

        current_df = open_table().read()
        expected = initial_values | dict(changes)
        assert (
            base_files < set(current_df.inputFiles())
            and len(current_df.inputFiles()) <= 3
        )
        assert bag(current_df) == bag(
            row for row in expected.items() if row[1] is not None
        )
        assert bag(table.changes()) == bag(changes)

    def test_compaction_preserves_rows_from_mixed_appends_and_upserts(
        self, open_table, rows
    ):
        table = open_table()
        table.replace("all", rows(*((f"name {n}", n) for n in range(5_000))))

        table.upsert("replaces", rows(("name 1", -1)))
        table.append("adds", rows(("name 2", -2)))
        table.append("adds again", rows(("name 1", -3)))

        actual = table.lookup(rows(("name 1", 0), ("name 2", 0)))
        assert bag(actual) == bag(
            [("name 1", -1), ("name 1", -3), ("name 2", 2), ("name 2", -2)]
        )
