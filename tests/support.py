"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosspaths.operators.events import normalize_events
from crosspaths.queries.catalog import get_reference_sql
from crosspaths.sources import filesystem, schemas
from tests.worlds import SCHEMAS


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow so that evaluating it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def parse_raw_rows(text: str) -> list[tuple]:
    """Parse whitespace-separated log rows in ``station,time,kind,person`` format."""
    return [tuple(field or None for field in row.split(",")) for row in text.split()]


def make_raw_log_df(spark: SparkSession, text: str) -> DataFrame:
    return make_df(spark, parse_raw_rows(text), schemas.RAW_LOG)


def make_events_df(spark: SparkSession, text: str) -> DataFrame:
    return normalize_events(make_raw_log_df(spark, text))


def make_seeds_df(spark: SparkSession, text: str) -> DataFrame:
    return make_df(spark, [(person_id,) for person_id in text.split()], schemas.ID_LIST)


def make_visit(station: str, person: str, entry_ts: int, exit_ts: int) -> str:
    """Return the entry and exit log rows for one complete stay."""
    return f" {station},{entry_ts},1,{person} {station},{exit_ts},2,{person} "


def ids(people_df: DataFrame) -> str:
    """Return the sorted ``person_id`` values as a space-separated string."""
    return " ".join(sorted(row["person_id"] for row in people_df.collect()))


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order and floating-point noise."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``tables_dir`` as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def snapshot_files(root_dir: Path) -> dict[Path, tuple[int, bytes]]:
    """Map every file under ``root_dir`` to its modification time and contents."""
    files = (path for path in root_dir.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


_plans_by_thread: dict[int, list[str]] = {}


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write made by this thread or any stream in the block."""
    try:
        yield _plans_by_thread.setdefault(threading.get_ident(), [])
    finally:
        del _plans_by_thread[threading.get_ident()]


def recording_writer(rows: DataFrame) -> DataFrameWriter:
    """Record the plan for ``recorded_plans`` and return a writer; replaces ``DataFrame.write``.

    Streaming queries write from their own threads, so their plans go to all active recorders.
    """
    thread_plans = _plans_by_thread.get(threading.get_ident())
    if recorders := (
        list(_plans_by_thread.values()) if thread_plans is None else [thread_plans]
    ):
        plan = physical_plan(rows)
        for plans in recorders:
            plans.append(plan)
    return DataFrameWriter(rows)


@contextmanager
def stop_before_commit(n: int) -> Iterator[None]:
    """Simulate a crash after the ``n``-th commit writes its data but before it is recorded."""
    write_text = filesystem.write_text
    call_counter = count(1)

    def write_or_fail(*args) -> None:
        if next(call_counter) == n:
            raise InterruptedError("stopped by the test")
        write_text(*args)

    with patch.object(filesystem, "write_text", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_reference_query(query_name: str, tables_dir: str) -> Counter:
    """Run a query's reference SQL on the tables in ``tables_dir`` and return a multiset of rows."""
    with connect_duckdb(tables_dir) as connection:
        return bag(connection.sql(get_reference_sql(query_name)).fetchall())
