"""Intermediate tables materialized in the shared ``spark.checkpoint.dir`` directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives
the optimizer accurate size statistics for choosing between broadcast and shuffle joins.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from crosspaths.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SIDE_RESULTS_DIR_KEY = "spark.crosspaths.sideResultsDir"

_SCRATCH, _RESULT = "crosspaths", "result"


class _ScopeStack(threading.local):
    def __init__(self) -> None:
        self.stack: list[list[str]] = []


_scopes = _ScopeStack()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    own_folder = tempfile.mkdtemp(prefix=f"{_SCRATCH}-")
    atexit.register(_remove_scratch_tables, Path(own_folder))
    sc.setCheckpointDir(own_folder)
    return sc.getCheckpointDir()


def _remove_scratch_tables(own_folder: Path) -> None:
    """Clean up this process's temporary directory, preserving any side results."""
    has_results = any(own_folder.glob(f"*/{_RESULT}-*"))
    for path in own_folder.glob(f"*/{_SCRATCH}-*") if has_results else [own_folder]:
        shutil.rmtree(path, ignore_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Allocate a unique scratch path in the checkpoint directory."""
    path = filesystem.allocate_folder_path(
        _get_checkpoint_dir(spark), f"{_SCRATCH}-{label}"
    )
    if _scopes.stack:
        _scopes.stack[-1].append(path)
    return path


def new_side_result_path(spark: SparkSession, label: str) -> str:
    """Allocate a unique path for a query's side result, which is excluded from cleanup.

    The path is under ``spark.crosspaths.sideResultsDir``, or the checkpoint directory if unset.
    """
    parent = spark.conf.get(SIDE_RESULTS_DIR_KEY, None) or _get_checkpoint_dir(spark)
    return filesystem.allocate_folder_path(parent, f"{_RESULT}-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    DataFrames built inside the block must be written or collected before it ends.
    """
    _scopes.stack.append([])
    try:
        yield
    finally:
        for path in _scopes.stack.pop():
            filesystem.discard(spark, path)


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Eagerly write ``rows`` to scratch and read them back, in the ``reader`` session if given."""
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete ``materialize`` results early. Anything derived from them must already be written."""
    for df in materialized_dfs:
        filesystem.discard(df.sparkSession, _table_paths.pop(df))


def materialize_with_metrics(
    rows: DataFrame, label: str, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in totals.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, label, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]
