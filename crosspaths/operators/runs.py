"""Pack a timeline's events into array rows (runs), so a join on IDs matches them in bulk.

A timeline may have any number of runs, each unordered and of bounded length. This module has no
dependencies on the rest of the library and is pickled by value with the tasks sent to executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNS_SCHEMA = (
    "station_id string, person_id string, times array<bigint>, kinds array<int>"
)

MAX_RUN_LENGTH = 512

_BYTES_PER_CHUNK = 48 << 20

_ID_COLUMNS = ["station_id", "person_id"]


def as_runs(events: DataFrame) -> DataFrame:
    """Pack events into ``RUNS_SCHEMA`` rows within each partition, without a shuffle."""
    typed_events = events.select(
        *_ID_COLUMNS, col("ts").cast("bigint"), col("kind").cast("int")
    )
    return typed_events.mapInArrow(_pack_runs_by_chunk, RUNS_SCHEMA)


def events_in(runs: DataFrame) -> DataFrame:
    """Explode runs back into individual events, preserving duplicates."""
    exploded = runs.select(
        *_ID_COLUMNS, "kinds", posexplode("times").alias("place", "ts")
    )
    return exploded.select(
        "station_id", "ts", get("kinds", "place").alias("kind"), "person_id"
    )


def _pack_runs_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_bytes = [], 0
    for batch in filter(len, batches):
        chunk.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_CHUNK:
            yield _pack_batch_runs(pa.concat_batches(chunk))
            chunk, n_bytes = [], 0
    if chunk:
        yield _pack_batch_runs(pa.concat_batches(chunk))


def _pack_batch_runs(events: pa.RecordBatch) -> pa.RecordBatch:
    station_codes, person_codes = (
        events[name].dictionary_encode("encode").indices.to_numpy()
        for name in _ID_COLUMNS
    )
    timeline_keys = station_codes.astype(np.int64) << 32 | person_codes
    sort_indices = np.argsort(timeline_keys)
    is_run_start = np.diff(timeline_keys[sort_indices], prepend=-1) != 0
    is_run_start[::MAX_RUN_LENGTH] = True
    run_starts = np.flatnonzero(is_run_start)
    offsets = np.append(run_starts, len(sort_indices)).astype(np.int32)
    id_arrays = events.select(_ID_COLUMNS).take(sort_indices[run_starts]).columns
    list_arrays = [
        pa.ListArray.from_arrays(offsets, events[name].take(sort_indices))
        for name in ("ts", "kind")
    ]
    return pa.record_batch([*id_arrays, *list_arrays], [*_ID_COLUMNS, "times", "kinds"])
