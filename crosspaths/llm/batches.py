"""Utilities for processing Arrow batches in size-bounded blocks inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import crosspaths
from crosspaths.llm.columns import row_struct

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def prepare_workers(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` and default Arrow batches to ``BLOCK_BYTES``.

    Workers import the library from the same path as the driver. This works on a single machine or
    a shared file system; otherwise, ship it with ``--py-files``. A batch size already configured
    on the session is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES)
    root = str(Path(crosspaths.__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in blocks of about ``max_bytes``. Text columns must be non-null."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, iter_blocks(batches, max_bytes)), schema
    )


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], list[pa.Array]],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to ``input_col`` per batch, replacing it with the ``result_schema`` columns.

    Other columns pass through unchanged, unless a result column of the same name overwrites them.
    """
    prepare_workers(df.sparkSession)
    fields = StructType.fromDDL(result_schema)
    passthrough_df = df.drop(input_col, *fields.names)
    packed_df = df.select(row_struct(passthrough_df).alias("_others"), input_col)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch[0], *func(batch[1])], ["_others", *fields.names])

    schema = StructType([packed_df.schema[0], *fields])
    mapped_df = packed_df.mapInArrow(
        lambda batches: map(process_batch, batches), schema
    )
    return mapped_df.select("_others.*", *fields.names)


def iter_blocks(
    batches: Batches, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even blocks of about ``max_bytes``.

    Only string and binary columns count towards the size. Workers are reused across tasks, so
    unused memory is released to the OS after each block.
    """
    for batch in batches:
        var_width_cols = (
            column for column in batch.columns if column.type in _VARIABLE_WIDTH_TYPES
        )
        sizes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64)
            for column in var_width_cols
        )
        n_blocks = max(round(sizes.sum() / max_bytes), 1)
        for row_slice in iter_bounded_slices(sizes, sizes.sum() / n_blocks):
            yield batch[row_slice]
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that each sum to at most ``limit`` or contain a single element."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_values(
    strings: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, ...]:
    """Return non-null string or binary data as a flat ``dtype`` array and its row offsets."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row offsets. Inverse of ``flatten_values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class EncodedWords:
    """The flattened words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), np.diff(offsets))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
