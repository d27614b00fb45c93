"""Compress integer vectors to one byte per subvector using product quantization.

Each vector is split into contiguous, equal-width subvectors, and each subvector is replaced by the
index of the nearest centroid in its subspace's codebook. Codebooks are trained on all vectors with
Lloyd's algorithm. Each iteration is one scan in which every task computes partial sums per
centroid, so only those sums are shuffled. Integer sums are exact, so the result is independent of
row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, forall, size

from crosspaths.llm.batches import (
    Batches,
    to_binary_array,
    flatten_values,
    map_column,
    lengths_to_offsets,
    prepare_workers,
)
from crosspaths.llm.orchard import OrchardIndex
from crosspaths.sources.scratch import materialize_with_metrics, release

# A centroid index must fit in one byte, which caps the codebooks at the size of this many vectors.
MAX_ENTRIES = 256


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape ``(n_parts, n_entries, width)``."""

    entries: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a ``(part, entry, components)`` DataFrame to store alongside the codes."""
        indices = np.ndindex(self.entries.shape[:2])
        rows = [
            (part, entry, self.entries[part, entry].tolist()) for part, entry in indices
        ]
        return spark.createDataFrame(
            rows, "part int, entry int, components array<long>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Codebooks:
        """Load codebooks from a DataFrame produced by ``to_table``."""
        rows = sorted(table.select("part", "entry", "components").collect())
        if not rows:
            return cls(np.zeros((1, 0, 1), np.int64))
        last_part, last_entry, _ = rows[-1]
        components = np.array([row["components"] for row in rows], np.int64)
        return cls(components.reshape(last_part + 1, last_entry + 1, -1))


def train_codebooks(
    vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, n_rounds: int = 6
) -> Codebooks:
    """Train codebooks on all the integer vectors in ``vectors(vec_id, vector)``.

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties
    broken by vector. Fewer than ``n_entries`` vectors produce fewer centroids, and empty input
    produces none. Each iteration updates every centroid to the floored mean of its assigned
    subvectors. Distance ties go to the lower index, and centroids of empty clusters are unchanged.

    Vectors that are null or contain a null are excluded. Short and empty vectors are zero-padded to
    the maximum dimension, then all are padded to a multiple of ``n_parts``. Duplicate rows each
    count, and extra columns are ignored. Raises an error if squared components could overflow
    64 bits.
    """
    if not (n_parts >= 1 and 1 <= n_entries <= MAX_ENTRIES):
        raise ValueError(
            f"a code needs at least one part, and 1 to {MAX_ENTRIES} entries for each"
        )
    prepare_workers(vectors.sparkSession)
    valid_vectors, metrics = materialize_with_metrics(
        vectors.filter(_is_complete()).select("vec_id", "vector"),
        "vectors",
        n_dimensions=F.max(size("vector")),
    )
    width = math.ceil((metrics["n_dimensions"] or 1) / n_parts)
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .toArrow()
    )
    centroids = _split_subvectors(seeds["vector"].combine_chunks(), n_parts, width)
    for _ in range(n_rounds if len(seeds) else 0):
        centroids = _update_centroids(valid_vectors.select("vector"), centroids)
    release(valid_vectors)
    return Codebooks(centroids)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace ``vector`` with its ``code``, squared ``error`` and ``n_visited``, without a shuffle.

    The code has one byte per subvector, and ``n_visited`` counts the distance computations needed
    to find it. Rows whose vector is null or contains a null are dropped. Short vectors are
    zero-padded, and vectors with more dimensions than the codebooks raise an error. Ties go to the
    lower index. Duplicate rows are preserved, as are all other columns unless their names collide
    with an output column.
    """
    n_parts, n_entries, width = codebooks.entries.shape
    indexes = [OrchardIndex(centroids) for centroids in codebooks.entries if n_entries]

    def encode(column: pa.Array) -> list[pa.Array]:
        if not indexes:
            raise ValueError("these codebooks were trained on no vectors")
        matches = map(
            OrchardIndex.nearest, indexes, _split_subvectors(column, n_parts, width)
        )
        centroid_ids, errors, n_visited = (
            np.stack(values, axis=1) for values in zip(*matches)
        )
        codes = to_binary_array(
            centroid_ids.astype(np.uint8).ravel(), np.arange(len(column) + 1) * n_parts
        )
        return [codes, pa.array(errors.sum(axis=1)), pa.array(n_visited.sum(axis=1))]

    output_schema = "code binary, error long, n_visited long"
    return map_column(vectors.filter(_is_complete()), "vector", encode, output_schema)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace ``code`` with the reconstructed ``vector``. Rows with a null code are dropped.

    A code that is empty, has the wrong length or references an unknown centroid decodes to null.
    Duplicate rows and other columns are preserved, except for an existing ``vector`` column.
    """
    centroids = codebooks.entries
    n_parts, n_entries, width = centroids.shape

    def decode(column: pa.Array) -> list[pa.Array]:
        code_bytes, code_offsets = flatten_values(column)
        centroid_ids = np.pad(code_bytes, (0, n_parts))[
            code_offsets[:-1, None] + np.arange(n_parts)
        ]
        is_valid = (np.diff(code_offsets) == n_parts) & (centroid_ids < n_entries).all(
            axis=1
        )
        subvectors = centroids[np.arange(n_parts), centroid_ids[is_valid]]
        offsets = lengths_to_offsets(is_valid * n_parts * width)
        return [
            pa.ListArray.from_arrays(
                offsets, subvectors.ravel(), mask=pa.array(~is_valid)
            )
        ]

    return map_column(
        codes.filter(col("code").isNotNull()), "code", decode, "vector array<long>"
    )


def _is_complete() -> Column:
    return forall("vector", lambda component: component.isNotNull())


def _split_subvectors(vectors: pa.Array, n_parts: int, width: int) -> np.ndarray:
    """Split vectors into zero-padded subvectors, with shape ``(n_parts, len(vectors), width)``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > n_parts * width:
        raise ValueError(f"the codebooks cover only {n_parts * width} dimensions")
    padded = np.zeros((len(vectors), n_parts * width), np.int64)
    padded[np.arange(n_parts * width) < lengths[:, None]] = vectors.flatten().to_numpy()
    subvectors = np.ascontiguousarray(
        padded.reshape(len(vectors), n_parts, width).swapaxes(0, 1)
    )
    if (
        np.square(subvectors, dtype=float).sum(axis=2).max(initial=0) * n_parts
        > 2.0**60
    ):
        raise ValueError(
            "the components are too large for exact distances; scale them down"
        )
    return subvectors


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""
    n_parts, n_entries, width = centroids.shape
    # Per centroid: the component-wise sums of its assigned subvectors, followed by their count.
    shape = (n_parts, n_entries, width + 1)

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        indexes = [OrchardIndex(codebook) for codebook in centroids]
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for index, subvectors, subspace_sums in zip(
                indexes, _split_subvectors(batch["vector"], n_parts, width), sums
            ):
                with_counts = np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1)
                np.add.at(subspace_sums, index.nearest(subvectors).entry, with_counts)
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "subtotal": sums.flat[cells]})

    subtotals = vectors.mapInArrow(
        compute_partial_sums, "cell long, subtotal long"
    ).groupBy("cell")
    totals = np.zeros(shape, object)
    for cell, total in subtotals.agg(
        F.sum(col("subtotal").cast("decimal(28, 0)"))
    ).collect():
        totals.flat[cell] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
