"""Pruned top-k inner product scan over a single tile of queries and candidates.

The pruning bounds follow Teflioudi et al., "LEMP" (2015), and Li et al., "FEXIPRO" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_FLOOR = np.iinfo(np.int64).min

# Bounds are raised by this fraction of the product of the norms, well above floating-point error.
SLACK = 1e-9

_QUERIES_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 2_048
_VALUES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Vectors:
    """Integer vectors, with ``sketches`` whose inner products are upper bounds on the exact scores.

    A sketch holds the coordinates along the leading singular vectors, the residual norm and a slack
    term, in that order. By Cauchy-Schwarz, the residuals contribute at most the product of their
    norms.
    """

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, rotation: np.ndarray, n_leading: int) -> Vectors:
        """Load vectors from ``rows(vec_id, vector, norm)`` and compute their sketches."""
        values = to_padded_matrix(rows["vector"], len(rotation))
        norms = rows["norm"].to_numpy()
        rotated = values @ rotation
        residual_norms = np.linalg.norm(rotated[:, n_leading:], axis=1)
        sketches = np.column_stack(
            [rotated[:, :n_leading], residual_norms, SLACK**0.5 * norms]
        )
        return cls(rows["vec_id"].to_numpy(), values, norms, sketches)

    def __getitem__(self, rows: slice) -> Vectors:
        return Vectors(
            self.ids[rows], self.values[rows], self.norms[rows], self.sketches[rows]
        )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def find_top_k_matches(
    queries: Vectors,
    thresholds: np.ndarray,
    candidates: Vectors,
    k: int,
    skip_own_id: bool,
) -> np.ndarray:
    """Return each query's top ``k`` candidates that score at or above its threshold.

    ``candidates`` must be sorted by descending norm. The three rows of the result hold query ids,
    candidate ids and scores.
    """
    batches = (
        slice(i, i + _QUERIES_AT_ONCE)
        for i in range(0, len(thresholds), _QUERIES_AT_ONCE)
    )
    matches = [
        _scan(queries[b], thresholds[b].copy(), candidates, k, skip_own_id)
        for b in batches
    ]
    return np.hstack([np.empty((3, 0), np.int64), *matches])


def _scan(
    queries: Vectors,
    thresholds: np.ndarray,
    candidates: Vectors,
    k: int,
    skip_own_id: bool,
) -> np.ndarray:
    top_k = np.empty((3, 0), np.int64)
    start = 0
    batch_size = min(2 * k, _CANDIDATES_AT_ONCE)
    while start < len(candidates.ids):
        batch = candidates[start : start + batch_size]
        # The first candidate in this batch has the largest norm of all remaining candidates.
        active_queries = np.flatnonzero(
            queries.norms * batch.norms[0] * (1 + SLACK) >= thresholds
        )
        if not active_queries.size:
            break
        upper_bounds = queries.sketches[active_queries] @ batch.sketches.T
        rows, columns = np.nonzero(upper_bounds >= thresholds[active_queries, None])
        rows = active_queries[rows]
        scores = _exact_scores(queries.values, rows, batch.values, columns)
        is_match = scores >= thresholds[rows]
        if skip_own_id:
            is_match &= queries.ids[rows] != batch.ids[columns]

        top_k = np.hstack(
            [top_k, np.stack([rows, batch.ids[columns], scores])[:, is_match]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
        start = start + batch_size
        batch_size = min(2 * batch_size, _CANDIDATES_AT_ONCE)
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = _VALUES_AT_ONCE // queries.shape[1]
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], candidates[columns[batch]]
        )
    return scores
