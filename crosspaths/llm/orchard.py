"""Exact nearest-neighbour search in a codebook using sorted neighbour lists.

By the triangle inequality, an entry can be pruned if its distance to the current best entry is
more than twice the query point's (Orchard, "A fast nearest-neighbor search algorithm", 1991). The
search uses integer arithmetic, so rounding cannot affect tie-breaking or end it prematurely.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class NearestMatches(NamedTuple):
    """The nearest ``entry``, squared distance and number of entries visited for each point."""

    entry: np.ndarray
    error: np.ndarray
    n_visited: np.ndarray


class OrchardIndex:
    """A codebook index that stores each entry's neighbours sorted by ascending distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = entries
        pairwise_sq_distances = np.array(
            [_squared_distances(entries, entry) for entry in entries]
        )
        # Visit a neighbour only if the error is at least 1/4 of the entries' squared distance.
        error_thresholds = -(-pairwise_sq_distances // 4)
        # Each entry sorts last in its own list, as a sentinel that terminates the search.
        np.fill_diagonal(error_thresholds, np.iinfo(np.int64).max)
        self._neighbours = np.argsort(error_thresholds, axis=1, kind="stable")
        self._least_errors = np.take_along_axis(
            error_thresholds, self._neighbours, axis=1
        )

    def nearest(self, points: np.ndarray) -> NearestMatches:
        """Return the nearest entry for each point, breaking ties by lowest index.

        The search is vectorized over points. It scans the best entry's unvisited neighbours,
        restarts from any better entry it finds, and stops once the remaining ones can be pruned.
        """
        active = np.arange(len(points))
        best = self._first_guess(points)
        error = _squared_distances(points, self._entries[best])
        cursor = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self._entries)), bool)
        visited[active, best] = True
        while len(active):
            active = active[
                self._least_errors[best[active], cursor[active]] <= error[active]
            ]
            candidates = self._neighbours[best[active], cursor[active]]
            cursor[active] += 1

            is_new = ~visited[active, candidates]
            point, entry = active[is_new], candidates[is_new]
            visited[point, entry] = True
            distance = _squared_distances(points[point], self._entries[entry])
            is_better = (distance < error[point]) | (
                (distance == error[point]) & (entry < best[point])
            )
            improved = point[is_better]
            best[improved], error[improved], cursor[improved] = (
                entry[is_better],
                distance[is_better],
                0,
            )
        return NearestMatches(best, error, visited.sum(axis=1))

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest entry along the codebook's highest-variance axis."""
        axis = self._entries.var(axis=0).argmax()
        order = np.argsort(self._entries[:, axis], kind="stable")
        sorted_coords = self._entries[order, axis]
        return order[
            np.searchsorted(sorted_coords[:-1] + sorted_coords[1:], 2 * points[:, axis])
        ]


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)
