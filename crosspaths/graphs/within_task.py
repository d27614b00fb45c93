"""Sequential graph algorithms that run inside a task, on one bounded graph partition at a time.

This module has no dependencies on the rest of the library and is pickled by value to the executors.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def greedy_choices(tile: pa.Table) -> pa.Table:
    """Run greedy set cover on the elements of one tile and return the selected sets.

    ``tile`` has one row per ``set_id`` and ``element``, with the element's ``weight`` and the set's
    ``gain`` and ``n_elements`` across all tiles. A set's gain in other tiles is treated as fixed.
    Each selected set is returned with ``n_votes``, the number of its elements in this tile.
    """
    element_idx = (
        tile["element"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    uncovered = np.zeros(len(tile), np.int64)
    uncovered[element_idx] = tile["weight"].to_numpy()
    set_ranks = pc.rank(tile["set_id"], tiebreaker="dense").to_numpy().astype(np.int64)
    sort_order = np.argsort(set_ranks)
    starts = np.flatnonzero(np.diff(set_ranks[sort_order], prepend=0))
    members = np.split(element_idx[sort_order], starts[1:])
    sets = tile.take(sort_order[starts])

    gains = sets["gain"].to_pylist()
    external_gains = [
        gain - uncovered[elements].sum() for gain, elements in zip(gains, members)
    ]
    heap = sorted((-gain, i) for i, gain in enumerate(gains))
    selected = []
    while heap:
        neg_gain, i = heapq.heappop(heap)
        local_gain = uncovered[members[i]].sum()
        if local_gain and local_gain + external_gains[i] < -neg_gain:
            heapq.heappush(heap, (-int(local_gain + external_gains[i]), i))
        elif local_gain:
            uncovered[members[i]] = 0
            selected.append(i)
    n_votes = pa.array([len(members[i]) for i in selected], pa.int64())
    return (
        sets.select(["set_id", "n_elements"])
        .take(selected)
        .append_column("n_votes", n_votes)
    )


def peel(block: pa.Table) -> pa.Table:
    """Run k-core peeling on a block and return the nodes whose ``core`` is below their ``bound``.

    ``block`` has one row per ``node`` and ``neighbour`` within the block. External edges are
    aggregated: a row with a null neighbour represents ``n_links`` edges to nodes with the same
    ``far_bound``. Each level removes the external neighbours that have reached their bound, along
    with every node whose remaining degree is too low.
    """
    nodes = block["node"].combine_chunks().dictionary_encode()
    node_idx = nodes.indices.to_numpy()
    n_nodes = len(nodes.dictionary)
    n_links = block["n_links"].to_numpy()
    bound = np.zeros(n_nodes, np.int64)
    bound[node_idx] = block["bound"].to_numpy()
    degree = np.bincount(node_idx, n_links).astype(np.int64)

    neighbour_idx = (
        pc.index_in(block["neighbour"], nodes.dictionary).fill_null(-1).to_numpy()
    )
    internal = np.flatnonzero(neighbour_idx >= 0)
    external = np.flatnonzero(neighbour_idx < 0)
    internal = internal[np.argsort(neighbour_idx[internal])]
    offsets = np.searchsorted(neighbour_idx[internal], np.arange(n_nodes + 1))
    adjacency = pa.LargeListArray.from_arrays(offsets, node_idx[internal])
    external_bound = block["far_bound"].fill_null(0).to_numpy()
    external = external[np.argsort(external_bound[external])]
    external_levels = external_bound[external]

    core = np.full(n_nodes, -1)
    remaining = np.arange(n_nodes)
    while len(remaining):
        level = min(
            [
                np.minimum(degree[remaining], bound[remaining]).min(),
                *external_levels[:1],
            ]
        )
        n_removed = np.searchsorted(external_levels, level, "right")
        np.subtract.at(
            degree, node_idx[external[:n_removed]], n_links[external[:n_removed]]
        )
        external = external[n_removed:]
        external_levels = external_levels[n_removed:]
        frontier = remaining[np.minimum(degree[remaining], bound[remaining]) <= level]
        while len(frontier):
            core[frontier] = level
            affected = adjacency.take(frontier).flatten().to_numpy()
            np.subtract.at(degree, affected, 1)
            frontier = np.unique(
                affected[(degree[affected] <= level) & (core[affected] < 0)]
            )
        remaining = remaining[core[remaining] < 0]
    return pa.table({"node": nodes.dictionary, "core": core}).filter(core < bound)
