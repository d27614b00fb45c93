"""A frequent-pattern tree (FP-tree) for summing a function over co-occurring item pairs.

Rows with a common prefix share a path (Han, Pei and Yin, "Mining Frequent Patterns without
Candidate Generation", 2000). An item pair corresponds to a node and one of its ancestors, so it is
evaluated once for all rows sharing that path and weighted by the node's multiplicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PatternTree:
    """An FP-tree stored as parallel node arrays in depth-first order. Roots have ``parent`` -1."""

    item: np.ndarray
    parent: np.ndarray
    multiplicity: np.ndarray

    @classmethod
    def of_rows(
        cls, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ) -> PatternTree:
        """Build a tree from non-empty rows concatenated in ``items``, one numeric vector per item.

        Each row shares nodes for its common prefix with the previous row. Sorted rows therefore
        produce the smallest tree, but the sums are the same in any order.
        """
        indices = np.arange(len(items))
        row_starts = np.cumsum(lengths) - lengths
        depth = indices - np.repeat(row_starts, lengths)
        prev_row_length = np.repeat(np.append(0, lengths[:-1]), lengths)
        differs = (depth >= prev_row_length) | (
            items != items[indices - prev_row_length]
        ).any(axis=1)
        n_differences = np.cumsum(differs)
        is_new_node = n_differences > np.repeat(
            (n_differences - differs)[row_starts], lengths
        )

        # An item in a shared prefix reuses the most recently created node at its depth.
        depth_order = np.argsort(depth, kind="stable")
        first_item_indices = depth_order[
            np.maximum.accumulate(indices * is_new_node[depth_order])
        ]
        node_ids = np.empty(len(items), np.int64)
        node_ids[depth_order] = (np.cumsum(is_new_node) - 1)[first_item_indices]

        multiplicity = np.zeros(is_new_node.sum(), np.int64)
        np.add.at(multiplicity, node_ids, np.repeat(multiplicities, lengths))
        parent = np.where(depth > 0, node_ids[indices - 1], -1)
        return cls(items[is_new_node], parent[is_new_node], multiplicity)

    def with_ancestors(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned ``(nodes, ancestors)`` arrays, moving up the tree one level at a time."""
        ancestors = self.parent[nodes]
        while (has_ancestor := ancestors >= 0).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parent[ancestors]
