"""Candidate pair verification between two blocks of a similarity join, within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crosspaths.llm.families import TILE_KEYS
from crosspaths.llm.minhash import (
    SimilarityConfig,
    compute_ngram_sets,
    compute_intersection_sizes,
)


class Links(NamedTuple):
    """A batch of links: the tile row indices of both endpoints, and their Jaccard similarity."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def find_links_in_tile(
    tile: pa.Table, config: SimilarityConfig, chunk_size: int
) -> Iterator[Links]:
    """Yield the pairs between the tile's blocks that meet the similarity threshold.

    Documents stored as set differences are compared in chunks of up to ``chunk_size`` rows.
    """
    block_ids = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(block_ids == tile[key][0].as_py()) for key in TILE_KEYS
    )
    if not (len(low_rows) and len(high_rows)):
        return
    if tile["text"].null_count:
        submatrices = _iter_similarity_blocks(tile, low_rows, high_rows, chunk_size)
    else:
        submatrices = [
            (
                low_rows,
                high_rows,
                _compute_text_similarities(
                    tile, low_rows, high_rows, config.ngram_words
                ),
            )
        ]
    for left, right, jaccard in submatrices:
        is_link = jaccard >= config.threshold
        rows, columns = np.nonzero(
            np.triu(is_link, 1) if left[0] == right[0] else is_link
        )
        yield Links(left[rows], right[columns], jaccard[rows, columns])


def list_links(tile: pa.Table, links: Iterable[Links]) -> pa.Table:
    """Return the links as an edge list of document ids: ``(one, other, jaccard)``."""
    empty = Links(np.empty(0, int), np.empty(0, int), np.empty(0))
    left, right, jaccard = map(np.concatenate, zip(empty, *links))
    ids = tile["doc_id"]
    return pa.table(
        {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}
    )


def summarize_links(tile: pa.Table, links: Iterable[Links]) -> pa.Table:
    """Return each linked ``node`` with its linked document count and tile-local component ``root``."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_linked = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, _ in links:
        np.add.at(n_linked, left, copies[right])
        np.add.at(n_linked, right, copies[left])
        while (roots[left] != roots[right]).any():
            endpoint_roots = np.stack([roots[left], roots[right]])
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    summary = pa.table(
        {"node": nodes, "root": min_node_ids[roots], "n_linked": n_linked}
    )
    return summary.filter(n_linked > 0)


def _compute_text_similarities(
    tile: pa.Table, low_rows: np.ndarray, high_rows: np.ndarray, ngram_words: int
) -> np.ndarray:
    """Return the Jaccard similarity of each pair that shares a bucket, and 0 for all other pairs."""
    ngrams = compute_ngram_sets(tile["text"].combine_chunks(), ngram_words)
    sizes = np.array([len(ngram_set) for ngram_set in ngrams])
    n_common, n_buckets = (
        compute_intersection_sizes(
            [sets[i] for i in low_rows], [sets[i] for i in high_rows]
        )
        for sets in (ngrams, tile["buckets"].to_numpy())
    )
    return (
        (n_buckets > 0)
        * n_common
        / (np.add.outer(sizes[low_rows], sizes[high_rows]) - n_common)
    )


def _iter_similarity_blocks(
    tile: pa.Table, low_rows: np.ndarray, high_rows: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each pair of row chunks with its pairwise Jaccard similarity matrix."""
    differences = tile["difference"].to_numpy()
    sizes = tile["n_ngrams"].to_numpy()
    n_differences = np.array([len(diff) for diff in differences])
    low_chunks, high_chunks = (
        np.array_split(rows, -(-len(rows) // chunk_size))
        for rows in (low_rows, high_rows)
    )
    chunk_pairs = (
        combinations_with_replacement(low_chunks, 2)
        if low_rows[0] == high_rows[0]
        else product(low_chunks, high_chunks)
    )
    for left, right in chunk_pairs:
        n_common = compute_intersection_sizes(
            list(differences[left]), list(differences[right])
        )
        n_symmetric_diff = (
            np.add.outer(n_differences[left], n_differences[right]) - 2 * n_common
        )
        size_sums = np.add.outer(sizes[left], sizes[right])
        yield left, right, (size_sums - n_symmetric_diff) / (
            size_sums + n_symmetric_diff
        )
