"""Word n-gram sets, MinHash LSH banding, and exact pairwise set intersection sizes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crosspaths.llm.batches import (
    EncodedWords,
    concat_ranges,
    lengths_to_offsets,
    mix64,
)

_NGRAMS_AT_ONCE, _COLUMNS_AT_ONCE = 512, 4_096


@dataclass(frozen=True)
class LshBanding:
    """LSH banding: sets are candidates if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``.

        More rows per band give fewer false positives but require more bands, so this picks the
        largest row count that fits within ``max_hashes``.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one bucket hash per band for a set of n-gram hashes, or none for an empty set."""
        if not len(ngrams):
            return np.empty(0, np.int64)
        permutations, band_weights = self._multipliers
        odd_hashes = ngrams.astype(np.uint32)[:, None] | np.uint32(1)
        chunks = (
            odd_hashes[i : i + _NGRAMS_AT_ONCE]
            for i in range(0, len(odd_hashes), _NGRAMS_AT_ONCE)
        )
        signature = np.min(
            [(chunk * permutations).min(axis=0) for chunk in chunks], axis=0
        )
        return (
            (signature * band_weights)
            .reshape(self.bands, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        seeds = np.arange(1, 2 * self.bands * self.rows + 1, dtype=np.uint64)
        permutations, band_weights = np.split(mix64(mix64(seeds)) | np.uint64(1), 2)
        return permutations.astype(np.uint32), band_weights


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings, including the target recall for pairs at the threshold."""

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    @property
    def banding(self) -> LshBanding:
        """The band and row counts that achieve the target recall."""
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def compute_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lowercased word n-grams.

    Texts must be non-null. A text with fewer than ``n`` words yields a single n-gram of all its
    words, and a text with no words yields an empty set.
    """
    words = EncodedWords.of(texts)
    tokens = pc.utf8_lower(words.vocabulary).cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
    )

    # Zero-pad between texts so that a short text's n-gram does not extend into the next text.
    offsets = lengths_to_offsets(words.lengths + n)
    padded_hashes = np.zeros(offsets[-1] + n, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.lengths)] = word_hashes[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n):
        hashes = mix64(hashes + padded_hashes[shift : shift + len(hashes)])

    counts = np.maximum(words.lengths - (n - 1), words.lengths > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and ``right``.

    Computed as a product of two incidence matrices, restricted to elements present on both sides.
    """
    sides = [_build_incidence_pairs(sets) for sets in (left, right)]
    common = np.intersect1d(
        *(_sorted_unique(elements) for _, elements in sides), assume_unique=True
    )
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_AT_ONCE):
        columns = common[start : start + _COLUMNS_AT_ONCE]
        product = (
            _build_incidence_matrix(*sides[0], columns, len(left))
            @ _build_incidence_matrix(*sides[1], columns, len(right)).T
        )
        intersection_sizes += product.astype(np.int64)
    return intersection_sizes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _build_incidence_pairs(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and elements, sorted by element."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    return (
        np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order],
        elements[order],
    )


def _build_incidence_matrix(
    set_ids: np.ndarray, elements: np.ndarray, columns: np.ndarray, n_sets: int
) -> np.ndarray:
    span = slice(
        elements.searchsorted(columns[0]), elements.searchsorted(columns[-1], "right")
    )
    column_ids = np.searchsorted(columns, elements[span])
    mask = columns[column_ids] == elements[span]
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_ids[span][mask], column_ids[mask]] = 1
    return matrix
