"""Word stem and regex features used by the labeling functions and the classifier.

A stem is the first three to eight characters of a lowercased word, or the whole word followed by
a space. So ``"idiot"`` also matches "idiots" and "idiotic", while ``"scum "`` matches only "scum".
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosspaths.llm.batches import EncodedWords, to_binary_array, flatten_values

PREFIX_LENGTHS = range(3, 9)

# A feature reaches full strength once it makes up this fraction of a text's words.
_SATURATION_THRESHOLD = 0.01

_OUTER_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—·"
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


class FeatureMatches(NamedTuple):
    """A sparse text-by-feature matrix of match counts and strengths, in COO format."""

    text_no: np.ndarray
    cue_no: np.ndarray
    count: np.ndarray
    strength: np.ndarray


class StemmedTexts:
    """The stems extracted from a batch of texts. Texts must be non-null."""

    def __init__(self, texts: pa.Array) -> None:
        content, offsets = flatten_values(texts)
        words = EncodedWords.of(
            to_binary_array(_PUNCTUATION_TO_SPACE[content], offsets).view(pa.string())
        )
        normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _OUTER_PUNCTUATION)
        lengths = pc.utf8_length(normalized)
        prefixes = (
            pc.if_else(
                pc.greater_equal(lengths, n),
                pc.utf8_slice_codeunits(normalized, 0, n),
                None,
            )
            for n in PREFIX_LENGTHS
        )
        stem_variants = [pc.binary_join_element_wise(normalized, "", " "), *prefixes]
        encoded = pa.concat_arrays(stem_variants).dictionary_encode()

        self.texts = texts
        self.n_words = words.lengths
        self.stems = encoded.dictionary
        stem_indices = encoded.indices.fill_null(-1).to_numpy()
        self._stems_of_word = stem_indices.reshape(len(stem_variants), len(normalized))
        self._word_no = words.codes
        self._text_no = words.text_numbers()

    def hits(self, target_stems: Sequence[str] | None = None) -> FeatureMatches:
        """Return matches for all stems, or for ``target_stems`` indexed by position in that list."""
        if target_stems is None:
            stem_indices = self._stems_of_word
            n_stems = len(self.stems)
        else:
            positions = (
                pc.index_in(self.stems, pa.array(target_stems, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            stem_indices = np.append(positions, -1)[self._stems_of_word]
            n_stems = len(target_stems)
        has_match = (stem_indices >= 0).any(axis=0)[self._word_no]
        feature_indices = stem_indices[:, self._word_no[has_match]]
        flat_indices = (self._text_no[has_match] * n_stems + feature_indices)[
            feature_indices >= 0
        ]
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return self._weighed(*np.divmod(flat_indices, max(n_stems, 1)), counts)

    def matches(self, pattern: str, feature_idx: int) -> FeatureMatches:
        """Return matches for an RE2 pattern, recorded under the given feature index."""
        counts = (
            pc.count_substring_regex(self.texts, pattern).to_numpy().astype(np.int64)
        )
        text_indices = np.flatnonzero(counts)
        return self._weighed(
            text_indices, np.full(len(text_indices), feature_idx), counts[text_indices]
        )

    def count(self, target_stems: Sequence[str]) -> np.ndarray:
        """Count the total occurrences of ``target_stems`` in each text."""
        matches = self.hits(target_stems)
        return np.bincount(matches.text_no, matches.count, len(self.texts))

    def _weighed(
        self, text_indices: np.ndarray, feature_indices: np.ndarray, counts: np.ndarray
    ) -> FeatureMatches:
        saturation_counts = self.n_words[text_indices] * _SATURATION_THRESHOLD
        return FeatureMatches(
            text_indices,
            feature_indices,
            counts,
            counts / np.maximum(saturation_counts, counts),
        )


@dataclass(frozen=True)
class TextFeatures:
    """Stem and regex features, indexed consecutively with stems first."""

    stems: Sequence[str]
    patterns: Sequence[str] = ()

    def find(self, texts: StemmedTexts) -> FeatureMatches:
        """Return all feature matches in ``texts``."""
        indexed_patterns = enumerate(self.patterns, len(self.stems))
        matches = [
            texts.hits(self.stems),
            *(texts.matches(pattern, i) for i, pattern in indexed_patterns),
        ]
        return FeatureMatches(*map(np.concatenate, zip(*matches)))
