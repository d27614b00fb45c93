"""Mine abusive stems from labeled texts by greedy selection with a holdout-based cutoff.

A stem's gain is the toxic texts it newly covers minus the clean texts it matches. This skips rare
words that merely appear in a heavily duplicated toxic text. In a large vocabulary, some words still
cover a few texts by chance. To avoid overfitting, selection is first run with a fifth of the texts
held out, and the holdout set determines the gain at which to stop.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import replace

import numpy as np

from crosspaths.llm.batches import lengths_to_offsets
from crosspaths.llm.toxicity.samples import MIN_STRENGTH, Evidence, Sample
from crosspaths.llm.toxicity.stems import PREFIX_LENGTHS, TextFeatures

# Fraction of a toxic text's weight that remains uncovered after a full-strength stem match.
_RESIDUAL_FACTOR = 0.25

# The weakest stems are pruned only if they cause more than this many net holdout errors.
_TOLERATED_ERRORS = 2


def mine_stems(sample: Sample) -> list[str]:
    """Return all stems above the gain cutoff, best first. No stem is a prefix of another."""
    # Avoid leakage: clean holdout texts must not filter out the stems they are meant to validate.
    candidate_sample = replace(
        sample, texts=sample.texts.filter("label > 0 OR NOT is_witness")
    )
    stems = candidate_sample.telling_stems()
    evidence = sample.collect(TextFeatures(stems))

    train_gains = dict(
        _select_stems_greedily(sample, stems, evidence, ~evidence.is_witness)
    )
    gain_cutoff = _find_gain_cutoff(train_gains, len(stems), evidence)
    selected = _select_stems_greedily(
        sample, stems, evidence, np.ones(len(evidence.labels), bool)
    )
    return [stems[stem_idx] for stem_idx, gain in selected if gain > gain_cutoff]


def _select_stems_greedily(
    sample: Sample, stems: list[str], evidence: Evidence, train_mask: np.ndarray
) -> Iterator[tuple[int, float]]:
    """Yield the index and gain of each stem selected on the training texts, by descending gain.

    Gains can only decrease, so they are recomputed lazily when a stem reaches the top of the heap.
    """
    matches = evidence.hits
    uncovered = evidence.labels * train_mask
    clean_weights = (1 - evidence.labels) * train_mask
    class_strengths = (
        np.bincount(
            matches.cue_no, matches.strength * weights[matches.text_no], len(stems)
        )
        for weights in (uncovered, clean_weights)
    )
    heap = [
        (-np.inf, stem_idx)
        for stem_idx in np.flatnonzero(sample.is_telling(*class_strengths))
    ]
    order_by_stem = np.argsort(matches.cue_no, kind="stable")
    offsets = lengths_to_offsets(np.bincount(matches.cue_no, minlength=len(stems)))
    selected_stems, selected_prefixes = set(), set()
    while heap:
        neg_gain_bound, stem_idx = heapq.heappop(heap)
        stem, match_indices = (
            stems[stem_idx],
            order_by_stem[offsets[stem_idx] : offsets[stem_idx + 1]],
        )
        text_indices = matches.text_no[match_indices]
        strength = matches.strength[match_indices]
        gain = strength @ (uncovered[text_indices] - clean_weights[text_indices])
        prefixes = {stem[:length] for length in PREFIX_LENGTHS}
        if (
            gain < MIN_STRENGTH
            or stem in selected_prefixes
            or prefixes & selected_stems
        ):
            continue
        if gain < -neg_gain_bound:
            heapq.heappush(heap, (-gain, stem_idx))
            continue
        yield stem_idx, gain
        selected_stems.add(stem)
        selected_prefixes |= prefixes
        uncovered[text_indices] *= _RESIDUAL_FACTOR**strength


def _find_gain_cutoff(
    gains: dict[int, float], n_stems: int, evidence: Evidence
) -> float:
    """Return the gain at or below which stems increase holdout error, or 0 if none need pruning."""
    matches = evidence.hits
    ranks = np.full(n_stems, len(gains))
    ranks[list(gains)] = np.arange(len(gains))
    first_match_rank = np.full(len(evidence.labels), len(gains))
    np.minimum.at(first_match_rank, matches.text_no, ranks[matches.cue_no])
    net_errors = np.bincount(
        first_match_rank,
        (1 - 2 * evidence.labels) * evidence.is_witness,
        len(gains) + 1,
    )
    tail_errors = np.cumsum(net_errors[:-1][::-1])
    if tail_errors.max(initial=0) <= _TOLERATED_ERRORS:
        return 0.0
    return list(gains.values())[-1 - tail_errors.argmax()]
