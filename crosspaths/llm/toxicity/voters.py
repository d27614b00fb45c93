"""Lexicon and regex labeling functions (LFs): cheap, noisy heuristics for detecting toxicity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc

from crosspaths.llm.toxicity.stems import StemmedTexts

# Common English abusive terms, by category. A trailing asterisk matches any suffix.
LEXICONS = {
    "insults": "cretin* dimwit* dumbass* halfwit* idiot* imbecil* moron* nitwit* stupid*",
    "name_calling": "clown jerk loser losers lowlife* scum scumbag* vermin",
    "contempt": "despicable disgusting pathetic repulsive trash vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit* fuck* shit shitty wanker*",
}

# Patterns for common abusive phrases, in RE2 syntax.
PATTERNS = {
    "personal_attack": (
        r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? "
        r"(?:idiot|moron|loser|clown|scum|trash|stupid|dumb|ugly|pathetic|worthless|disgusting)"
    ),
    "threat": r"(?i)\b(?:kill|hurt|strangle|stab) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "masked_abuse": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[i1]d[1!][o0]t|m0r[o0]n|stup[1!]d)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!{2,}",
}
_COURTESY_PATTERN = (
    r"(?i)\b(?:thank you|thanks for|please let|kind regards|sincerely)\b"
)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes toxic (or clean, if not ``toxic``) when it ``fires``, and otherwise abstains."""

    name: str
    toxic: bool
    fires: Callable[[StemmedTexts], np.ndarray]


def built_in_lexicons() -> dict[str, list[str]]:
    """Parse ``LEXICONS`` into a list of stems per category."""
    return {
        name: [
            term[:-1] if term.endswith("*") else f"{term} " for term in terms.split()
        ]
        for name, terms in LEXICONS.items()
    }


def all_stems(lexicons: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the sorted, distinct stems across all lexicons."""
    return sorted({stem for stems in lexicons.values() for stem in stems})


def build_labeling_functions(
    lexicons: Mapping[str, Sequence[str]],
) -> list[LabelingFunction]:
    """Build one LF per lexicon and per pattern, plus LFs for abuse frequency and courtesy."""
    abuse_stems = all_stems(lexicons)
    return [
        *(
            LabelingFunction(name, True, partial(_contains_stems, stems))
            for name, stems in lexicons.items()
        ),
        *(
            LabelingFunction(name, True, partial(_matches_pattern, pattern))
            for name, pattern in PATTERNS.items()
        ),
        LabelingFunction(
            "repeated_abuse", True, lambda texts: texts.count(abuse_stems) >= 2
        ),
        LabelingFunction(
            "dense_abuse",
            True,
            lambda texts: 200 * texts.count(abuse_stems) > texts.n_words,
        ),
        LabelingFunction(
            "no_abuse", False, lambda texts: texts.count(abuse_stems) == 0
        ),
        LabelingFunction(
            "courtesy", False, partial(_matches_pattern, _COURTESY_PATTERN)
        ),
    ]


def compute_vote_masks(
    texts: StemmedTexts, lfs: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return a bitmask per text, where bit n is set if the n-th labeling function fired."""
    return sum(lf.fires(texts).astype(np.int64) << i for i, lf in enumerate(lfs))


def _contains_stems(stems: Sequence[str], texts: StemmedTexts) -> np.ndarray:
    return texts.count(stems) > 0


def _matches_pattern(pattern: str, texts: StemmedTexts) -> np.ndarray:
    return pc.match_substring_regex(texts.texts, pattern).to_numpy(zero_copy_only=False)
