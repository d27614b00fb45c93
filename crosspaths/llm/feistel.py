"""Keyed, format-preserving permutations of numbers and alphanumeric strings, as column expressions.

Both are alternating Feistel networks with modular addition (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", 2002). Each round adds a keyed SHA-256 hash of one half to the other
half. Rounds are invertible, so distinct inputs never collide.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat_ws,
    conv,
    decode,
    from_json,
    get,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from crosspaths.llm.alphabets import ASCII, Alphabets
from crosspaths.llm.columns import let
from crosspaths.llm.spans import replace_matches

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{Nd}]"
_ALPHABET_SCHEMA = "struct<first: int, last: int, step: int, size: int>"

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class Cipher:
    """A family of permutations keyed by a single secret."""

    key: str = field(repr=False)

    @classmethod
    def from_secret(cls, secret: str) -> Cipher:
        """Create a cipher from a non-empty secret."""
        if not secret:
            raise ValueError("pseudonyms need a secret")
        return cls(hashlib.sha256(secret.encode()).hexdigest())

    def tweaked(self, tweak: str) -> Cipher:
        """Derive an independent cipher for one kind of value (domain separation)."""
        return Cipher.from_secret(f"{self.key}|{tweak}")

    def permute_number(
        self, number: Column, high: Column | int, low: Column | int
    ) -> Column:
        """Map ``number`` through a keyed permutation of the range 0 to ``high * low - 1``."""

        def apply_round(value: Column, round_idx: Column) -> Column:
            upper = call_function("div", value, lit(low))
            lower = value % low
            new_upper = (upper + self._hash(round_idx, lower)) % high
            new_lower = (lower + self._hash(round_idx, upper)) % low
            return when(round_idx % 2 == 0, new_upper * low + lower).otherwise(
                upper * low + new_lower
            )

        return aggregate(_round_indices(), number.cast("long"), apply_round)

    def permute_characters(self, text: Column, alphabets: Alphabets = ASCII) -> Column:
        """Encrypt text of any length, keeping each letter and digit within its alphabet.

        All other characters are unchanged. Punctuation and case do not affect the permutation, so
        differently formatted versions of a value get the same pseudonym, each in its own format.
        """

        def permute(locations: Column) -> Column:
            def apply_round(ranks: Column, round_idx: Column) -> Column:
                def shift_rank(
                    rank: Column, i: Column, other_half_hash: Column
                ) -> Column:
                    size = locations[i]["alphabet"]["size"]
                    shifted = (rank + self._hash(round_idx, i, other_half_hash)) % size
                    return when(i % 2 == round_idx % 2, shifted).otherwise(rank)

                fixed_half = F.filter(ranks, lambda _, i: i % 2 != round_idx % 2)
                return let(
                    sha2(array_join(fixed_half.cast("array<string>"), ","), 256),
                    lambda digest: transform(
                        ranks, lambda rank, i: shift_rank(rank, i, digest)
                    ),
                )

            permuted_ranks = aggregate(_round_indices(), locations["rank"], apply_round)
            return zip_with(locations["alphabet"], permuted_ranks, _character_at_rank)

        characters = regexp_extract_all(text, lit(_ALPHANUMERIC_PATTERN), 0)
        code_points = transform(characters, lambda character: F.ascii(character))
        permuted = let(
            transform(code_points, lambda cp: _locate_code_point(cp, alphabets)),
            permute,
        )
        replacements = zip_with(
            permuted, characters, lambda new, old: coalesce(new, old)
        )
        return replace_matches(text, _ALPHANUMERIC_PATTERN, replacements)

    def _hash(self, *parts: Column) -> Column:
        message = concat_ws(
            "|", lit(self.key), *(part.cast("string") for part in parts)
        )
        return conv(substring(sha2(message, 256), 1, 15), 16, 10).cast("long")


def _round_indices() -> Column:
    return sequence(lit(0), lit(_NUM_ROUNDS - 1))


def _locate_code_point(code_point: Column, alphabets: Alphabets) -> Column:
    """Look up a code point's ``alphabet`` and ``rank``, falling back to a singleton alphabet."""

    def find_alphabet(ranges: list[range]) -> Column:
        def contains_code_point(alphabet: Column) -> Column:
            is_aligned = (code_point - alphabet["first"]) % alphabet["step"] == 0
            return code_point.between(alphabet["first"], alphabet["last"]) & is_aligned

        rows = [dict(first=r[0], last=r[-1], step=r.step, size=len(r)) for r in ranges]
        candidates = from_json(lit(json.dumps(rows)), f"array<{_ALPHABET_SCHEMA}>")
        return get(F.filter(candidates, contains_code_point), 0)

    def with_rank(alphabet: Column) -> Column:
        rank = call_function("div", code_point - alphabet["first"], alphabet["step"])
        return struct(alphabet.alias("alphabet"), rank.alias("rank"))

    # Most characters are ASCII, so check those ranges first to avoid scanning all other scripts.
    ascii_ranges, other_ranges = (
        [r for r in alphabets if (r[0] < 128) == is_ascii] for is_ascii in (True, False)
    )
    singleton = struct(code_point, code_point, lit(1), lit(1)).cast(_ALPHABET_SCHEMA)
    return let(
        coalesce(
            *(
                find_alphabet(ranges)
                for ranges in (ascii_ranges, other_ranges)
                if ranges
            ),
            singleton,
        ),
        with_rank,
    )


def _character_at_rank(alphabet: Column, rank: Column) -> Column:
    """Return the character at ``rank`` in ``alphabet``, or null for a singleton alphabet."""
    hex_code = lpad(F.hex(alphabet["first"] + rank * alphabet["step"]), 4, "0")
    return when(alphabet["size"] > 1, decode(unhex(hex_code), "UTF-16BE"))
