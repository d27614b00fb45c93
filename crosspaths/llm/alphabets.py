"""Alphabets: code point ranges of letters or digits that are interchangeable in a pseudonym."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

# Pin Unicode 3.2.0, which ships with every Python version, so upgrades cannot change pseudonyms.
from unicodedata import ucd_3_2_0 as unicode

Alphabets = tuple[range, ...]


def _build_code_point_ranges(*bounds: str) -> Alphabets:
    return tuple(range(ord(first), ord(last) + 1) for first, last in bounds)


ASCII = _build_code_point_ranges("09", "az", "AZ")
HEXADECIMAL = _build_code_point_ranges("09", "af", "AF")


@cache
def all_scripts() -> Alphabets:
    """Return the contiguous ranges of 16-bit letters and digits, split by script and case.

    The upper and lower case of a letter have the same index in ranges of equal length. Where the
    cases alternate in the code table, each range has a step of 2.
    """
    range_groups = defaultdict(list)
    for code_point, character in enumerate(map(chr, range(1 << 16))):
        if (category := unicode.category(character)) not in ("Ll", "Lu", "Lo", "Nd"):
            continue
        case_offset = _get_case_offset(character)
        ranges = range_groups[unicode.name(character).split()[0], category, case_offset]
        step = 2 if abs(case_offset) == 1 else 1
        first = (
            ranges.pop().start
            if ranges and ranges[-1][-1] + step == code_point
            else code_point
        )
        ranges.append(range(first, code_point + 1, step))
    return tuple(r for ranges in range_groups.values() for r in ranges if len(r) > 1)


def _get_case_offset(character: str) -> int:
    swapped = character.swapcase()
    is_pair = (
        len(swapped) == 1
        and swapped.swapcase() == character
        and unicode.category(swapped) != "Cn"
    )
    return ord(swapped) - ord(character) if is_pair else 0
