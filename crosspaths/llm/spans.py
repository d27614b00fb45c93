"""Column expressions to find overlapping regex matches, resolve overlaps and replace spans.

A span is a struct of its pattern's ``rank``, its ``start`` and ``end`` byte offsets, and the matched
``value``. Running time is roughly linear in the length of the text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    call_function,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from crosspaths.llm.columns import let, null_to_empty

# Maximum lookbehind, and maximum lookahead past an earlier pattern's match, in characters.
_LOOK_BACK, _LOOK_AHEAD = 2, 64


def find_all_matches(
    text: Column, patterns: Sequence[str], lookbehind: str, lookahead: str
) -> Column:
    """Return a span for each pattern's match at each position, sorted by start.

    ``lookbehind`` and ``lookahead`` are assertions that must hold around every match. A combined
    regex finds the candidate positions, and the individual patterns are tried only at those.
    """
    any_pattern = "|".join(patterns)
    candidate_regex = (
        f"{lookbehind}(?=((?:{any_pattern}){lookahead}(?s:.{{0,{_LOOK_AHEAD}}})))"
    )
    # Pad the text because split ignores a zero-width match at the start.
    padded = concat(lit(" "), text)

    def match_at(start: Column, context: Column) -> Column:
        def build_span(value: Column, rank: Column) -> Column:
            end = start + octet_length(value)
            return struct(
                rank.alias("rank"),
                start.alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        anchored = (
            f"(?s)^.{{{_LOOK_BACK}}}({pattern}){lookahead}" for pattern in patterns
        )
        spans = transform(
            array(*(regexp_extract(context, regex, 1) for regex in anchored)),
            build_span,
        )
        return F.filter(spans, lambda span: span["value"] != "")

    def match_at_splits(segments: Column) -> Column:
        def build_context(suffix: Column, i: Column) -> Column:
            return concat(
                lpad(F.right(segments[i], lit(_LOOK_BACK)), _LOOK_BACK, " "), suffix
            )

        def extract_spans(ends: Column) -> Column:
            contexts = transform(
                regexp_extract_all(padded, lit(candidate_regex), 1), build_context
            )
            return flatten(
                transform(contexts, lambda context, i: match_at(ends[i] - 1, context))
            )

        lengths = transform(segments, lambda segment: octet_length(segment))
        matches = let(_prefix_scan(lengths, operator.add), extract_spans)
        return when(size(segments) > 1, matches).otherwise(array())

    return let(split(padded, candidate_regex), match_at_splits)


def remove_overlaps(spans: Column) -> Column:
    """Greedily select non-overlapping spans in ascending order of rank, then start.

    Both ``spans`` and the result are sorted by start. Each overlap group is resolved independently.
    """

    def add_if_disjoint(acc: Column, span: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["start"] < span["end"]) & (span["start"] < other["end"])

        return when(exists(acc, overlaps), acc).otherwise(concat(acc, array(span)))

    def resolve_group(group: Column) -> Column:
        selected = aggregate(sort_array(group), F.slice(group, 1, 0), add_if_disjoint)
        return array_sort(selected, lambda left, right: left["start"] - right["start"])

    return flatten(transform(let(spans, _group_overlapping_spans), resolve_group))


def replace_spans(text: Column, spans: Column, replacements: Column) -> Column:
    """Replace the n-th span with the n-th replacement. ``spans`` must be sorted and disjoint."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(octet_length(text_bytes)))
        return zip_with(
            starts, ends, lambda start, end: substr(text_bytes, start + 1, end - start)
        )

    return _interleave(
        let(text.cast("binary"), extract_gaps).cast("array<string>"), replacements
    )


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    return _interleave(split(text, pattern), replacements)


def _interleave(gaps: Column, values: Column) -> Column:
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat(gap, null_to_empty(value))), ""
    )


def _group_overlapping_spans(spans: Column) -> Column:
    """Group sorted spans, starting a new group at each span that overlaps no earlier one."""

    def find_group_starts(max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when(span["start"] >= coalesce(get(max_ends, i - 1), lit(0)), i)

        return F.filter(transform(spans, mark_group_start), lambda i: i.isNotNull())

    def split_groups(group_starts: Column) -> Column:
        def slice_group(start: Column, i: Column) -> Column:
            stop = coalesce(get(group_starts, i + 1), size(spans))
            return F.slice(spans, start + 1, stop - start)

        return transform(group_starts, slice_group)

    return let(
        let(_prefix_scan(spans["end"], greatest), find_group_starts), split_groups
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_previous(value: Column, i: Column) -> Column:
            previous = get(acc, i - call_function("shiftleft", lit(1), exponent))
            return coalesce(combine(previous, value), value)

        return transform(acc, combine_with_previous)

    return aggregate(
        sequence(lit(0), length(F.bin(size(values))) - 1), values, scan_step
    )
