"""Document-level text metrics for quality rules, as native column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crosspaths.llm.columns import WORD_PATTERN, let

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Text:
    """A non-null text and its words. ``text[measure]`` reuses precomputed values from ``known``."""

    raw: Column
    words: Column
    known: Mapping[Measure, Column] = field(default_factory=dict)

    def __getitem__(self, measure: Measure) -> Column:
        return (
            self.known[measure] if measure in self.known else measure(self).cast("long")
        )


Measure = Callable[[Text], Column]


def n_words(text: Text) -> Column:
    """Count words, defined as runs of characters other than ASCII whitespace."""
    return size(text.words)


def n_distinct_words(text: Text) -> Column:
    """Count distinct words, without normalizing case or punctuation."""
    return size(array_distinct(text.words))


def word_chars(text: Text) -> Column:
    """Count the code points in all words."""
    return F.length(array_join(text.words, ""))


def n_symbols(text: Text) -> Column:
    """Count characters that are typical of markup and spam rather than prose."""
    return regexp_count(text.raw, lit("[#*$%&|<>]"))


def n_capitals(text: Text) -> Column:
    """Count uppercase letters in any script."""
    return regexp_count(text.raw, lit(r"\p{Lu}"))


def n_lettered_words(text: Text) -> Column:
    """Count words with at least one letter."""
    return regexp_count(text.raw, lit(rf"\p{{L}}(?:{WORD_PATTERN})?"))


def n_stuttered_words(text: Text) -> Column:
    """Count words that equal the previous word."""
    return size(F.filter(text.words, lambda word, i: word == get(text.words, i - 1)))


def n_lines(text: Text) -> Column:
    """Count non-blank lines."""
    return size(_split_nonblank_lines(text))


def n_dup_lines(text: Text) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(
        _split_nonblank_lines(text),
        lambda lines: size(lines) - size(array_distinct(lines)),
    )


def n_repeat_words(text: Text) -> Column:
    """Count words covered by any repeated 8-gram, including its first occurrence.

    Most texts have no repeated n-gram, which a fast path detects from all hashes being distinct.
    Otherwise the n-grams are sorted and compared exactly, so a hash collision costs time but never
    changes the count.
    """
    n_ngrams = size(text.words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(text.words, start, REPEAT_WINDOW)

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    repeated_starts = let(sort_array(ngrams), _find_duplicate_window_starts)
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _split_nonblank_lines(text: Text) -> Column:
    return F.filter(split(text.raw, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _find_duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = get(windows, i - 1)
        next_window = get(windows, i + 1)
        return window["words"].isin(prev_window["words"], next_window["words"])

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows, clipping each at the next window's start."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
