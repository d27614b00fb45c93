"""Quality rules, applied as a short-circuit cascade in the order that pays best.

A document is kept if no rule rejects it, so the order never changes a verdict. It changes the
cost: a rule is evaluated only for the documents that all earlier rules let through. Each rule is
therefore timed on a sample, and the rules are ordered by rejections per unit of time.

Everything is one projection without a shuffle, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    java_method,
    lit,
    sqrt,
    struct,
    when,
)

from crosspaths.llm import text_measures as m
from crosspaths.llm.columns import let, null_to_empty, words
from crosspaths.llm.text_measures import Measure, Text


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text. A null condition does not reject."""

    name: str
    rejects: Callable[[Text], Column]


TOO_SHORT = Rule("too_short", lambda t: t[m.n_words] < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages", lambda t: 100 * t[m.n_repeat_words] > 30 * t[m.n_words]
)

DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("repeated_lines", lambda t: 2 * t[m.n_dup_lines] > t[m.n_lines]),
    Rule("stuttering", lambda t: 4 * t[m.n_stuttered_words] > t[m.n_words]),
    # The vocabulary of prose grows at least as fast as the square root of its length.
    Rule("tiny_vocabulary", lambda t: t[m.n_distinct_words] < 2 * sqrt(t[m.n_words])),
    Rule("many_symbols", lambda t: 4 * t[m.n_symbols] > t[m.n_words]),
    Rule("mostly_capitals", lambda t: 2 * t[m.n_capitals] > t[m.word_chars]),
    Rule("few_letters", lambda t: 10 * t[m.n_lettered_words] < 6 * t[m.n_words]),
    Rule("short_words", lambda t: 2 * t[m.word_chars] < 5 * t[m.n_words]),
    Rule("long_words", lambda t: t[m.word_chars] > 15 * t[m.n_words]),
)


@dataclass(frozen=True)
class Estimate:
    """A rule's cost per sampled document, and the share it rejected of those that reached it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def tune_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 1_000
) -> list[Rule]:
    """The rules in their best order, judged on a uniform sample of about ``sample_rows`` texts.

    Sampling scans ``docs``. An order tuned on a part of a corpus is valid for all of it.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction=fraction, seed=0)
    return [estimate.rule for estimate in estimate_rules(sample, rules)]


def estimate_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[Estimate]:
    """Time every rule on every text of ``sample``, and order them by rejection per cost.

    Rules overlap, so each is credited only with the documents that the rules before it let through.
    Those that reject nothing more come last, cheapest first. Ties, and an empty sample, keep the
    given order.
    """
    outcomes = _profile_rules(sample, rules).collect() if rules else []
    n_sampled = max(sum(row["n_docs"] for row in outcomes), 1)
    costs = {
        at: max(sum(row["nanoseconds"][at] for row in outcomes), 1) / n_sampled
        for at in range(len(rules))
    }
    estimates = []
    while costs:
        n_left = max(sum(row["n_docs"] for row in outcomes), 1)
        shares = {
            at: sum(row["n_docs"] for row in outcomes if row["rejects"][at]) / n_left
            for at in costs
        }
        best = max(costs, key=lambda at: (shares[at] / costs[at], -costs[at]))
        estimates.append(Estimate(rules[best], costs.pop(best), shares[best]))
        outcomes = [row for row in outcomes if not row["rejects"][best]]
    return estimates


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule to object) and a column per reported measure.

    Reported measures are worked out once for every row, and the rules reuse them. A null text is
    an empty one, every text is read to its end, and repeated rows are judged one by one. Other
    columns are passed on, except that the new ones replace any of the same name. An empty table
    gives no rows.
    """

    def verdict(text: Text, measured: Column) -> Column:
        known = {measure: measured[at] for at, measure in enumerate(report)}
        objection = _first_rejection_reason(Text(text.raw, text.words, known), cascade)
        return let(
            objection,
            lambda rule: struct(
                *(value.alias(measure.__name__) for measure, value in known.items()),
                rule.alias("rejected_by"),
                rule.isNull().alias("kept"),
            ),
        )

    def judged(text: Text) -> Column:
        measures = array(*(text[measure] for measure in report))
        return let(measures, lambda measured: verdict(text, measured))

    added = [*(measure.__name__ for measure in report), "rejected_by", "kept"]
    return docs.drop(*added).select("*", inline(array(_apply_to_text(judged))))


def filter_by_quality(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """The rows that no rule rejects, unchanged; see ``judge_quality`` for odd input."""
    return docs.filter(
        _apply_to_text(lambda text: _first_rejection_reason(text, cascade)).isNull()
    )


def _apply_to_text(body: Callable[[Text], Column]) -> Column:
    """Evaluate ``body`` on the column ``text``, splitting it into words only once."""
    return let(words("text"), lambda split: body(Text(null_to_empty("text"), split)))


def _first_rejection_reason(text: Text, cascade: Sequence[Rule]) -> Column:
    objections = (when(rule.rejects(text), rule.name) for rule in cascade)
    return coalesce(*objections, lit(None).cast("string"))


def _profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per combination of verdicts, the number of texts and each rule's time on them."""

    def clock() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trial(rule: Rule, text: Text) -> Column:
        # The fields of a struct are evaluated in order.
        rejects = coalesce(rule.rejects(text), lit(False))
        return struct(
            clock().alias("began"), rejects.alias("rejects"), clock().alias("ended")
        )

    trials = col("trials")
    times = (
        F.sum(trials[at]["ended"] - trials[at]["began"]) for at in range(len(rules))
    )
    return (
        sample.select(
            _apply_to_text(lambda text: array(*(trial(rule, text) for rule in rules)))
        )
        .toDF("trials")
        .groupBy(trials["rejects"].alias("rejects"))
        .agg(count("*").alias("n_docs"), array(*times).alias("nanoseconds"))
    )
