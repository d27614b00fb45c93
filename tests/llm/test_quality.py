"""Test text metrics against a reference, and the rule cascade's ordering and short-circuiting."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, col, length, repeat, sha2

from crosspaths.llm import text_measures as m
from crosspaths.llm.quality import (
    DEFAULT_RULES,
    Rule,
    estimate_rules,
    evaluate_quality,
    filter_by_quality,
    tune_cascade,
)
from tests.llm.corpora import (
    make_documents_df,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag

REPORT_METRICS = [m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words]

# Synthetic low-quality texts, each keyed by the first rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(19, 1),
    "repeated_passages": " ".join(
        [generate_text(30, 2), generate_text(50, 3), generate_text(30, 2)]
    ),
    "repeated_lines": "\n".join(
        random.Random(0).choices(split_words(generate_text(30, 4)), k=90)
    ),
    "stuttering": " ".join(
        f"{word} {word}" for word in split_words(generate_text(40, 5))
    ),
    "tiny_vocabulary": " ".join(
        random.Random(0).choices(split_words(generate_text(15, 6)), k=200)
    ),
    "many_symbols": generate_text(60, 7).replace(" ", "### "),
    "mostly_capitals": generate_text(60, 8, "aeéöbdñk").upper(),
    "few_letters": " ".join(str(1_000 + 7 * i) for i in range(60)),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "ijklmnop"),
    "long_words": " ".join(word * 5 for word in split_words(generate_text(40, 9))),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "b\r\n",
        "😀\x0b",
        "\n \n",
        "<|>\xa0",
        "\u2028 ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 10)], k=n)) for n in range(150)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        generate_text(5_000, 1) + " " + generate_text(5_000, 1),
    ]
    rows = enumerate_texts(texts) + make_edge_case_rows()

    evaluated_df = evaluate_quality(
        make_documents_df(spark, rows), DEFAULT_RULES, REPORT_METRICS
    )

    metrics_df = evaluated_df.select(
        "doc_id", *(metric.__name__ for metric in REPORT_METRICS)
    )
    assert bag(metrics_df) == bag(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_its_low_quality_text_and_keeps_clean_text(spark):
    clean_texts = [
        generate_text(20, 1),
        generate_text(300, 2).title(),
        generate_text(100, 3) + " 50% of $20 & more",
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            enumerate_texts([*LOW_QUALITY_TEXTS.values(), *clean_texts, None, ""]),
        )
    )

    results = evaluate_quality(docs, DEFAULT_RULES).orderBy("doc_id").collect()

    assert [row["rejected_by"] for row in results] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        None,
        *["too_short"] * 2,
    ]
    assert all(row["kept"] is (row["rejected_by"] is None) for row in results)
    assert {row["n_words"] for row in results} == {"extra n_words"}


def test_filter_is_independent_of_rule_order_and_preserves_valid_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, enumerate_texts(LOW_QUALITY_TEXTS.values()) + make_edge_case_rows()
        )
    )
    valid_df = docs.filter(
        (length("text") > 10) & ~col("text").isin(*LOW_QUALITY_TEXTS.values())
    )

    for cascade in (tune_cascade(docs), DEFAULT_RULES[::-1]):
        assert bag(filter_by_quality(docs, cascade)) == bag(valid_df)


def test_cascade_short_circuits_after_first_rejection(spark):
    assertion_rule = Rule(
        "tripwire", lambda text: assert_true(text[m.n_words] >= 20).isNotNull()
    )
    docs = make_documents_df(spark, enumerate_texts(["short", generate_text(30, 1)]))

    assert filter_by_quality(docs, [DEFAULT_RULES[0], assertion_rule]).count() == 1


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_prefix_predicate(letter, cost_factor=0):
        def rejects(text):
            return (
                sha2(repeat(text.raw, cost_factor), 512) != ""
            ) & text.raw.startswith(letter)

        return rejects

    rules = [
        Rule("useless", make_prefix_predicate("z")),
        Rule("echo", make_prefix_predicate("a", 10_000)),
        Rule("slow", make_prefix_predicate("b", 10_000)),
        Rule("quick", make_prefix_predicate("a")),
    ]
    sample = make_documents_df(
        spark,
        enumerate_texts(letter + generate_text(50, 1) for letter in "aaabbbbbcc" * 2),
        1,
    )

    estimates = estimate_rules(sample, rules)

    assert [estimate.rule.name for estimate in estimates] == [
        "quick",
        "slow",
        "useless",
        "echo",
    ]
    assert [estimate.rejected_share for estimate in estimates] == [3 / 10, 5 / 7, 0, 0]


def test_empty_sample_preserves_rule_order(spark):
    assert tune_cascade(make_documents_df(spark, [])) == list(DEFAULT_RULES)
