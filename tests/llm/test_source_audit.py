"""Test the source audit against a dense reference and its pattern tree against enumerated pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crosspaths.llm import queries, source_audit, term_counts
from crosspaths.llm.pattern_tree import PatternTree
from crosspaths.llm.source_audit import SourceAudit
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import bag, make_df


def extract_terms(text):
    matches = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in matches]


def chi_square_term(p, q):
    return (p - q) ** 2 // (p + q)


def smoothed_frequencies(counts, vocab):
    total = sum(counts[term] + 2 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}


def rank_items(group_key, scores):
    ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (*group_key, item, scores[item], rank)
        for rank, item in enumerate(ranked, start=1)
    ]


def reference_audit(rows, min_docs, top):
    """Rank source pairs and terms using dense per-source frequencies of all retained terms."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in ((*row, None, None)[:4] for row in rows):
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    pairs, terms = [], []
    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        baseline = smoothed_frequencies(sum(sources.values(), Counter()), vocab)
        freqs = {
            source: smoothed_frequencies(sources[source], vocab) for source in sources
        }
        for source, p in freqs.items():
            others = freqs.keys() - {source}
            divergences = {
                other: sum(
                    chi_square_term(p[term], freqs[other][term]) for term in vocab
                )
                for other in others
            }
            overrepresented = [
                term
                for term in vocab
                if sources[source][term] and p[term] > baseline[term]
            ]
            term_scores = {
                term: chi_square_term(p[term], baseline[term])
                for term in overrepresented
            }
            pairs += rank_items((lang, source), divergences)
            terms += rank_items((lang, source), term_scores)[:top]
    return pairs, terms


ROWS_STRATEGY = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=5), min_size=1, max_size=12
)


@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS_STRATEGY, in_order=st.booleans())
def test_pattern_tree_preserves_pair_counts(rows, in_order):
    rows = sorted(rows) if in_order else rows
    weights = np.arange(1, len(rows) + 1)
    lengths = np.array([len(row) for row in rows])

    tree = PatternTree.of_rows(np.concatenate(rows)[:, None], lengths, weights)

    actual, expected = Counter(), Counter()
    for ancestor_level in tree.with_ancestors(np.arange(len(tree.parent))):
        for node, ancestor in zip(*ancestor_level):
            actual[tree.item[ancestor, 0], tree.item[node, 0]] += tree.multiplicity[
                node
            ]
    for row, weight in zip(rows, weights):
        expected.update(list(combinations(row, 2)) * weight)
    prefixes = {tuple(row[: n + 1]) for row in rows for n in range(len(row))}
    assert actual == expected
    assert len(tree.parent) == len(prefixes) or not in_order


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_audit_matches_dense_reference_on_edge_case_rows(request, session):
    rng = random.Random(4)
    words = [
        *"abcdefghijklmnop",
        "The",
        "THE",
        "É",
        "é",
        "ｚ",
        "😀",
        "a\xa0b",
        "x1y",
        "it's",
        "[_]",
    ]
    sources = ["hot"] * 6 + [
        None,
        "",
        "a",
        "b",
        "ｚ",
        "😀",
        *(f"small {n}" for n in range(9)),
    ]
    rows = make_edge_case_rows()
    for doc_id in range(400):
        text = " ".join(rng.choices(words[rng.randrange(12) :], k=rng.randrange(9)))
        rows.append(
            (doc_id, text, rng.choice(["en", "en", "de", None]), rng.choice(sources))
        )
    rows += [
        (1, "a b c", "en", "twin 1"),
        (1, "a b c", "en", "twin 2"),
        (2, "12", "en", "mute"),
    ]
    rows += [(3, "rare", "no terms", "a"), (4, "words", "no terms", "b")]
    rows += [(5, "a b", "one source", "a")] * 3
    docs = with_conflicting_columns(
        make_documents_df(request.getfixturevalue(session), rows)
    )

    audit = SourceAudit(docs.selectExpr("*", "1 AS term", "2 AS share"), min_docs=3)

    pairs, terms = reference_audit(rows, min_docs=3, top=4)
    assert bag(audit.pair_divergences()) == bag(pairs)
    assert bag(audit.telling_terms(4)) == bag(terms)
    assert {("no terms", "a", "b", 0), ("en", "twin 1", "twin 2", 0)} <= {
        row[:4] for row in pairs
    }


def test_large_term_counts_do_not_overflow(spark, monkeypatch):
    counts = {"a": Counter(the=7 * 10**14, of=11), "b": Counter(the=3, of=10**15)}
    total = counts["a"] + counts["b"]
    rows = [
        ("en", source, term, n, total[term])
        for source in counts
        for term, n in counts[source].items()
    ]
    schema = "lang string, source string, term string, count long, lang_count long"
    monkeypatch.setattr(
        source_audit, "count_terms", lambda *_: make_df(spark, rows, schema)
    )

    actual = SourceAudit(make_documents_df(spark, [])).pair_divergences().first()

    p, q = (
        smoothed_frequencies(source_counts, total) for source_counts in counts.values()
    )
    assert actual["divergence"] == sum(
        chi_square_term(p[term], q[term]) for term in total
    )


def test_low_memory_limits_do_not_change_totals(monkeypatch):
    rng = random.Random(5)
    term_rows = sorted(
        [
            (group, rng.randint(9, 11), 1 + group)
            for group in sorted(rng.sample(range(7), 4))
        ]
        for _ in range(60)
    )
    item_type = pa.struct(
        dict.fromkeys(["group_no", "share", "unused_share"], pa.int64())
    )
    rows = pa.record_batch(
        {"row": pa.array(term_rows, pa.list_(item_type)), "multiplicity": [2] * 60}
    )
    texts = pa.record_batch(
        {"lang": ["en"] * 2, "source": ["a", "b"], "text": ["x y x", "y"]}
    )

    def compute_totals():
        totals = Counter()
        for batch in source_audit._sum_corrections([rows]):
            for *pair, correction in zip(*batch.to_pydict().values()):
                totals[tuple(pair)] += correction
        for batch in term_counts._count_terms_in_partition([texts] * 3):
            for *key, count, n_docs in zip(*batch.to_pydict().values()):
                totals.update({(*key, "count"): count, (*key, "n_docs"): n_docs})
        return totals

    expected = compute_totals()
    monkeypatch.setattr(source_audit, "_PAIRS_AT_ONCE", 15)
    monkeypatch.setattr(term_counts, "_COUNTS_IN_MEMORY", 4)

    assert compute_totals() == expected


def test_empty_table_returns_empty_results(spark):
    audit = SourceAudit(make_documents_df(spark, []))

    assert audit.pair_divergences().isEmpty() and audit.telling_terms().isEmpty()


def test_source_divergences_match_reference_sql(spark, medium_sample):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_sample}/documents.parquet'"
        )
        expected = connection.sql(queries.SOURCE_DIVERGENCES_SQL).fetchall()

    actual = queries.source_divergences(spark, medium_sample)

    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert bag(actual) == bag(expected)
    assert {row[2] for row in expected} == {"pair", "term"}
