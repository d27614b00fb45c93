"""Test the n-gram Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from crosspaths.llm.jaccard_join import JaccardJoin
from crosspaths.llm.minhash import LshBanding, SimilarityConfig
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag


def ngrams(text, n=5):
    words = split_words(text and text.lower())
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[i : i + n]) for i in starts)


def brute_force_similar_pairs(rows):
    sets = [ngrams(text) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 5 * overlap >= 4 * (
            union := len(sets[i]) + len(sets[j]) - overlap
        ):
            yield i, j, overlap / union


def brute_force_classes(rows):
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right, _ in brute_force_similar_pairs(rows):
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        for i in (merged := components[left] | components[right]):
            components[i] = merged
    for (doc_id, _), component, degree in zip(rows, components, degrees):
        ids = [rows[i][0] for i in component if rows[i][0] is not None]
        yield doc_id, min(ids, default=None), len(component), degree


def make_corpus():
    """Build a skewed corpus with exact and near duplicates, an edit chain and a shared passage."""
    template = generate_text(150, "family")
    passage = generate_text(90, "passage")
    chain = [generate_text(200, "chain")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    threshold_words = split_words(generate_text(14, "edge"))
    return enumerate_texts(
        [
            *(replace_random_words(template, i % 5, i) for i in range(80)),
            *[generate_text(60, "hot")] * 70,
            *chain,
            *(f"{passage} {generate_text(12 + i, i)}" for i in range(30)),
            *(" ".join(threshold_words[:n]) for n in (14, 12, 11)),
            *(
                "Two words",
                "two\nWORDS ",
                "two words more",
                replace_random_words(generate_text(30_000, "long"), 200, 1),
            ),
        ]
    )


@pytest.mark.parametrize("block_docs", [1_024, 12])
def test_classes_and_link_counts_match_brute_force(cluster_like, block_docs):
    rows = make_corpus() + make_edge_case_rows() + [(None, generate_text(60, "hot"))]
    docs = with_conflicting_columns(make_documents_df(cluster_like, rows))

    assert bag(JaccardJoin(docs, block_docs=block_docs).classes()) == bag(
        brute_force_classes(rows)
    )


def test_pairs_and_representatives_cover_all_similar_pairs(spark):
    rows, first_id_by_ngrams = make_corpus(), {}
    representative_by_id = {
        doc_id: first_id_by_ngrams.setdefault(ngrams(text), doc_id)
        for doc_id, text in rows
    }
    representative_ids = set(first_id_by_ngrams.values())

    join = JaccardJoin(make_documents_df(spark, rows), block_docs=20)

    assert dict(join.representatives().collect()) == representative_by_id
    assert bag(join.pairs()) == bag(
        pair
        for pair in brute_force_similar_pairs(rows)
        if set(pair[:2]) <= representative_ids
    )


def test_deduplication_keeps_first_document_per_class_with_all_columns(spark):
    text = generate_text(200, 1)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (4, text),
        (None, text),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))

    deduplicated_df = JaccardJoin(docs).one_per_class()

    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df) == bag(
        row for row in set(docs.collect()) if row["text"] != text
    )


def test_dense_cluster_and_shared_passage_avoid_pairwise_comparison(spark):
    template = generate_text(200, "template")
    passage = generate_text(100, "passage")
    near_duplicates = [replace_random_words(template, 1, i) for i in range(600)]
    shared_passage_texts = [f"{passage} {generate_text(26, i)}" for i in range(600)]

    join = JaccardJoin(
        make_documents_df(
            spark, enumerate_texts(near_duplicates + shared_passage_texts)
        ),
        block_docs=16,
    )

    assert join.tiles().count() < 60
    assert bag(join.classes()) == bag(
        [
            *((i, 0, 600, 599) for i in range(600)),
            *((i, i, 1, 0) for i in range(600, 1_200)),
        ]
    )


def test_near_threshold_cluster_is_verified_on_differences_with_linear_row_growth(
    spark,
):
    rows = enumerate_texts(
        replace_random_words(generate_text(200, "template"), 3, i) for i in range(800)
    )

    half_join, full_join = (
        JaccardJoin(make_documents_df(spark, rows[:n]), block_docs=32)
        for n in (400, 800)
    )

    half_stats, full_stats = (
        join.tiles()
        .selectExpr("count(*)", "count(text)", "max(size(difference))")
        .first()
        for join in (half_join, full_join)
    )
    assert (
        full_stats[0] < 2.1 * half_stats[0]
        and full_stats[1] < 0.05 * full_stats[0]
        and full_stats[2] <= 30
    )
    assert bag(full_join.classes()) == bag(brute_force_classes(rows))


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = SimilarityConfig().banding

    assert banding == LshBanding(bands=31, rows=6)
    assert LshBanding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    assert LshBanding(192 // 7, 7).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 16)


def test_bucket_collision_rate_matches_theoretical_recall():
    rng = np.random.default_rng(0)
    banding = LshBanding(bands=4, rows=6)
    elements = rng.integers(0, 2**64, (2_000, 100), np.uint64)

    collisions = [
        (banding.buckets(row[:90]) == banding.buckets(row[10:])).any()
        for row in elements
    ]

    assert np.mean(collisions) == pytest.approx(banding.recall(0.8), abs=0.03)
