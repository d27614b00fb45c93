"""Tests for exact top-k vector search against a brute-force reference."""

from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from crosspaths.llm import vector_scan
from crosspaths.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import bag, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id or not skip_own_id
        )
        yield from (
            (query_id, n, i, -score) for n, (score, i) in enumerate(scored[:k], 1)
        )


def make_skewed_vectors(n, dim=12):
    """Generate vectors with a 1000x spread in norms and a few dominant directions."""
    rng = np.random.default_rng(0)
    values = (
        rng.normal(size=(n, dim))
        * 0.6 ** np.arange(dim)
        * 10 ** rng.uniform(0, 3, (n, 1))
    )
    return np.rint(values @ np.linalg.qr(rng.normal(size=(dim, dim)))[0]).astype(
        np.int64
    )


@pytest.mark.parametrize("tile_values, energy", [(1 << 21, 0.8), (12 * 25, 0.3)])
def test_search_matches_brute_force_with_ties_and_malformed_rows(
    cluster_like, tile_values, energy
):
    rows = list(enumerate(make_skewed_vectors(300).tolist()))
    rows += [(1_000 + i, rows[7][1]) for i in range(150)]
    malformed = [
        (2_000, None),
        (2_001, [1, None]),
        (None, [5] * 12),
        (2_002, []),
        (2_003, [9, -9]),
    ]
    queries = rows[::7] + malformed
    candidates = rows + malformed + [rows[3], rows[3]]

    result_df = top_inner_products(
        with_conflicting_columns(
            make_df(cluster_like, queries + queries[:2], VECTORS_SCHEMA)
        ),
        with_conflicting_columns(make_df(cluster_like, candidates, VECTORS_SCHEMA)),
        k=5,
        tile_values=tile_values,
        energy=energy,
    )

    assert bag(result_df) == bag(brute_force_top_k(queries, candidates, 5))


def test_returns_all_candidates_when_fewer_than_k_including_negative_scores(spark):
    rows = [(1, [3, 0]), (2, [-4, 1]), (3, [-1, -1])]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)

    result_df = top_inner_products(vectors_df, vectors_df, k=20, skip_own_id=False)

    assert bag(result_df) == bag(brute_force_top_k(rows, rows, 20, skip_own_id=False))


def test_empty_candidates_return_no_rows(spark):
    query_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)

    assert top_inner_products(query_df, empty_df, k=3).count() == 0


def test_rejects_vectors_whose_scores_could_overflow(spark):
    large_norm_df = make_df(spark, [(1, [2**40])], VECTORS_SCHEMA)

    with pytest.raises(ValueError, match="length"):
        top_inner_products(large_norm_df, large_norm_df, k=1)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([math.nan],), ([-math.inf],)]

    quantized_df = make_df(spark, rows, "embedding array<float>").select(
        quantize("embedding", 64)
    )

    assert [row[0] for row in quantized_df.collect()] == [
        [32, -1],
        None,
        None,
        None,
        None,
    ]


def test_bounds_prune_most_exact_score_computations():
    values = make_skewed_vectors(5_000)
    table = pa.table(
        {
            "vec_id": np.arange(5_000),
            "vector": list(values),
            "norm": np.linalg.norm(values, axis=1),
        }
    )
    rotation = np.linalg.svd(values, full_matrices=False)[2].T
    queries = vector_scan.Vectors.of(table[:100], rotation, 3)
    candidates = vector_scan.Vectors.of(
        table.sort_by([("norm", "descending")]), rotation, 3
    )

    with patch.object(
        vector_scan, "_exact_scores", wraps=vector_scan._exact_scores
    ) as score_spy:
        score_floors = np.full(100, vector_scan.NO_FLOOR)
        matches = vector_scan.find_top_k_matches(
            queries, score_floors, candidates, 5, False
        )

    assert (
        matches[2].tolist()
        == (-np.sort(-values[:100] @ values.T)[:, :5]).ravel().tolist()
    )
    assert (
        sum(len(call.args[1]) for call in score_spy.call_args_list) < 0.1 * 100 * 5_000
    )
