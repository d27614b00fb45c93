"""Test Orchard search and product quantization against brute-force search in pure Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crosspaths.llm import queries
from crosspaths.llm.orchard import OrchardIndex
from crosspaths.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import bag, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def nearest(centroids, point):
    """Return the squared distance to the nearest centroid and its index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(centroid, point)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_quantize(vectors, n_subvectors, n_centroids, n_iterations):
    """Return the codebooks and each vector's code and error. Vectors must be sorted by ID."""
    width = math.ceil(max(map(len, vectors)) / n_subvectors)
    padded = [
        [*vector, *[0] * (n_subvectors * width - len(vector))] for vector in vectors
    ]
    codebooks, matches = [], []
    for subspace in range(n_subvectors):
        subvectors = [
            vector[subspace * width : (subspace + 1) * width] for vector in padded
        ]
        centroids = subvectors[:n_centroids]
        for _ in range(n_iterations):
            assignments = [nearest(centroids, subvector)[1] for subvector in subvectors]
            for i in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == i
                ]
                centroids[i] = [sum(values) // len(members) for values in zip(*members)]
        codebooks.append(centroids)
        matches.append([nearest(centroids, subvector) for subvector in subvectors])
    quantized = [tuple(zip(*vector_matches)) for vector_matches in zip(*matches)]
    return codebooks, [(bytes(indexes), sum(errors)) for errors, indexes in quantized]


def points_strategy(min_size):
    return st.lists(
        st.tuples(*[st.integers(-4, 4)] * 2), min_size=min_size, max_size=20
    )


@settings(max_examples=400, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    entries=points_strategy(1),
    wanted=points_strategy(0),
    scale=st.sampled_from([1, 90_000_001]),
)
def test_search_is_exact_with_ties_and_duplicate_centroids(entries, wanted, scale):
    entries, wanted = (
        scale * np.array(xy, np.int64).reshape(-1, 2) for xy in (entries, wanted)
    )

    actual = OrchardIndex(entries).nearest(wanted)

    expected = [nearest(entries.tolist(), point) for point in wanted.tolist()]
    assert list(zip(actual.error, actual.entry)) == expected


def test_search_prunes_most_centroids_in_large_codebook():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-999, 999, (256, 2))
    query_points = rng.integers(-999, 999, (2_000, 2))

    actual = OrchardIndex(centroids).nearest(query_points)

    assert (
        actual.entry
        == ((query_points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ).all()
    assert actual.n_visited.mean() < 256 / 10


def test_edge_case_codes_match_reference_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, [rng.randrange(-9, 9) for _ in range(7)]) for n in range(-5, 200)]
    rows += [(n, [3] * 7) for n in (-7, -6, *range(200, 300))]
    rows += [rows[0], (-5, [0] * 7), (300, []), (301, [5, -5]), (None, [-9] * 7)]
    invalid_rows = [(-9, None), (-8, [1, None, 1, 1, 1, 1, 1, 1, 1])]
    rows.sort(key=lambda row: (row[0] is None, row))
    centroids, codes = reference_quantize([vector for _, vector in rows], 3, 6, 4)

    for n_partitions in (1, 5):
        input_df = make_df(spark, rows + invalid_rows, VECTORS_SCHEMA).repartition(
            n_partitions
        )
        vectors = with_conflicting_columns(input_df).selectExpr(
            "*", "1 AS code", "map(1, 2) AS _others"
        )
        codebooks = train_codebooks(vectors, n_parts=3, n_entries=6, n_rounds=4)
        encoded = encode_vectors(vectors, codebooks)

        assert codebooks.entries.tolist() == centroids
        assert encoded.columns == [
            "vec_id",
            *CONFLICTING_COLUMNS,
            "_others",
            "code",
            "error",
            "n_visited",
        ]
        assert bag(encoded.select("vec_id", "code", "error")) == bag(
            (vec_id, *code) for (vec_id, _), code in zip(rows, codes)
        )


def test_saved_codebooks_decode_with_reported_reconstruction_error(spark, tmp_path):
    originals = np.random.default_rng(3).integers(-500, 500, (300, 8))
    vectors = make_df(spark, enumerate(originals.tolist()), VECTORS_SCHEMA)
    trained = train_codebooks(vectors, n_parts=4, n_entries=256, n_rounds=1)
    trained.to_table(spark).write.parquet(f"{tmp_path}/codebooks")
    loaded = Codebooks.from_table(spark.read.parquet(f"{tmp_path}/codebooks"))

    decoded = decode_vectors(encode_vectors(vectors, trained), loaded).collect()

    assert len(decoded) == len(originals)
    for row in decoded:
        assert ((originals[row["vec_id"]] - row["vector"]) ** 2).sum() == row["error"]


def test_invalid_codes_decode_to_null_without_affecting_adjacent_rows(spark):
    codebooks = Codebooks(np.array([[[1], [2]], [[30], [40]]]))
    # The malformed codes are synthetic test data.
    expected_by_code = {
        b"\0": None,
        b"\1\0": (2, 30),
        b"\0\0\1": None,
        b"\0\1": (1, 40),
    }

    for cases in (expected_by_code, {**expected_by_code, b"": None, b"\0\2": None}):
        rows = [*enumerate(cases), (-1, None)]
        decoded = decode_vectors(
            make_df(spark, rows, "n long, code binary").coalesce(1), codebooks
        )

        assert bag(decoded) == bag(enumerate(cases.values()))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(2, [4, 4]), (1, [-1, 0])], [(1, [])]]
)
def test_encoding_is_lossless_with_fewer_vectors_than_centroids(spark, rows):
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    valid_rows = sorted(row for row in rows if row[1] is not None)

    codebooks = Codebooks.from_table(train_codebooks(vectors, 2, 16, 1).to_table(spark))

    expected = [(row[0], bytes([i, i]), 0) for i, row in enumerate(valid_rows)]
    assert bag(encode_vectors(vectors, codebooks).drop("n_visited")) == bag(expected)


def test_rejects_oversized_values_and_codebooks(spark):
    with pytest.raises(ValueError, match="too large"):
        train_codebooks(make_df(spark, [(1, [2**31, 0])], VECTORS_SCHEMA))
    with pytest.raises(ValueError, match="1 to 256"):
        train_codebooks(make_df(spark, [], VECTORS_SCHEMA), n_entries=257)


def test_compressed_embeddings_match_reference_quantizer(
    cluster_like, small_sample, tmp_path
):
    rows = pq.read_table(f"{small_sample}/embeddings.parquet").to_pylist()
    rows = [(row["vec_id"], row["embedding"], row["label"] or None) for row in rows]
    invalid_rows = [
        (-1 - n, [value] * 64, 1) for n, value in enumerate([None, math.nan, -math.inf])
    ]
    schema = "vec_id long, embedding array<float>, label int"
    make_df(cluster_like, rows + invalid_rows, schema).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows.sort()
    vectors = [[math.floor(4_096 * x) for x in embedding] for _, embedding, _ in rows]
    centroids, codes = reference_quantize(vectors, 8, 16, 6)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(centroids))).encode()
    ).hexdigest()
    label_errors = Counter()
    for (_, _, label), (_, error) in zip(rows, codes):
        label_errors[label] += error

    actual = queries.compressed_embeddings(cluster_like, str(tmp_path))

    assert bag(actual) == bag(
        (vec_id, code.hex(), error, label_errors[label], digest)
        for (vec_id, _, label), (code, error) in zip(rows, codes)
    )
