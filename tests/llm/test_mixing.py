"""Test that source mixing meets its targets exactly, samples in blocks and is deterministic."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, format_string, lit, repeat, sequence

from crosspaths.llm.mixing import MixLayout, mix_sources, permuted_index
from crosspaths.llm.source_targets import compute_source_targets, weights_by_name
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag, make_df

WEIGHTS = {"hot": 1, "mid": 3, "tiny": 3, None: 2}
LAYOUT = MixLayout(block_words=16, shard_blocks=100)


def make_corpus():
    sources = ["hot"] * 6 + ["mid"] * 3 + ["unweighted"]
    rows = [(i, generate_text(i % 200, i), None, sources[i % 10]) for i in range(400)]
    return [*rows, (500, generate_text(7, 1), None, "tiny"), *make_edge_case_rows()]


def run_mix_sources(spark, partitions=3, layout=LAYOUT):
    docs = with_conflicting_columns(make_documents_df(spark, make_corpus(), partitions))
    return mix_sources(
        docs, weights_by_name(WEIGHTS), volume=0.6, max_epochs=2, layout=layout
    )


def reference_capped_targets(sizes, weights):
    """Split 1.5x the total size by weight, capping sources at 2x and redistributing the excess."""
    caps = 2.0 * np.array(sizes)
    weights = np.array(weights)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        scale = (0.75 * caps.sum() - caps[is_capped].sum()) / weights[~is_capped].sum()
        if not (scale * weights > caps)[~is_capped].any():
            return np.where(is_capped, caps, scale * weights)
        is_capped |= scale * weights > caps


@pytest.mark.parametrize(
    "sizes, weights, expected",
    [
        ([100, 100], [1, 1], [150, 150]),
        ([10, 40, 150], [3, 1, 2], [20, 80, 200]),
        ([0, 100, 100], [3, 1, 0], [0, 200, 0]),
        ([], [], []),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, sizes, weights, expected):
    sizes_df = make_df(spark, zip("abc", sizes), "source string, size long")

    targets = compute_source_targets(
        sizes_df, weights_by_name(dict(zip("abc", weights))), 1.5, max_epochs=2
    )

    assert [row["target"] for row in sorted(targets.collect())] == expected


def test_sources_meet_targets_and_finish_each_epoch_before_repeating(
    spark, cluster_like
):
    usage = run_mix_sources(spark).usage().collect()

    assert bag(row[:3] for row in usage) == bag(
        (row[0], (*row, None, None)[3], len(split_words(row[1])))
        for row in make_corpus()
    )
    for source in [*WEIGHTS, "unweighted"]:
        source_rows = [row for row in usage if row["source"] == source]
        epochs = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert sum(row["size"] for row in source_rows) == source_rows[0]["source_size"]
        assert sum(row["taken"] for row in source_rows) == round(
            source_rows[0]["target"]
        )
        min_epochs, max_epochs = np.floor(epochs), np.ceil(epochs)
        assert all(
            min_epochs * row["size"] <= row["taken"] <= max_epochs * row["size"]
            for row in source_rows
        )
    assert bag(run_mix_sources(cluster_like, partitions=7).usage()) == bag(usage)


def reference_xxhash64(*numbers):
    """Compute Spark's ``xxhash64`` of integers, treated as 64-bit unless they are ``np.int32``."""
    digest = 42
    for number in numbers:
        digest = xxhash.xxh64_intdigest(np.array(number).tobytes(), digest)
    return digest - (digest >> 63 << 64)


def reference_permutation(n, key):
    """Permute ``range(n)`` with a keyed swap-or-not shuffle."""
    indexes = list(range(n))
    for round_no in map(np.int32, range(1, 49)):
        pairs = ((i, (reference_xxhash64(key, round_no) - i) % n) for i in indexes)
        indexes = [
            pair[reference_xxhash64(key, round_no, max(pair)) < 0] for pair in pairs
        ]
    return indexes


def test_words_sampled_per_document_match_reference(spark):
    mix = run_mix_sources(spark)
    seed = np.int32(LAYOUT.seed)
    expected = Counter()
    for source in mix.sources.collect():
        source_rows = [
            row for row in make_corpus() if (*row, None, None)[3] == source["source"]
        ]
        doc_sizes = [
            (doc_id, len(split_words(text))) for doc_id, text, *_ in source_rows
        ]
        doc_sizes.sort(
            key=lambda doc: reference_xxhash64(
                seed, *(value for value in doc if value is not None)
            )
        )
        stream, sampled = [doc for doc in doc_sizes for _ in range(doc[1])], []
        for epoch in range(2):
            n_full_blocks = len(stream) // 16
            block_order = reference_permutation(
                n_full_blocks, reference_xxhash64(seed, source["source_no"], epoch)
            )
            sampled += [
                doc
                for i in [*block_order, n_full_blocks]
                for doc in stream[16 * i : 16 * i + 16]
            ]
        expected.update(sampled[: round(source["target"])])

    usage = mix.usage().groupBy("doc_id", "size").sum("taken").collect()

    assert Counter({(doc_id, size): taken for doc_id, size, taken in usage}) == expected


def test_shards_contain_whole_blocks_with_multinomial_source_counts(spark):
    slots = defaultdict(list)
    for piece in run_mix_sources(spark).pieces.orderBy("offset").collect():
        slots[piece["shard"], piece["slot"]].append(piece)

    lengths = Counter(
        sum(piece["length"] for piece in pieces) for pieces in slots.values()
    )
    assert max(lengths) == 16 and lengths[16] >= len(slots) - 2 * len(WEIGHTS)
    for pieces in slots.values():
        ends = [piece["offset"] + piece["length"] for piece in pieces]
        assert [piece["offset"] for piece in pieces] == [0, *ends[:-1]]
    mid_blocks_by_shard = Counter(
        shard for (shard, _), block in slots.items() if block[0]["source"] == "mid"
    )
    counts = [mid_blocks_by_shard[shard] for shard in range(20)]
    assert all((shard, 99) in slots for shard in range(20))
    assert np.mean(counts) == pytest.approx(50, abs=4) and 2.5 < np.std(counts) < 8


def test_excerpts_contain_sampled_words(spark):
    mix = run_mix_sources(spark, layout=MixLayout(16, 100, seed=1))
    texts = defaultdict(list)
    expected_counts = Counter()
    actual_counts = Counter()
    for doc_id, text, *_ in make_corpus():
        texts[doc_id].append(text or "")
    for row in mix.usage().collect():
        expected_counts[row["doc_id"]] += row["taken"]

    for row in mix.excerpts().collect():
        assert any(row["text"] in text for text in texts[row["doc_id"]])
        assert (row["key"], row["a.b"]) == ("extra key", "extra a.b")
        actual_counts[row["doc_id"]] += len(split_words(row["text"]))

    assert actual_counts == expected_counts


def test_permuted_index_is_bijective_for_any_size_and_varies_by_key(spark):
    n, index = col("n"), col("index")
    cases = spark.range(1).select(explode(lit([1, 2, 7, 64, 1_000])).alias("n"))
    rows = (
        cases.withColumn("index", explode(sequence(lit(0), n - 1)))
        .select(
            n,
            index,
            *(permuted_index(index, n.cast("long"), lit(key)) for key in (1, 2)),
        )
        .collect()
    )

    assert bag((row[0], row[2]) for row in rows) == bag(row[:2] for row in rows)
    assert np.abs(np.corrcoef(np.array(rows[-1_000:])[:, 1:].T) - np.eye(3)).max() < 0.1


def test_high_source_cardinality_meets_targets_without_oversized_shards(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"),
        format_string("site %05d", "id").alias("source"),
        repeat(lit("word "), (col("id") % 40).cast("int")).alias("text"),
    )

    mix = mix_sources(
        docs, 1 + col("source_no") % 7, volume=1.5, max_epochs=2, layout=LAYOUT
    )

    usage = mix.usage().toArrow().sort_by("doc_id").to_pandas()
    assert np.allclose(
        usage.target, reference_capped_targets(usage["size"], 1 + usage.doc_id % 7)
    )
    assert (usage.taken - usage.target).abs().max() <= 0.5
    assert mix.pieces.agg(F.max("slot")).first()[0] < 1.5 * LAYOUT.shard_blocks


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(
            make_documents_df(spark, make_corpus()[:20]), weights_by_name({"hot": -1})
        )
