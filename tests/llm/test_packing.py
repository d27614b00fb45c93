"""Test that packing places each token once and respects the token, segment and loss limits."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pytest

from crosspaths.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack_examples,
)
from tests.llm.corpora import (
    make_documents_df,
    enumerate_texts,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

EOS_TOKEN_ID = 1


def validate_and_extract_segments(sequences, limits):
    """Yield each segment with its token IDs, validating sequence counts, offsets and limits."""
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        offset = 0
        n_loss_tokens = sum(
            segment["length"] - segment["n_prompt_tokens"]
            for segment in row["segments"]
        )
        assert len(ids) == row["n_tokens"] <= limits.tokens
        assert len(row["segments"]) <= limits.segments
        assert n_loss_tokens == row["n_loss_tokens"] <= limits.loss_tokens
        for segment in row["segments"]:
            assert segment["offset"] == offset
            yield segment, tuple(ids[offset : (offset := offset + segment["length"])])
        assert offset == len(ids)


def test_documents_round_trip_through_nearly_full_sequences(cluster_like, tokenizer):
    rows = (
        enumerate_texts(generate_text(1 + i * i % 150, i) for i in range(500))
        + make_edge_case_rows()
    )
    docs = with_conflicting_columns(make_documents_df(cluster_like, rows))
    limits = SequenceLimits(256, 64, 256)

    sequences = pack_examples(
        docs, tokenizer, EOS_TOKEN_ID, limits, pool_pieces=500
    ).collect()

    tokenized_docs = [
        (doc_id, (*reference_token_ids(text), EOS_TOKEN_ID)) for doc_id, text in rows
    ]
    assert Counter(
        (segment["doc_id"], segment["start"], segment["doc_tokens"], ids)
        for segment, ids in validate_and_extract_segments(sequences, limits)
    ) == Counter(
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 256)
    )
    assert sum(row["n_tokens"] for row in sequences) > 0.98 * 256 * len(sequences)


def test_instruction_examples_respect_segment_and_loss_limits(spark, tokenizer):
    # Synthetic examples: long prompt with short answer, the reverse, and both very short.
    rng = random.Random(0)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=96)
    word_counts = rng.choices([(45, 3), (3, 22), (1, 1)], k=300) + [(0, 200), (200, 0)]
    rows = [
        (i, generate_text(p, i) or None, generate_text(r, -i) or None)
        for i, (p, r) in enumerate(word_counts)
    ]
    examples = make_df(spark, rows, "doc_id long, question string, text string")

    sequences = pack_examples(
        examples, tokenizer, EOS_TOKEN_ID, limits, prompt="question"
    ).collect()

    segments = sorted(
        validate_and_extract_segments(sequences, limits),
        key=lambda item: item[0]["start"],
    )
    for doc_id, question, answer in rows:
        doc_segments = [
            (segment["n_prompt_tokens"], ids)
            for segment, ids in segments
            if segment["doc_id"] == doc_id
        ]
        assert [
            token for n, ids in doc_segments for token in ids[:n]
        ] == reference_token_ids(question)
        assert [token for n, ids in doc_segments for token in ids[n:]] == [
            *reference_token_ids(answer),
            EOS_TOKEN_ID,
        ]
        assert len(doc_segments) == 1 or doc_id >= 300
    lower_bound = max(
        sum(row["n_tokens"] for row in sequences) / limits.tokens,
        sum(row["n_loss_tokens"] for row in sequences) / limits.loss_tokens,
        len(segments) / limits.segments,
    )
    assert len(sequences) < 1.3 * lower_bound


def reference_packing(demands, capacity):
    """Run dot-product bin packing in exact arithmetic, trying every unpacked item at each step."""
    weights = [
        Fraction(sum(sizes), limit**3) for sizes, limit in zip(zip(*demands), capacity)
    ]
    unpacked = list(demands)
    while unpacked:
        free_capacity, contents = capacity, []
        while candidates := [
            item for item in unpacked if all(map(int.__le__, item, free_capacity))
        ]:
            weighted_capacity = [
                weight * free for weight, free in zip(weights, free_capacity)
            ]
            contents.append(
                max(
                    candidates,
                    key=lambda item: sum(
                        map(Fraction.__mul__, weighted_capacity, item)
                    ),
                )
            )
            unpacked.remove(contents[-1])
            free_capacity = [
                free - demand for free, demand in zip(free_capacity, contents[-1])
            ]
        yield contents


def test_chat_packing_matches_reference_under_binding_loss_limit(
    spark, tokenizer, medium_sample
):
    question_expr = "lag(text) OVER (PARTITION BY conv_id ORDER BY turn) AS question"
    turns = spark.read.parquet(f"{medium_sample}/conversations.parquet")
    answers = turns.selectExpr("conv_id AS doc_id", "*", question_expr).filter(
        "role = 'assistant'"
    )
    limits = SequenceLimits(tokens=1_024, segments=5, loss_tokens=768)

    sequences = sorted(
        pack_examples(
            answers, tokenizer, EOS_TOKEN_ID, limits, prompt="question"
        ).collect()
    )

    bins = [
        [
            (segment["length"], 1, segment["length"] - segment["n_prompt_tokens"])
            for segment in row["segments"]
        ]
        for row in sequences
    ]
    loads = np.array([np.sum(contents, axis=0) for contents in bins])
    assert bins == list(reference_packing(sorted(sum(bins, [])), astuple(limits)))
    assert (loads <= astuple(limits)).all() and loads[:, 2].max() == limits.loss_tokens
    rejected_loads = (
        load + item for i, load in enumerate(loads) for item in sum(bins[i + 1 :], [])
    )
    assert [False, False, True] in (
        (load > astuple(limits)).tolist() for load in rejected_loads
    )
    assert loads[:, 2].sum() == sum(
        len(reference_token_ids(row["text"])) + 1 for row in answers.collect()
    )


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([[8, 2], [7, 3], [2, 8], [3, 7]])

    bins = pack_bins_by_dot_product(demands, np.array([10, 10]))

    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3]]


def test_rejects_invalid_limits_and_oversized_items():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError, match="larger"):
        list(pack_bins_by_dot_product(np.array([[11]]), np.array([10])))
