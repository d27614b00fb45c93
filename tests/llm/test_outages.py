"""Test that corpus queries match a failure-free baseline after repeated shuffle file loss."""

from __future__ import annotations

import pytest

from crosspaths.llm import queries
from tests.outages import losing_machines
from tests.support import bag


def formatted_conversations(spark, folder):
    return queries.compute_conversation_digests(
        queries.read_table(spark, folder, "conversations")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.compressed_embeddings,
        queries.source_divergences,
        formatted_conversations,
        queries.mixed_usage,
        queries.packed_pieces,
        queries.stored_tokens,
    ],
)
def test_shuffle_file_loss_does_not_change_results(cluster_like, small_sample, query):
    baseline = bag(query(cluster_like, small_sample))

    with losing_machines(cluster_like):
        rows = bag(query(cluster_like, small_sample))

    assert rows and rows == baseline
