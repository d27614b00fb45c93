"""Test that token files round-trip token IDs exactly, ordered by document ID."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from crosspaths.llm.token_files import read_token_files, write_token_files
from crosspaths.llm.varbyte import RankedVarByteCodec
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 2


def test_codec_encodes_ranks_with_expected_byte_widths():
    codec = RankedVarByteCodec(np.arange(70_000)[::-1])
    ids = 69_999 - np.array([0, 255, 256, 511, 512, 66_047, 66_048, 3])

    control, data = codec.encode(ids)

    assert control.tolist() == [0b01_01_00_00, 0b00_11_10_10]
    assert data.tolist() == [0, 255, 0, 255, 0, 0, 255, 255, 0, 0, 0, 0, 3]


def test_codec_round_trips_large_vocabulary():
    rng = np.random.default_rng(0)
    codec = RankedVarByteCodec(rng.permutation(200_000))
    ids = rng.permutation(200_000)

    assert (codec.decode(*codec.encode(ids)) == ids).all()


def test_documents_round_trip_in_order_across_shards(cluster_like, tokenizer, tmp_path):
    rows = [
        (i * 37 % 401 - 200, generate_text(i % 90, i)) for i in range(400)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(make_documents_df(cluster_like, rows))
    output_dir = tmp_path / "a corpus"

    write_token_files(docs, tokenizer, EOS_TOKEN_ID, str(output_dir), shard_bytes=5_000)
    (output_dir / "shards" / "0000000-00000-lost-attempt.tok").write_bytes(
        b"half a shard"
    )
    stored = read_token_files(cluster_like, str(output_dir)).orderBy("start").collect()

    expected = [
        (doc_id, (*reference_token_ids(text), EOS_TOKEN_ID)) for doc_id, text in rows
    ]
    actual = [
        (row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4").tolist()))
        for row in stored
    ]
    assert Counter(actual) == Counter(expected)
    assert [doc_id for doc_id, _ in actual] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]
    assert len(list(output_dir.glob("shards/*.tok"))) > 10

    counts = Counter(token for _, ids in expected for token in ids)
    ranking = (
        cluster_like.read.parquet(f"{output_dir}/vocabulary")
        .orderBy("rank")
        .limit(len(counts))
    )
    assert [(row["token_id"], row["count"]) for row in ranking.collect()] == sorted(
        counts.items(), key=lambda entry: (-entry[1], entry[0])
    )


def test_rejects_overwrite_and_detects_corrupt_shard(spark, tokenizer, tmp_path):
    docs = make_documents_df(spark, [(1, generate_text(50, 1))])
    output_dir = tmp_path / "corpus"
    write_token_files(docs, tokenizer, EOS_TOKEN_ID, str(output_dir))

    with pytest.raises(FileExistsError):
        write_token_files(docs, tokenizer, EOS_TOKEN_ID, str(output_dir))

    # Flip the shard's last bit to simulate corruption.
    (shard,) = output_dir.glob("shards/*.tok")
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 1]))
    with pytest.raises(Exception, match="not an intact token shard"):
        read_token_files(spark, str(output_dir)).collect()
