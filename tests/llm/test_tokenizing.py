"""Test that per-word encoding matches whole-text encoding by the `tokenizers` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosspaths.llm import tokenizing
from crosspaths.llm.stages import TOKENIZER_NAME
from tests.llm.corpora import reference_token_ids, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    "  ",
    "'s",
    "'",
    "<|endoftext|>",
]
ORDINARY_FRAGMENTS = [" the", "a", "é", "€", "語", "😀", "12", "!"]
FRAGMENT_STRATEGY = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, *ORDINARY_FRAGMENTS]
) | st.text(max_size=3)


def encode_to_lists(tokenizer, texts):
    rows = tokenizer.encode(
        pa.array(["sliced off", *texts], pa.string())[1:]
    ).to_pylist()
    return [np.frombuffer(row, tokenizer.dtype).tolist() for row in rows]


@settings(max_examples=400, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), max_size=5))
def test_token_ids_match_reference_tokenizer(tokenizer, texts):
    assert encode_to_lists(tokenizer, texts) == [
        reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize(
    "before", ["before ", "before  ", "before\n\n ", "\xa0 ", "", "<"]
)
def test_special_token_encodes_to_single_id(tokenizer, before):
    text = f"{before}<|endoftext|> after <|endoftext|><|endoftext|>"

    assert encode_to_lists(tokenizer, [text]) == [reference_token_ids(text)]
    assert reference_token_ids(text).count(50_256) == 3


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    path = tokenizing.get_tokenizer_path(TOKENIZER_NAME)
    text = "before  <|endoftext|> after"
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True

    (ids,) = encode_to_lists(
        tokenizing.SharedTokenizer(spark, path, specials_as_text=True), [text]
    )

    assert ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert 50_256 not in ids


@settings(max_examples=200, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join))
def test_token_bytes_reconstruct_original_text(tokenizer, text):
    ids = pa.array(reference_token_ids(text), pa.int32())

    assert b"".join(tokenizer.spellings().take(ids).to_pylist()) == text.encode()


def test_word_cache_eviction_does_not_change_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 5_000)

    for text in (
        generate_text(3_000, 1),
        generate_text(500, 2),
        generate_text(3_000, 1),
        "x" * 20_000,
    ):
        assert encode_to_lists(tokenizer, [text]) == [reference_token_ids(text)]


def test_non_byte_level_tokenizer_encodes_whole_texts(spark):
    name = "word_bpe_49k.json"
    texts = ["Mixed  Case words\n", "", generate_text(100, 1)]
    tokenizer = tokenizing.SharedTokenizer(spark, tokenizing.get_tokenizer_path(name))

    assert encode_to_lists(tokenizer, texts) == [
        reference_token_ids(text, name) for text in texts
    ]
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.spellings()


def test_rejects_out_of_vocabulary_eos_id(tokenizer):
    with pytest.raises(ValueError, match="no id"):
        tokenizer.id_bytes(tokenizer.vocabulary_size)
