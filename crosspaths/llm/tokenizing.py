"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crosspaths.llm.batches import (
    to_binary_array,
    iter_bounded_slices,
    flatten_values,
    lengths_to_offsets,
)

_MEMORY_BYTES = 32 << 20
_WORDS_PER_RUN, _BYTES_PER_CALL = 256, 1 << 18

# Bytes that cannot start a whitespace character in UTF-8.
_BEGINS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer that is loaded on the driver and broadcast for use in any task.

    No special tokens are added. A special token that appears literally in a text is encoded as its
    own id, matching the library default, or as ordinary text if ``specials_as_text`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, specials_as_text: bool = False
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = (
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._definition = spark.sparkContext.broadcast(definition)
        self._specials_as_text = specials_as_text

    def id_bytes(self, token_id: int) -> bytes:
        """Serialize a single token id in the format used by ``encode``."""
        if not 0 <= token_id < self.vocabulary_size:
            raise ValueError(f"the tokenizer has no id {token_id}")
        return np.array(token_id, self.dtype).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of packed ``dtype`` ids. Texts must be non-null."""
        return _get_cached_encoder(
            self._definition.value, self.dtype, self._specials_as_text
        ).encode(texts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by id. Requires a byte-level tokenizer."""
        return _build_token_bytes(self._definition.value)


@lru_cache(maxsize=1)
def _build_token_bytes(definition: str) -> pa.Array:
    config = json.loads(definition)
    if (
        config.get("normalizer")
        or (config.get("decoder") or {}).get("type") != "ByteLevel"
    ):
        raise ValueError(
            "only the ids of a byte-level tokenizer can be turned back into its text"
        )
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable, start=256))
    vocabulary = config["model"]["vocab"]
    bytes_by_id = {
        i: token.translate(codepoint_to_byte).encode("latin-1")
        for token, i in vocabulary.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode()
        for token in config.get("added_tokens", [])
    }
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)], pa.binary()
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(
    definition: str, dtype: np.dtype, specials_as_text: bool
) -> _Encoder:
    """Return the encoder for this worker process, so its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    can_encode_per_word = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_intra_word_token, config.get("added_tokens", [])))
    )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    return (_WordEncoder if can_encode_per_word else _Encoder)(tokenizer, dtype)


def _is_intra_word_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
    return (
        not is_context_sensitive
        and re.fullmatch("[!-~]+", added_token["content"]) is not None
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self._tokenizer, self._dtype = tokenizer, dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for batch_slice in iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(ids_per_text), self._dtype)
            chunks.append(
                to_binary_array(
                    ids,
                    lengths_to_offsets([len(text_ids) for text_ids in ids_per_text]),
                )
            )
        return pa.concat_arrays(chunks)


class _WordEncoder(_Encoder):
    """Byte-level BPE encoder that tokenizes each distinct word once and caches its ids.

    These tokenizers never merge across a space followed by a visible character. A text's ids are
    therefore the concatenated ids of its words, where a word runs from one such space to the next.
    A space before a special token belongs to the preceding text, so it is not a word boundary. The
    cache is bounded and evicts the least frequently used words when full.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        super().__init__(tokenizer, dtype)
        self._begins_word = _BEGINS_VISIBLE.copy()
        for added_token in tokenizer.get_added_tokens_decoder().values():
            self._begins_word[ord(added_token.content[0])] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        content, offsets = flatten_values(texts)
        if not len(content):
            return to_binary_array(content, offsets)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (content[:-1] == ord(" ")) & self._begins_word[content[1:]]
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(content, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_values(
            self._recall(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        self._uses[cache_hits] += 1

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_words)) + len(self._words)
        self._words, self._ids, self._uses = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._encode_words(new_words)]),
            np.concatenate([self._uses, np.ones(len(new_words), np.int32)]),
        )
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            keep_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
            )
            self._words, self._ids, self._uses = (
                self._words.take(keep_indices),
                self._ids.take(keep_indices),
                self._uses[keep_indices],
            )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs for speed, then split the ids by word byte offsets."""
        content, offsets = flatten_values(words)
        starts = offsets[:-1]
        second_bytes = content[np.minimum(starts + 1, offsets[1:] - 1)]
        continues_run = (content[starts] == ord(" ")) & self._begins_word[second_bytes]
        continues_run[::_WORDS_PER_RUN] = False
        runs = to_binary_array(content, offsets[np.append(~continues_run, True)]).cast(
            pa.string()
        )

        ids, _ = flatten_values(super().encode(runs), self._dtype)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
