"""Sequence packing for training examples under multiple capacity constraints.

Each sequence has limits on tokens, segments and loss tokens, which makes this a vector bin packing
problem. Examples are split into pieces that fit, the pieces are hash-partitioned into pools of
bounded size, and each pool is packed with the dot-product heuristic of Panigrahy et al.,
"Heuristics for Vector Bin Packing" (2011). Token ids are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
)

from crosspaths.llm.batches import (
    to_binary_array,
    flatten_values,
    map_blocks,
    lengths_to_offsets,
)
from crosspaths.llm.columns import null_to_empty
from crosspaths.llm.tokenizing import SharedTokenizer
from crosspaths.sources.scratch import materialize_with_count

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, n_loss_tokens long, "
    "segments array<struct<doc_id: long, start: long, length: long, doc_tokens: long, "
    "offset: long, n_prompt_tokens: long>>, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2_048
    segments: int = 64
    loss_tokens: int = 2_048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer: SharedTokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    pool_pieces: int = 2_048,
) -> DataFrame:
    """Tokenize ``examples(doc_id, text)`` and pack them into rows of ``SEQUENCE_SCHEMA``.

    Each example concatenates the tokens of the optional ``prompt`` column, the tokens of ``text``
    and ``eos_id``. Prompt tokens are masked from the loss. An example that fits in a sequence is
    never split. Longer ones are split into full-size pieces plus a remainder, and every token
    appears in exactly one sequence.

    ``ids`` holds a sequence's tokens as little-endian unsigned 32-bit integers, without padding.
    Each entry in ``segments`` maps ``length`` tokens at ``offset`` in the sequence to position
    ``start`` in an example of ``doc_tokens`` tokens. Its first ``n_prompt_tokens`` are masked from
    the loss. Sequence ids are unique but not consecutive.

    A null text or prompt is treated as empty, so an example may contain only ``eos_id``. Duplicate
    rows and rows with a null or duplicate id are separate examples. Other columns are ignored, and
    empty input produces no sequences. Pools are assigned by input position, so skewed values
    cannot produce an oversized pool.
    """
    pieces, n_pieces = materialize_with_count(
        _split_examples(
            _tokenize_examples(examples, tokenizer, eos_id, prompt),
            tokenizer.dtype.itemsize,
            limits,
        ),
        "pieces",
    )
    n_pools = max(-(-n_pieces // pool_pieces), 1)
    dtype = tokenizer.dtype

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("piece_no")
        lengths = pool["length"].to_numpy()
        n_loss_tokens = lengths - pool["n_prompt_tokens"].to_numpy()
        demands = np.column_stack([lengths, np.ones_like(lengths), n_loss_tokens])
        bins = list(pack_bins_by_dot_product(demands, np.array(astuple(limits))))
        sequence_ids = np.arange(len(bins)) * n_pools + pool["pool"][0].as_py()
        ordered_pieces = pool.take(np.concatenate(bins))
        return _build_sequences(
            ordered_pieces, list(map(len, bins)), sequence_ids, dtype
        )

    return (
        pieces.withColumn("pool", pmod(xxhash64("piece_no"), lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, SEQUENCE_SCHEMA)
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Greedily fill one bin at a time, yielding each bin's row indices into ``demands``.

    Among the items that still fit, each step picks the one whose demand has the largest dot product
    with the remaining capacity. Both are normalized by ``capacity``, and each dimension is weighted
    by its mean demand to prioritize the scarcest resource. Ties are broken by lowest row index.
    """
    if (demands > capacity).any():
        raise ValueError("an item is larger than a bin")
    weighted_demands = demands * (demands.mean(axis=0) / capacity.astype(float) ** 3)
    unassigned = np.ones(len(demands), bool)
    while (candidates := np.flatnonzero(unassigned)).size:
        remaining, bin_items = capacity.copy(), []
        while candidates.size:
            best = int(
                candidates[
                    np.argmax(weighted_demands.take(candidates, axis=0) @ remaining)
                ]
            )
            bin_items.append(best)
            unassigned[best] = False
            remaining -= demands[best]
            candidates = candidates[unassigned[candidates]]
            for dim_demands, dim_remaining in zip(demands.T, remaining):
                candidates = candidates[dim_demands[candidates] <= dim_remaining]
        yield bin_items


def _tokenize_examples(
    examples: DataFrame, tokenizer: SharedTokenizer, eos_id: int, prompt: str | None
) -> DataFrame:
    """Return ``doc_id``, token ``ids`` in the tokenizer's dtype, and the prompt token count."""

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [
                batch["doc_id"],
                tokenizer.encode(batch["prompt"]),
                tokenizer.encode(batch["text"]),
            ],
            ["doc_id", "prompt", "text"],
        )

    texts = examples.select(
        col("doc_id").cast("long"),
        null_to_empty(prompt or lit("")).alias("prompt"),
        null_to_empty("text").alias("text"),
    )
    return map_blocks(
        texts, tokenize, "doc_id long, prompt binary, text binary"
    ).select(
        "doc_id",
        concat("prompt", "text", lit(tokenizer.id_bytes(eos_id))).alias("ids"),
        _count_tokens("prompt", tokenizer.dtype.itemsize).alias("n_prompt"),
    )


def _split_examples(
    examples: DataFrame, bytes_per_token: int, limits: SequenceLimits
) -> DataFrame:
    """Split examples into pieces within ``limits``. ``piece_no`` is stable once materialized."""
    doc_tokens, n_prompt, start, step = map(
        col, ("doc_tokens", "n_prompt", "start", "step")
    )
    exceeds_loss_limit = doc_tokens - n_prompt > limits.loss_tokens
    max_length = when(
        exceeds_loss_limit, min(limits.tokens, limits.loss_tokens)
    ).otherwise(limits.tokens)
    length = least(step, doc_tokens - start)
    first_byte = (start * bytes_per_token + 1).cast("int")
    n_bytes = (step * bytes_per_token).cast("int")
    return (
        examples.withColumn("doc_tokens", _count_tokens("ids", bytes_per_token))
        .withColumn("step", max_length.cast("long"))
        .withColumn("start", explode(sequence(lit(0), doc_tokens - 1, step)))
        .select(
            monotonically_increasing_id().alias("piece_no"),
            "doc_id",
            "start",
            length.alias("length"),
            "doc_tokens",
            greatest(least(n_prompt - start, length), lit(0)).alias("n_prompt_tokens"),
            substr("ids", first_byte, n_bytes).alias("ids"),
        )
    )


def _count_tokens(column: str, bytes_per_token: int) -> Column:
    return (octet_length(column) / bytes_per_token).cast("long")


def _build_sequences(
    pieces: pa.Table, n_segments: list[int], sequence_ids: np.ndarray, dtype: np.dtype
) -> pa.Table:
    """Concatenate pieces, already in sequence order, into sequences of ``n_segments`` each."""
    columns = {name: pieces[name].combine_chunks() for name in pieces.column_names}
    ids, piece_offsets = flatten_values(columns["ids"], dtype)
    first_piece_indices = lengths_to_offsets(n_segments)
    sequence_offsets = piece_offsets[first_piece_indices]
    columns["offset"] = piece_offsets[:-1] - np.repeat(
        sequence_offsets[:-1], n_segments
    )
    fields = ["doc_id", "start", "length", "doc_tokens", "offset", "n_prompt_tokens"]
    segments = pa.StructArray.from_arrays([columns[name] for name in fields], fields)
    n_tokens = np.diff(sequence_offsets)
    n_prompt_tokens = np.add.reduceat(
        columns["n_prompt_tokens"].to_numpy(), first_piece_indices[:-1]
    )
    return pa.table(
        {
            "sequence_id": sequence_ids,
            "n_tokens": n_tokens,
            "n_loss_tokens": n_tokens - n_prompt_tokens,
            "segments": pa.ListArray.from_arrays(
                first_piece_indices.astype(np.int32), segments
            ),
            "ids": to_binary_array(ids.astype("<u4"), sequence_offsets),
        }
    )
