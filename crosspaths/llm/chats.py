"""Format conversations for training, deduplicating shared prefixes.

Conversations that share their first turns, such as a system prompt or a question with several
answers, form a prefix tree. A training sequence stores one tree in depth-first order. Position ids
and attention spans give each token exactly the context it has in its own conversation, so a model
computes the same result as on the separate conversations, with fewer tokens.

Conversations are grouped using only hashes. Text is shuffled once for conversations with no shared
prefix, and twice for the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    lead,
    max_by,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crosspaths.llm import chat_trees
from crosspaths.llm.batches import BLOCK_BYTES, prepare_workers
from crosspaths.llm.chat_template import ChatTemplate
from crosspaths.llm.columns import null_to_empty
from crosspaths.llm.tokenizing import SharedTokenizer
from crosspaths.operators.joins import join_on, lookup
from crosspaths.operators.sieve import sift
from crosspaths.sources.scratch import materialize

# Per-turn overhead added to the text size, so that empty turns also count towards the group size.
_BYTES_PER_TURN = 64


def format_conversations(
    turns: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_tokens: int = 8_192,
    group_bytes: int = 1 << 20,
) -> DataFrame:
    """Merge the conversations in ``turns(conv_id, turn, role, text)`` into training sequences.

    Each sequence has per-token ``ids``, ``position_ids`` and ``loss_weights``. The template's three
    markers use the first ids after the tokenizer's vocabulary. A weight is 0 outside the loss mask,
    and otherwise the number of conversations sharing the token. ``turns`` lists each turn's
    ``start`` and ``end`` and the half-open spans of its ``ancestors``: a token attends to those
    spans and causally to its own turn. ``conversations`` maps each ``conv_id`` to its ``last_turn``.

    Each conversation is fully contained in exactly one sequence. A tree that would exceed
    ``max_tokens`` continues in a new sequence that repeats the shared turns; a single conversation
    over the limit is never truncated. A prefix shared by more than about ``group_bytes`` of
    conversations is split by branch across multiple tasks.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns, and rows with a null id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(turns.sparkSession)
    turns = turns.select(
        col("conv_id").cast("long"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    shared_df, unshared_df = sift(
        turns, _find_shared_prefix_conversations(turns), "conv_id"
    )
    grouped_df = (
        join_on(
            _assemble_conversations(shared_df),
            _groups(shared_df, group_bytes),
            ["conv_id"],
        )
        .repartition("group")
        .sortWithinPartitions("group", "turns", "conv_id")
    )
    pack_sequences = partial(
        chat_trees.lay_out,
        tokenizer=tokenizer,
        template=template,
        max_tokens=max_tokens,
    )
    return grouped_df.unionByName(
        _assemble_conversations(unshared_df), allowMissingColumns=True
    ).mapInArrow(pack_sequences, from_arrow_schema(chat_trees.SEQUENCE_SCHEMA))


def read_conversations(
    sequences: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Reconstruct each conversation and its loss text from the tokens it can attend to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` with their original ``role`` and
    ``text``, and ``loss_text``: all text under the loss mask, unescaped and concatenated.
    Requires a byte-level tokenizer. Sequences with null ids, weights, turns or conversations are
    skipped, and duplicate sequences are each decoded. Other columns are ignored, and empty input
    returns no rows.
    """
    prepare_workers(sequences.sparkSession)
    decode_sequences = partial(
        chat_trees.trace_back,
        tokenizer=tokenizer,
        template=template,
        max_bytes=BLOCK_BYTES,
    )
    valid_df = sequences.select(
        "ids", "loss_weights", "turns", "conversations"
    ).dropna()
    return valid_df.mapInArrow(
        decode_sequences, from_arrow_schema(chat_trees.CONVERSATION_SCHEMA)
    )


def build_attention_mask(turns: Sequence[Mapping]) -> np.ndarray:
    """Build a dense mask from a sequence's ``turns``, true where token ``i`` attends to token ``j``.

    A token under the loss mask is never first in its turn, so standard next-token prediction from
    the previous position still applies.
    """
    n_tokens = max((turn["end"] for turn in turns), default=0)
    mask = np.zeros((n_tokens, n_tokens), bool)
    for turn in turns:
        turn_slice = slice(turn["start"], turn["end"])
        mask[turn_slice, turn_slice] = np.tri(
            turn_slice.stop - turn_slice.start, dtype=bool
        )
        for span in turn["ancestors"]:
            mask[turn_slice, span["start"] : span["end"]] = True
    return mask


def _turn_sort_key(*tiebreakers: Column | str) -> Column:
    return struct(col("turn").isNull().alias("is_last"), "turn", *tiebreakers)


def _hash_turns(turns: DataFrame) -> DataFrame:
    n_bytes = octet_length("text") + _BYTES_PER_TURN
    return turns.select(
        "conv_id",
        "turn",
        xxhash64("role", "text").alias("digest"),
        n_bytes.alias("n_bytes"),
    )


def _assemble_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation, with its ``turns`` in order."""
    sorted_turns = sort_array(
        collect_list(_turn_sort_key(struct("role", "text").alias("said")))
    )
    return turns.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def _find_shared_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that shares its first turn with another."""
    first_digest = F.min(_turn_sort_key("digest"))["digest"].alias("digest")
    first_turns_df = materialize(
        _hash_turns(turns).groupBy("conv_id").agg(first_digest), "openings"
    )
    shared_df = materialize(
        first_turns_df.groupBy("digest").count().where("count > 1"), "shared-openings"
    )
    return materialize(
        lookup(first_turns_df, shared_df, "digest", "left_semi").drop("digest"),
        "sharing",
    )


def _groups(turns: DataFrame, group_bytes: int) -> DataFrame:
    """Return ``(conv_id, group)`` assignments. Each group is merged by a single task.

    Conversations are grouped by their first turn, unless their total size exceeds ``group_bytes``.
    In that case the tree is split below each skewed prefix: its non-skewed branches are kept intact
    and hash-partitioned into as many groups as the prefix's total size requires. Conversations
    that end at a skewed prefix are distributed the same way.
    """
    conv_window = Window.partitionBy("conv_id")
    turn_window = conv_window.orderBy(_turn_sort_key("digest"))
    prefix_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefixes_df = materialize(
        _hash_turns(turns)
        .withColumn("depth", row_number().over(turn_window))
        .withColumn("prefix", bit_xor(xxhash64("depth", "digest")).over(prefix_window))
        .withColumn(
            "branch", coalesce(lead("digest").over(turn_window), xxhash64("conv_id"))
        )
        .withColumn("weight", F.sum("n_bytes").over(conv_window))
        .select("conv_id", "depth", "prefix", "branch", "weight"),
        "prefixes",
    )
    skewed_prefixes_df = materialize(
        prefixes_df.groupBy("prefix")
        .agg(ceil(F.sum("weight") / group_bytes).alias("n_groups"))
        .where(col("n_groups") > 1),
        "heavy-prefixes",
    )
    salt = pmod("branch", "n_groups")
    return (
        lookup(prefixes_df, skewed_prefixes_df, "prefix", "left")
        .where(salt.isNotNull() | (col("depth") == 1))
        .groupBy("conv_id")
        .agg(max_by(xxhash64("prefix", salt), "depth").alias("group"))
    )
