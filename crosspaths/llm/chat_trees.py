"""Pack conversations into prefix trees of turns, and reconstruct them from those trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosspaths.llm.batches import Batches, flatten_values, lengths_to_offsets
from crosspaths.llm.chat_template import ChatTemplate
from crosspaths.llm.tokenizing import SharedTokenizer

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_MEMBER_FIELDS = [("conv_id", pa.int64()), ("last_turn", pa.int32())]

SEQUENCE_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_weights": pa.list_(pa.int32()),
        "turns": pa.list_(
            pa.struct([*_SPAN_FIELDS, ("ancestors", pa.list_(pa.struct(_SPAN_FIELDS)))])
        ),
        "conversations": pa.list_(pa.struct(_MEMBER_FIELDS)),
    }
)

CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_text": pa.string(),
    }
)


class _EncodedTurn(NamedTuple):
    """A turn's 32-bit token ids, including markers, and the slice covered by the loss mask."""

    ids: bytes
    learned: slice

    @property
    def n_tokens(self) -> int:
        return len(self.ids) // 4


@dataclass
class _Node:
    turn: _EncodedTurn
    start: int
    ancestors: list[tuple[int, int]]
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + self.turn.n_tokens

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token spans of this node and its ancestors, merging adjacent spans."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _PrefixTree:
    """Prefix tree for one sequence. Conversations arrive sorted, so nodes are added depth-first."""

    def __init__(self, group: int | None) -> None:
        self._group, self._n_tokens = group, 0
        self._nodes: list[_Node] = []
        self._path: list[int] = []
        self._members: list[tuple[int | None, int]] = []

    def has_room(
        self, group: int | None, turns: Sequence[_EncodedTurn], max_tokens: int
    ) -> bool:
        if (
            group is None
            or group != self._group
            or not (n_shared := self._n_shared(turns))
        ):
            return False
        n_new_tokens = sum(turn.n_tokens for turn in turns[n_shared:])
        return n_new_tokens == 0 or self._n_tokens + n_new_tokens <= max_tokens

    def add(self, conv_id: int | None, turns: Sequence[_EncodedTurn]) -> None:
        del self._path[self._n_shared(turns) :]
        for turn in turns[len(self._path) :]:
            ancestors = self._nodes[self._path[-1]].lineage() if self._path else []
            self._path.append(len(self._nodes))
            self._nodes.append(_Node(turn, self._n_tokens, ancestors))
            self._n_tokens += turn.n_tokens
        for node_idx in self._path:
            self._nodes[node_idx].n_conversations += 1
        self._members.append((conv_id, self._path[-1]))

    def row(self) -> dict:
        positions = np.arange(self._n_tokens, dtype=np.int32)
        weights = np.zeros(self._n_tokens, np.int32)
        for node in self._nodes:
            n_prefix_tokens = sum(end - start for start, end in node.ancestors)
            positions[node.start : node.end] -= node.start - n_prefix_tokens
            weights[node.start : node.end][node.turn.learned] = node.n_conversations
        return {
            "ids": np.frombuffer(
                b"".join(node.turn.ids for node in self._nodes), np.int32
            ),
            "position_ids": positions,
            "loss_weights": weights,
            "turns": [(node.start, node.end, node.ancestors) for node in self._nodes],
            "conversations": self._members,
        }

    def _n_shared(self, turns: Sequence[_EncodedTurn]) -> int:
        matches = [
            self._nodes[node_idx].turn == turn
            for node_idx, turn in zip(self._path, turns)
        ]
        return [*matches, False].index(False)


def lay_out(
    batches: Batches,
    tokenizer: SharedTokenizer,
    template: ChatTemplate,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Pack ``(group, conv_id, turns)`` rows into ``SEQUENCE_SCHEMA`` batches.

    Input must be sorted by group and turns. Only the unfinished tree is retained between batches.
    """
    trees: list[_PrefixTree] = []
    for batch in batches:
        encoded = _encode_conversations(batch["turns"], tokenizer, template)
        groups = batch["group"].to_pylist()
        conv_ids = batch["conv_id"].to_pylist()
        for group, conv_id, turns in zip(groups, conv_ids, encoded):
            if not (trees and trees[-1].has_room(group, turns, max_tokens)):
                trees.append(_PrefixTree(group))
            trees[-1].add(conv_id, turns)
        yield pa.RecordBatch.from_pylist(
            [tree.row() for tree in trees[:-1]], SEQUENCE_SCHEMA
        )
        del trees[:-1]
    yield pa.RecordBatch.from_pylist([tree.row() for tree in trees], SEQUENCE_SCHEMA)


def _encode_conversations(
    conversations: pa.Array, tokenizer: SharedTokenizer, template: ChatTemplate
) -> list[list[_EncodedTurn]]:
    """Encode the turns of each conversation, tokenizing each distinct role and text only once."""

    def tokenize(strings: pa.Array) -> list[np.ndarray]:
        distinct = strings.dictionary_encode()
        escaped = pa.array(
            map(template.escape, distinct.dictionary.to_pylist()), pa.string()
        )
        ids, offsets = flatten_values(tokenizer.encode(escaped), tokenizer.dtype)
        return [ids[offsets[i] : offsets[i + 1]] for i in distinct.indices.to_numpy()]

    turn_start, text_start, turn_end = (
        [tokenizer.vocabulary_size + i] for i in range(3)
    )
    roles, texts = conversations.flatten().flatten()
    turns = []
    for role, role_ids, text_ids in zip(
        roles.to_pylist(), tokenize(roles), tokenize(texts)
    ):
        ids = np.concatenate(
            [turn_start, role_ids, text_start, text_ids, turn_end], dtype=np.int32
        )
        loss_start = len(role_ids) + 2
        n_loss_tokens = len(text_ids) + template.learns_turn_end
        loss_span = slice(
            loss_start, loss_start + n_loss_tokens * (role in template.learned_roles)
        )
        turns.append(_EncodedTurn(ids.tobytes(), loss_span))
    conv_offsets = lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
    return [turns[start:end] for start, end in pairwise(conv_offsets)]


def trace_back(
    batches: Batches, tokenizer: SharedTokenizer, template: ChatTemplate, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decode ``SEQUENCE_SCHEMA`` batches into ``CONVERSATION_SCHEMA`` batches.

    Each output batch holds about ``max_bytes`` of text.
    """
    token_bytes = pa.concat_arrays(
        [tokenizer.spellings(), pa.array(template.markers, pa.binary())]
    )
    rows, n_bytes = [], 0
    for conv_id, ids, weights in _iter_conversation_paths(batches):
        content, offsets = flatten_values(token_bytes.take(ids))
        is_loss_text = (weights > 0) & (ids < tokenizer.vocabulary_size)
        bounds = offsets[
            np.flatnonzero(np.diff(is_loss_text, prepend=False, append=False))
        ]
        loss_texts = (
            content[start:end].tobytes().decode()
            for start, end in bounds.reshape(-1, 2)
        )
        formatted = content.tobytes().decode()
        rows.append(
            {
                "conv_id": conv_id,
                "formatted": formatted,
                "turns": template.parse(formatted),
                "loss_text": "".join(map(template.unescape, loss_texts)),
            }
        )
        if (n_bytes := n_bytes + len(content)) >= max_bytes:
            yield pa.RecordBatch.from_pylist(rows, CONVERSATION_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CONVERSATION_SCHEMA)


def _iter_conversation_paths(
    batches: Batches,
) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Yield each ``conv_id`` with the ids and loss weights of the tokens its last token attends to."""
    for batch in batches:
        for i in range(len(batch)):
            ids, weights = (
                batch[name][i].values.to_numpy() for name in ("ids", "loss_weights")
            )
            for conversation in batch["conversations"][i].as_py():
                last_turn = batch["turns"][i][conversation["last_turn"]].as_py()
                spans = [*last_turn["ancestors"], last_turn]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                yield conversation["conv_id"], ids[indices], weights[indices]
