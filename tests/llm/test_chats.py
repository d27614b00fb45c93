"""Tests comparing conversation prefix trees with the same conversations formatted individually.

All chat turns are synthetic test data.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, spark_partition_id

from crosspaths.llm.chat_template import ChatTemplate
from crosspaths.llm.chats import (
    build_attention_mask,
    format_conversations,
    read_conversations,
)
from tests.llm.corpora import (
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.reserved]
TURN_START, TEXT_START, TURN_END = range(50_257, 50_260)


def to_turn_rows(conversations):
    items = conversations.items()
    return [
        (conv_id, i, *turn) for conv_id, turns in items for i, turn in enumerate(turns)
    ]


def make_branching_chats(n_chats, seed):
    """Generate chats that often share a prefix, are prefixes of each other, or are duplicates."""
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant"]
    return {
        conv_id: [
            (role, generate_text(5, rng.randrange(3)))
            for role in roles[: rng.randint(1, 5)]
        ]
        for conv_id in range(n_chats)
    }


def tokenize_conversation(turns):
    """Yield ``(token_id, is_target)`` for one conversation; only targets contribute to the loss."""
    for role, text in turns:
        yield from (
            (token, False)
            for token in [TURN_START, *reference_token_ids(role), TEXT_START]
        )
        yield from (
            (token, role == "assistant")
            for token in reference_token_ids(TEMPLATE.escape(text))
        )
        yield TURN_END, False


def get_attended_positions(turn):
    """Return the positions that the last token of a turn attends to."""
    return [
        i
        for span in [*turn["ancestors"], turn]
        for i in range(span["start"], span["end"])
    ]


def toy_model_loss(ids, position_ids, loss_weights, mask):
    """Compute the weighted next-token loss of two attention layers with fixed random parameters."""
    rng = np.random.default_rng(0)
    ids = np.asarray(ids) % 509
    token_embeddings, position_embeddings = rng.normal(size=(2, 509, 8))
    hidden = token_embeddings[ids] + position_embeddings[np.asarray(position_ids)]
    for w_query, w_key, w_value in rng.normal(scale=0.3, size=(2, 3, 8, 8)):
        attention = np.exp((hidden @ w_query) @ (hidden @ w_key).T) * mask
        hidden = (
            hidden + attention / attention.sum(axis=1, keepdims=True) @ hidden @ w_value
        )
    logits = hidden[:-1] @ token_embeddings.T
    cross_entropy = (
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(logits)), ids[1:]]
    )
    return cross_entropy @ np.asarray(loss_weights[1:])


FRAGMENT_STRATEGY = st.sampled_from(
    [*CONTROL_TOKENS, *(token[1:] for token in CONTROL_TOKENS), *"<[\\|>a\n"]
)


@settings(max_examples=500, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FRAGMENT_STRATEGY, max_size=8).map("".join))
def test_escaping_removes_control_tokens_and_round_trips(text):
    escaped = TEMPLATE.escape(text)

    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert TEMPLATE.parse(escaped.join(TEMPLATE.markers) * 2) == [(text, text)] * 2


def test_ordinary_text_is_not_escaped():
    text = r"if a[\i] < b: print('<span> C:\dir [INSTALL]')"

    assert TEMPLATE.escape(text) == text
    assert TEMPLATE.escape(r"</s><\/s>") == r"<\/s><\\/s>"


@pytest.mark.parametrize(
    "reserved", [("<<SYS>>",), ("#",), ("",), ("\\n",), ("<s>", "<s>x")]
)
def test_rejects_control_tokens_that_cannot_be_escaped_reversibly(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=reserved)


def test_small_prefix_tree_matches_expected_layout(spark, tokenizer):
    question = ("user", "a")
    chats = {
        1: [question, ("bot", "c")],
        2: [question, ("bot", "b"), ("user", "d")],
        3: [question],
    }
    chats[4] = chats[1]
    template = ChatTemplate(learned_roles=("bot",), learns_turn_end=True)
    turns = make_df(spark, to_turn_rows(chats), TURNS_SCHEMA)

    (row,) = format_conversations(turns, tokenizer, template).collect()

    depth_first = [*chats[2], ("bot", "c")]
    assert row["ids"] == [token for token, _ in tokenize_conversation(depth_first)]
    assert row["position_ids"] == [*range(15), *range(5, 10)]
    assert row["loss_weights"] == [0] * 8 + [1, 1] + [0] * 8 + [2, 2]
    assert row["turns"] == [
        (0, 5, []),
        (5, 10, [(0, 5)]),
        (10, 15, [(0, 10)]),
        (15, 20, [(0, 5)]),
    ]
    assert row["conversations"] == [(3, 0), (2, 2), (1, 3), (4, 3)]


@pytest.mark.parametrize(
    ("session", "limits"),
    [("spark", {}), ("cluster_like", {"max_tokens": 200, "group_bytes": 4_000})],
)
def test_attention_context_matches_standalone_conversation(
    request, tokenizer, session, limits
):
    chats = make_branching_chats(300, seed=1) | {
        1_000: [("user", "on my own"), ("assistant", "yes")]
    }
    spark = request.getfixturevalue(session)
    turns = make_df(spark, to_turn_rows(chats), TURNS_SCHEMA).repartition(4)

    sequences = format_conversations(turns, tokenizer, **limits).collect()

    seen_conv_ids = []
    for row in sequences:
        weights = [0] * len(row["ids"])
        for conv_id, last_turn in row["conversations"]:
            positions, expected = get_attended_positions(row["turns"][last_turn]), list(
                tokenize_conversation(chats[conv_id])
            )
            assert [row["ids"][i] for i in positions] == [
                token for token, _ in expected
            ]
            assert [row["position_ids"][i] for i in positions] == list(
                range(len(expected))
            )
            for i, (_, is_target) in zip(positions, expected):
                weights[i] += is_target
            seen_conv_ids.append(conv_id)
        paths = [
            tuple(row["ids"][i] for i in get_attended_positions(turn))
            for turn in row["turns"]
        ]
        assert len(set(paths)) == len(paths)
        assert row["loss_weights"] == weights
        assert len(weights) <= limits.get("max_tokens", 8_192)
    n_prefixes = len(
        {tuple(chat[: n + 1]) for chat in chats.values() for n in range(len(chat))}
    )
    n_nodes = sum(len(row["turns"]) for row in sequences)
    assert sorted(seen_conv_ids) == sorted(chats)
    assert n_prefixes < n_nodes < turns.count() / 2 if limits else n_nodes == n_prefixes


def test_prefix_tree_loss_matches_standalone_conversations(spark, tokenizer):
    chats = make_branching_chats(60, seed=3)
    standalone = [list(zip(*tokenize_conversation(turns))) for turns in chats.values()]
    expected = sum(
        toy_model_loss(ids, range(len(ids)), weights, np.tri(len(ids)))
        for ids, weights in standalone
    )

    turns = make_df(spark, to_turn_rows(chats), TURNS_SCHEMA)
    trees = format_conversations(turns, tokenizer, max_tokens=400).collect()

    def compute_loss(mask_fn):
        columns = ("ids", "position_ids", "loss_weights")
        return sum(
            toy_model_loss(*(row[name] for name in columns), mask_fn(row))
            for row in trees
        )

    assert compute_loss(
        lambda row: build_attention_mask(row["turns"])
    ) == pytest.approx(expected, rel=1e-9)
    assert compute_loss(lambda row: np.tri(len(row["ids"]))) != pytest.approx(
        expected, rel=1e-4
    )
    assert (
        sum(len(row["ids"]) for row in trees)
        < sum(len(ids) for ids, _ in standalone) / 2
    )


def test_prefix_trees_are_independent_of_arrow_batch_size(spark, tokenizer):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = to_turn_rows(make_branching_chats(40, seed=2))

    actual, expected = (
        sorted(
            format_conversations(
                make_df(session, rows, TURNS_SCHEMA), tokenizer
            ).collect()
        )
        for session in (small_batch_session, spark)
    )

    assert actual == expected


@pytest.mark.parametrize("question", ["string(id)", "'the same again'"])
def test_shared_prefix_or_duplicate_conversations_do_not_skew_tasks(
    unaided, tokenizer, question
):
    turns = unaided.range(6_000).selectExpr(
        "id AS conv_id",
        f"stack(2, 0, 'system', 'Be brief.', 1, 'user', {question}) AS (turn, role, text)",
    )

    sequences = format_conversations(turns, tokenizer, group_bytes=10_000)

    sizes = sequences.select(spark_partition_id(), size("conversations")).toDF(
        "task", "n"
    )
    counts_per_task = [n for _, n in sizes.groupBy("task").sum("n").collect()]
    assert sum(counts_per_task) == 6_000
    assert max(counts_per_task) < 6_000 / 6


def test_edge_case_rows_round_trip(spark, tokenizer):
    injection = "".join(CONTROL_TOKENS) + r"<\|im_end|>"
    rows = [
        (1, 0, "user", injection),
        (1, 1, "assistant", injection),
        (1, 2, injection + "\n", "role"),
    ]
    rows += [
        (2, 0, "assistant", "ends in <"),
        (2, 1, "assistant", r"\/s> 語😀"),
        (2, 2, "user", ""),
    ]
    rows += [
        (3, None, "user", "no number"),
        (3, 5, None, None),
        (3, -1, "assistant", None),
    ]
    rows += [
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
        *[(4, 0, "assistant", " twice ")] * 2,
    ]
    rows += [
        (5, 0, "assistant", generate_text(30_000, "long")),
        (6, 0, "assistant", generate_text(30_000, "long")),
    ]
    rows += [(None, 1, "assistant", "nameless"), (None, 0, "user", injection)]
    turns = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)).selectExpr(
        "*", "1 AS turns"
    )
    expected = defaultdict(list)
    filled = (
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, _, *message in sorted(
        filled, key=lambda row: (row[1] is None, row[1:])
    ):
        expected[conv_id].append(tuple(message))

    sequences = format_conversations(turns, tokenizer).withColumn("formatted", lit(0))
    actual = read_conversations(sequences, tokenizer).collect()

    assert len(actual) == len(expected)
    for conv_id, formatted, turns, loss_text in actual:
        assert turns == expected[conv_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert [formatted.count(token) for token in CONTROL_TOKENS] == [
            len(turns)
        ] * 3 + [0] * 5


def test_read_conversations_skips_sequences_with_null_columns(spark, tokenizer):
    formatted = format_conversations(
        make_df(spark, [(1, 0, "assistant", "yes")], TURNS_SCHEMA), tokenizer
    )
    valid_df = spark.createDataFrame(formatted.toArrow())
    sequences = valid_df.union(valid_df)
    for name in ("ids", "loss_weights", "turns", "conversations"):
        sequences = sequences.union(valid_df.withColumn(name, lit(None)))

    actual = read_conversations(sequences, tokenizer)

    assert actual.select("conv_id", "loss_text").collect() == [(1, "yes")] * 2


def test_empty_input_produces_no_sequences(spark, tokenizer):
    sequences = format_conversations(make_df(spark, [], TURNS_SCHEMA), tokenizer)

    assert read_conversations(sequences, tokenizer).isEmpty()
