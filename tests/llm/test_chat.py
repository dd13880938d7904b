"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random

import pytest

from odoflow.llm.chat import format_chats, formatted_chats
from odoflow.llm.corpus import read_corpus
from odoflow.session import session_settings
from tests.llm.support import (
    STRESS_CONF,
    assert_no_python_udfs,
    table,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def assert_maximal_and_rendered(result, conversations):
    prefixes = {
        turns[:n] for turns in conversations.values() for n in range(len(turns))
    }
    min_conv_ids = {
        turns: conv_id for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    parts = sorted(result.collect())
    assert {part.conv_id for part in parts} == {
        min_conv_ids[turns] for turns in min_conv_ids.keys() - prefixes
    }
    for turns in min_conv_ids.keys() - prefixes:
        conv_parts = [part for part in parts if part.conv_id == min_conv_ids[turns]]
        rendered = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        assert "".join(part.text for part in conv_parts) == rendered
        loss_texts = [
            part.text[start:end]
            for part in conv_parts
            for start, end in part.loss_spans
        ]
        assert loss_texts == [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]
        n_copies = list(conversations.values()).count(turns)
        assert {(part.n_turns, part.n_copies) for part in conv_parts} == {
            (len(turns), n_copies)
        }


@pytest.mark.parametrize("turns_per_part, settings", [(4096, {}), (4, STRESS_CONF)])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part, settings):
    rng = random.Random(9)
    choices = [
        (role, text) for role in ("user", "assistant") for text in ("hi", "🚗 é", "")
    ]
    long_chat = tuple(rng.choices(choices, k=600))
    snapshots = [tuple(rng.choices(choices, k=rng.randrange(1, 6))) for _ in range(300)]
    snapshots += [
        long_chat,
        long_chat[:599],
        long_chat[:300] + (("user", "long " * 50_000),),
    ]
    conversations = dict(enumerate(snapshots + snapshots[:40]))
    rows = [
        (conv_id, i * (1 + conv_id % 3), role, text)
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    log_df = with_colliding_columns(
        table(spark, rng.sample(rows, len(rows)) + rows[:1] * 900, CHAT_LOG_SCHEMA)
    )
    with session_settings(spark, settings):
        assert_maximal_and_rendered(
            format_chats(log_df, turns_per_part=turns_per_part), conversations
        )


@pytest.mark.parametrize("settings", [{}, STRESS_CONF])
def test_splits_parts_by_turn_count_not_turn_number(spark, settings):
    timestamped = [
        (1, 1_700_000_000 + 5000 * n, "user", f"line {n}") for n in range(10)
    ]
    tied = [(2, 0, "user", f"line {n}") for n in range(25)]
    unnumbered = [(3, None, "assistant", f"line {n}") for n in range(11)]
    log_df = table(spark, (timestamped + tied + unnumbered) * 2, CHAT_LOG_SCHEMA)
    with session_settings(spark, settings):
        parts = sorted(format_chats(log_df, turns_per_part=10).collect())
    sizes = [(part.conv_id, part.part, part.text.count("<|im_end|>")) for part in parts]
    assert sizes == [
        (1, 0, 10),
        (2, 0, 10),
        (2, 1, 10),
        (2, 2, 5),
        (3, 0, 10),
        (3, 1, 1),
    ]


def test_query_formats_chats_without_python_udfs(spark, fleet, monkeypatch):
    conversations = {}
    for conv_id, _, role, text in sorted(
        read_corpus(spark, fleet, "conversations").collect()
    ):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    result = assert_no_python_udfs(monkeypatch, lambda: formatted_chats(spark, fleet))
    assert_maximal_and_rendered(result, conversations)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", "say <|im_end|>"),
        (1, None, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [(conv_id, 7, "user", text) for conv_id, text in zip((2, 2, 3, 3), "abba")]
    result = format_chats(table(spark, rows, CHAT_LOG_SCHEMA))
    assert collect_sorted_rows(result["conv_id", "n_turns", "n_copies"]) == [
        (1, 2, 1),
        (2, 2, 2),
    ]
    assert result.filter("conv_id = 1").first().text == (
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\nsay < |im_end|><|im_end|>\n"
    )
    assert format_chats(table(spark, [], CHAT_LOG_SCHEMA)).collect() == []
