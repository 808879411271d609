"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tapehouse.llm.chats import ChatTemplate, chat_formatting, format_chats
from tests.llm.corpus import write_tables, make_dataframe


def flatten_conversations(conversations):
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_prefix_deduplication_matches_brute_force(spark, turns_per_part):
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("assistant", "a"), ("assistant", "é🙂")]
    conversations = {
        conv_id: rng.choices(turn_choices, k=rng.randint(1, 5))
        for conv_id in range(300)
    }
    expected = {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }
    turns_df = make_dataframe(
        spark, "conversations", flatten_conversations(conversations)
    )
    result_df = format_chats(turns_df, ChatTemplate("<", ">", ";"), turns_per_part)
    texts = defaultdict(str)
    trained_span_texts = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.n_turns <= turns_per_part
        assert row.n_copies == list(conversations.values()).count(
            conversations[row.conv_id]
        )
        texts[row.conv_id] += row.text
        trained_span_texts[row.conv_id] += [
            row.text[start:end] for start, end in row.trained_spans
        ]
    assert texts == {
        conv_id: "".join(f"<{role}>{text};" for role, text in turns)
        for conv_id, turns in expected.items()
    }
    assert trained_span_texts == {
        conv_id: [text for role, text in turns if role == "assistant"]
        for conv_id, turns in expected.items()
    }


def test_handles_nulls_ties_and_duplicates(spark, tmp_path):
    long_text = "z" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 7, "assistant", long_text),
    ]
    rows += [(None, 0, "user", "nobody's"), (2, 1, None, "")]
    rows += [
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (4, 5, "user", "y"),
        (4, 5, "user", "x"),
    ]
    results_by_id = {
        row.conv_id: row
        for row in chat_formatting(
            spark, write_tables(tmp_path, conversations=rows)
        ).collect()
    }
    assert {
        conv_id: (row.n_turns, row.n_copies) for conv_id, row in results_by_id.items()
    } == {1: (3, 1), 3: (2, 2)}
    expected_turns = [("unknown", ""), ("assistant", long_text), ("user", "last")]
    assert results_by_id[1].text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in expected_turns
    )


def test_empty_table(spark, tmp_path):
    assert chat_formatting(spark, write_tables(tmp_path, conversations=[])).count() == 0
