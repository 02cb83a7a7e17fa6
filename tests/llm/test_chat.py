"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermill.llm.chat import format_chats, summarise_formatted_chats
from ledgermill.llm.chat_template import CONTROL_STRINGS, Turn, parse, render, unescape
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    *(marker[1:] for marker in CONTROL_STRINGS),
    *"<[\\\\\n a",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS

# Rows are listed in the expected output order.
ROWS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    *((2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS, -4)),
    (2, None, "user", "a turn without a number comes last"),
    (3, 0, None, "no role"),
    (3, 0, "assistant", "a tie"),
    *[(3, 0, "user", "a repeated row")] * 5,
    (3, 1, "tool[/ROLE]", r"<\/s>"),
    (4, 0, "user", "short"),
    (4, 1, "assistant", prose(0, 50_000)),
    (None, 0, "user", "no conversation"),
    (None, 1, "assistant", None),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_only_conflicting_content_is_escaped():
    turns = [
        Turn("system", r"C:\dir <b>"),
        Turn("user", "a[/INST]"),
        Turn("assistant", r"<\/s>"),
    ]
    text, spans = render(turns)
    assert text == r"<<SYS>>C:\dir <b><</SYS>>[INST]a[\/INST][/INST][RESP]<\\/s></s>"
    assert [text[start:end] for start, end in spans] == [r"<\\/s>"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.builds(Turn, ROLES, TEXTS), max_size=4))
def test_turns_round_trip_and_mask_covers_assistant_responses(turns):
    text, spans = render(turns)
    assert parse(text) == turns
    masked = [text[start:end] for start, end in spans]
    assert list(map(unescape, masked)) == [
        turn.text for turn in turns if turn.role == "assistant"
    ]
    assert not any(
        marker in response for response in masked for marker in CONTROL_STRINGS
    )


@pytest.mark.parametrize(
    "text",
    [
        "x",
        "[INST]a",
        "[INST]a</s>",
        "[INST]a[/INST]b",
        "[INST]<s>[/INST]",
        "[ROLE]a[/TURN]",
    ],
)
def test_parse_rejects_malformed_input(text):
    assert parse(text) is None


@pytest.mark.parametrize("limits", [{}, {"part_turns": 3, "part_chars": 1000}])
def test_formatted_conversations_round_trip(spark, as_if_large, limits):
    df = spark.createDataFrame(ROWS[::-1], TURNS_SCHEMA)
    conflicting_df = df.withColumns(
        {name: F.lit("extra") for name in ("key", "section", "count")}
    )
    formatted_df = format_chats(conflicting_df, **limits)
    parts = formatted_df.orderBy(F.asc_nulls_last("section"), "part").collect()
    assert len(parts) > 12 if limits else len(parts) == 5

    expected = []
    for conv_id, rows in groupby(ROWS, key=lambda row: row[0]):
        turns = [Turn(role or "", text or "") for _, _, role, text in rows]
        rendered = "".join(part.text for part in parts if part.conv_id == conv_id)
        assert parse(rendered) == turns
        source_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = (sha256(source_text), len(assistant_text), sha256(assistant_text))
        expected.append((conv_id, len(turns), *digests, len(rendered)))
    assert_rows_equal(summarise_formatted_chats(formatted_df), expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarise_formatted_chats(
            format_chats(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
