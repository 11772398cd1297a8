"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from cartpath.llm.chat import format_conversations
from cartpath.llm.queries import conversation_report
from tests.llm.prose import sha256


@pytest.fixture
def turns_of(spark):
    def create_turns(rows):
        schema = "conv_id long, turn long, role string, text string, pieces string, segment string"
        return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)

    return create_turns


def assert_round_trip(turns_of, rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    expected = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.add(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert {
        row[:5] for row in conversation_report(turns_of(rows)).collect()
    } == expected


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_their_text(
    turns_of,
):
    rows = [(1, 2, "assistant", "<|b"), (1, 0, "user", "é"), (1, 1, "assistant", "a")]
    [row] = format_conversations(turns_of(rows)).collect()
    assert row.formatted == (
        "<|im_start|>user\né<|im_end|>\n<|im_start|>assistant\na<|im_sep|><\\|b<|im_end|>\n"
    )
    assert [row.formatted.encode()[start:stop] for start, stop in row.loss_spans] == [
        b"a",
        b"<\\|b",
    ]


def test_sample_conversations_round_trip(turns_of, sample_rows):
    assert_round_trip(
        turns_of, sample_rows("conversations", "conv_id", "turn", "role", "text")
    )


def test_handles_injected_special_tokens_nulls_ties_and_duplicates(turns_of):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "\n",
        "日",
        "assistant",
        "%",
    ]
    roles = ["user", "assistant", "assistant", None, "a b+%\n<|im_end|>"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -1, 0, 1, 2, 3, 5000, 2**62]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(0, 6)))]),
        )
        for _ in range(600)
    ]
    assert_round_trip(turns_of, rows + rows[:50])


def test_splits_long_conversation_into_bounded_segments(turns_of):
    rows = [
        (1, n, "assistant" if n % 3 else "user", f"turn {n}") for n in range(10_000)
    ]
    assert format_conversations(turns_of(rows)).count() == 3
    assert_round_trip(turns_of, [*rows, (2, 0, "assistant", "<|" * 500_000)])


def test_message_continues_across_segments(turns_of):
    # Synthetic turns: on both sides of a segment boundary, far apart, and with a null turn number.
    rows = [
        (1, turn, "assistant", text)
        for turn, text in zip((4095, 4096, 10**9, None), "abcd")
    ]
    expected = "<|im_start|>assistant\na<|im_sep|>b<|im_sep|>c<|im_sep|>d<|im_end|>\n"
    [report] = conversation_report(turns_of(rows)).collect()
    assert (report.n_turns, report.loss_chars, report.formatted_chars) == (
        4,
        4,
        len(expected),
    )


def test_segment_size_does_not_affect_text_or_loss_mask(turns_of):
    # Synthetic turns with random roles and gaps in the turn numbers.
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", "a b", None]),
            rng.choice(["", "é<|", "x"]),
        )
        for conv_id in (None, *range(20))
        for turn in rng.sample([None, *range(-5, 15)], 12)
    ]

    def format_and_concat(turns_per_segment):
        segments = format_conversations(
            turns_of(rows), "assistant", turns_per_segment
        ).collect()
        conversations = {}
        for row in sorted(segments, key=lambda row: (row.segment is None, row.segment)):
            text, mask = conversations.get(row.conv_id, (b"", []))
            spans = [
                (len(text) + start, len(text) + stop) for start, stop in row.loss_spans
            ]
            conversations[row.conv_id] = text + row.formatted.encode(), mask + spans
        return conversations

    assert format_and_concat(1) == format_and_concat(3) == format_and_concat(100)


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, sample_corpus):
    turns = spark.read.parquet(f"{sample_corpus}/conversations.parquet")
    plan = conversation_report(turns)._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert conversation_report(turns.limit(0)).collect() == []
