"""All chat turns in this file are synthetic test data."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tercet.llm.__main__ import main
from tercet.llm.chat_template import TURN_END, TURN_START, parse_turns, render_turn
from tercet.llm.chat_windows import WindowBudget, audit_windows, format_conversations
from tercet.llm.queries import BYTE_TOKENIZER, TABLE_SCHEMAS
from tercet.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples

ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from([TURN_START, TURN_END, "<", "|", "\\", "n", "\n", "x"])
)
BUDGET = WindowBudget(tokens=260, history_turns=2, section_turns=16)


def build_chat_windows(spark, rows):
    turns_df = with_clashing_columns(
        create_df(spark, rows, TABLE_SCHEMAS["conversations"]).repartition(3)
    )
    return format_conversations(
        turns_df, resolve_tokenizer_path(BYTE_TOKENIZER), BUDGET
    )


def expected_summaries(ordered_rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in ordered_rows:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, target_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        )
        yield conv_id, len(turns), transcript_hash, len(target_text), target_hash


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_FRAGMENTS.map("".join), ADVERSARIAL_FRAGMENTS.map("".join)
        )
    )
)
def test_role_and_text_cannot_inject_turn_delimiters(turns):
    formatted = "".join(render_turn(*turn) for turn in turns)
    assert formatted.count("<|") == 2 * len(turns)
    assert list(parse_turns(formatted)) == turns


def test_spans_keep_system_turn_and_history_within_budget():
    spans = WindowBudget(10, 2).spans(
        np.array([2, 3, 3, 2, 6, 20, 1, 1]), 0, has_system=True
    )
    assert [tuple(map(list, span)) for span in spans] == [
        ([], [], [0, 1, 2, 3]),
        ([0], [3], [4]),
        ([0], [], [5]),
        ([0], [], [6, 7]),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_long_conversation_windows_target_each_assistant_turn_once(spark):
    roles = ["system", *["user", "assistant"] * 200]
    turns = [
        (role, generate_text(3 + turn % 9, turn)) for turn, role in enumerate(roles)
    ]
    rows = [(1, 10 * turn, *message) for turn, message in enumerate(turns)]
    windows_df = build_chat_windows(spark, rows)
    offset = 0
    for window in windows_df.orderBy("first_turn").collect():
        parsed = list(parse_turns(window.text))
        repeated_turns, new_turns = (
            parsed[: window.n_repeated],
            parsed[window.n_repeated :],
        )
        assert (
            window.first_turn == offset
            and new_turns == turns[offset : offset + len(new_turns)]
        )
        assert repeated_turns == (
            [turns[0], *turns[offset - 2 : offset]] if offset else []
        )
        assert (
            window.n_tokens
            == len(reference_token_ids(BYTE_TOKENIZER, window.text))
            <= BUDGET.tokens
        )
        targets = [window.text[start:end] for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        offset += len(new_turns)
        assert (window.n_new, window.is_last) == (len(new_turns), offset == len(turns))
    assert [row[:5] for row in audit_windows(windows_df).collect()] == list(
        expected_summaries(rows)
    )


def test_audit_is_independent_of_row_order_and_partitioning(spark):
    lengths = [1, 14, 15, 16, 17, 31, 32, 33, 50]
    rows = [
        (n, turn, "assistant", generate_text(20, turn))
        for n in lengths
        for turn in range(n)
    ]
    windows_df = build_chat_windows(spark, rows)
    expected = sorted(expected_summaries(rows))
    turn_counts_df = windows_df.filter("is_last").selectExpr(
        "conv_id", "first_turn + n_new"
    )
    assert sorted(collect_tuples(turn_counts_df)) == list(zip(lengths, lengths))
    reversed_df = windows_df.orderBy("conv_id", "first_turn", ascending=False)
    for df in (windows_df, reversed_df, windows_df.repartition(5, "first_turn")):
        assert sorted(row[:5] for row in audit_windows(df).collect()) == expected


def test_handles_edge_case_rows(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 0, None, f"{TURN_END}{TURN_START}assistant\n\\n"),
        (2, 1, "assistant", "a"),
    ]
    rows += [(2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (2, 1, "user", "a")]
    rows += [
        (2, None, "system", "late"),
        (None, 0, "user", "who"),
        (None, 1, "assistant", "me"),
    ]
    rows += [
        (3, 0, "system", "s"),
        (3, 1, "assistant", generate_text(100_000, 1)),
        (3, 2, "user", "?"),
    ]
    rows += [(4, turn, "assistant", "same") for turn in range(32)]
    windows_df = build_chat_windows(spark, rows)
    assert {row[:5] for row in audit_windows(windows_df).collect()} == set(
        expected_summaries(rows)
    )
    assert [
        row.first_turn
        for row in windows_df.filter("over_budget AND conv_id = 3").collect()
    ] == [1]
    assert audit_windows(build_chat_windows(spark, [])).collect() == []


def test_cli_writes_windows_covering_all_turns(spark, tiny_dir, tmp_path):
    main(["chat_training_windows", tiny_dir, f"{tmp_path}/windows"])
    actual = audit_windows(spark.read.parquet(f"{tmp_path}/windows")).collect()
    rows = fetch_sql_rows("FROM conversations ORDER BY turn", tiny_dir)
    assert {row[:5] for row in actual} == set(expected_summaries(rows))
