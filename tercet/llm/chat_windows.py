"""Split conversations into training windows within a token budget.

A window contains the conversation's system turn, a few history turns, and as many new turns as fit.
Loss applies only to the text of new assistant turns, so each is a target exactly once. Windows also
end at fixed turn intervals, so a very long conversation can be processed by many tasks in parallel.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tercet.llm.batches import lengths_to_offsets, map_to_records, sanitised_text
from tercet.llm.chat_template import parse_turns, render_turn, text_span, unescape
from tercet.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_library_encoder
from tercet.operators.joins import broadcast_if_small
from tercet.operators.ordered import OrderedGroups
from tercet.operators.ranges import explode_range
from tercet.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"
WINDOWS_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated bigint, n_new bigint, is_last boolean, "
    "n_tokens bigint, over_budget boolean, text string, "
    "loss_spans array<struct<start bigint, end bigint>>"
)
SUMMARIES_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
# Maximum number of windows buffered while checking whether they form a complete conversation.
MAX_BUFFERED_WINDOWS = 256

_TURN_SORT_KEYS = ("unnumbered", "turn", "role", "opening", "digest")


@dataclass(frozen=True)
class WindowBudget:
    """Limits each window to ``tokens`` tokens, including up to ``history_turns`` repeated turns.

    A window boundary is forced after every ``section_turns`` turns.
    """

    tokens: int = 2048
    history_turns: int = 2
    section_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be from 0 to below section_turns")

    def spans(
        self, token_counts: np.ndarray, start: int, has_system: bool
    ) -> Iterator[tuple[range, ...]]:
        """Yield each window's system, history and new turn ranges, beginning at turn ``start``."""
        offsets = lengths_to_offsets(token_counts)
        while start < len(token_counts):
            n_system = int(has_system and start > 0)
            capacity = self.tokens - offsets[n_system]
            earliest_fit = np.searchsorted(offsets, offsets[start + 1] - capacity)
            history_start = min(
                start, max(start - self.history_turns, n_system, earliest_fit)
            )
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[history_start] + capacity, "right")
                - 1,
            )
            yield range(n_system), range(history_start, start), range(start, end)
            start = end


def _get_section_context(df: DataFrame, section_size: int) -> DataFrame:
    """Return each section's repeated system turn and whether another section follows it.

    Only conversations with multiple sections are included.
    """
    turn = struct(
        *_TURN_SORT_KEYS, when(col("role") == SYSTEM, col("text")).alias("text")
    )
    last_section = expr(f"(count(*) - 1) div {section_size}").alias("last")
    long_chats_df = (
        df.groupBy("chat")
        .agg(F.min(turn).alias("opener"), last_section)
        .filter("last > 0")
    )
    system_turn = struct(
        lit(0).cast("bigint").alias("position"), "opener.role", "opener.text"
    )
    repeats_system = (col("section") > 0) & (col("opener.role") == SYSTEM)
    return explode_range(long_chats_df, "section", lit(0), col("last")).select(
        "chat",
        "section",
        when(repeats_system, system_turn).alias("system"),
        expr("section < last").alias("is_continued"),
    )


def _split_into_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group turns into sections, each prefixed with the system and history turns it may repeat."""
    df = turns_df.select(
        coalesce(col("conv_id").cast("string"), lit("")).alias("chat"),
        col("turn").isNull().alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        sanitised_text(),
    ).withColumns({"opening": substring("text", 1, 32), "digest": xxhash64("text")})
    section_size = budget.section_turns
    position = col("position")

    section_id = expr(f"position div {section_size}")
    is_history = position % section_size >= section_size - budget.history_turns
    sections_df = (
        OrderedGroups.of(df, ["chat"], _TURN_SORT_KEYS)
        .with_position(df, "position")
        .withColumn(
            "section",
            explode(sequence(section_id, section_id + is_history.cast("int"))),
        )
        .groupBy("chat", "section")
        .agg(sort_array(collect_list(struct(position, "role", "text"))).alias("turns"))
    )

    context_df = broadcast_if_small(
        materialize(_get_section_context(df, section_size), "chat-sections")
    )
    return sections_df.join(context_df, ["chat", "section"], "left").select(
        col("chat").try_cast("bigint").alias("conv_id"),
        (col("section") * section_size).alias("start"),
        array_compact(array_prepend("turns", col("system"))).alias("turns"),
        "is_continued",
    )


def _build_section_windows(
    section: dict, rendered: list[str], token_counts: np.ndarray, budget: WindowBudget
) -> Iterator[dict]:
    turns = section["turns"]
    first_new_idx = sum(turn["position"] < section["start"] for turn in turns)
    has_system = turns[0]["position"] == 0 and turns[0]["role"] == SYSTEM
    for system, history, new in budget.spans(token_counts, first_new_idx, has_system):
        turn_indices = [*system, *history, *new]
        starts = itertools.accumulate(
            (len(rendered[i]) for i in turn_indices), initial=0
        )
        n_tokens = int(token_counts[turn_indices].sum())
        yield {
            "conv_id": section["conv_id"],
            "first_turn": turns[new.start]["position"],
            "n_repeated": len(system) + len(history),
            "n_new": len(new),
            "is_last": new.stop == len(turns) and not section["is_continued"],
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
            "text": "".join(rendered[i] for i in turn_indices),
            "loss_spans": [
                tuple(start + offset for offset in text_span(rendered[i]))
                for i, start in zip(turn_indices, starts)
                if i in new and turns[i]["role"] == ASSISTANT
            ],
        }


def format_conversations(
    turns_df: DataFrame, tokenizer_path: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to windows (`WINDOWS_SCHEMA`).

    A window has ``n_repeated`` context turns followed by ``n_new`` turns starting at position
    ``first_turn``. ``is_last`` marks a conversation's final window, and ``loss_spans`` are
    code-point ranges in ``text``. Turns are never truncated: one that does not fit alongside the
    system turn gets its own window, flagged ``over_budget``.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text prefix, and duplicate rows are
    kept as separate turns. Other columns are ignored, and empty input produces no windows.
    """
    encoder = broadcast_library_encoder(turns_df.sparkSession, tokenizer_path)

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sections = batch.to_pylist()
            rendered = [
                render_turn(t["role"], t["text"]) for s in sections for t in s["turns"]
            ]
            packed_ids = encoder.get()(pa.array(rendered, pa.string()))
            token_counts = (
                pc.binary_length(packed_ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
            )
            offsets = lengths_to_offsets(
                [len(section["turns"]) for section in sections]
            )
            for section, start, end in zip(sections, offsets, offsets[1:]):
                yield from _build_section_windows(
                    section, rendered[start:end], token_counts[start:end], budget
                )

    return map_to_records(
        _split_into_sections(turns_df, budget), build_windows, WINDOWS_SCHEMA
    )


def _summarise_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in itertools.islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.groupby(rows, lambda row: row["conv_id"])


def _summarise_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Replace consecutive windows that form a complete conversation with one ``summary`` row."""
    for conv_id, windows in _group_by_conversation(batches):
        buffered = list(itertools.islice(windows, MAX_BUFFERED_WINDOWS))
        expected_starts = itertools.accumulate(
            (window["n_new"] for window in buffered), initial=0
        )
        if buffered[-1]["is_last"] and all(
            w["first_turn"] == i for w, i in zip(buffered, expected_starts)
        ):
            buffered = [
                {
                    "conv_id": conv_id,
                    "summary": _summarise_conversation(conv_id, buffered),
                }
            ]
        yield from itertools.chain(buffered, windows)


def _summarise_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for conv_id, rows in _group_by_conversation(batches):
        for summary, windows in itertools.groupby(rows, lambda row: row["summary"]):
            yield from (
                (summary for _ in windows)
                if summary
                else [_summarise_conversation(conv_id, windows)]
            )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Summarise each conversation with checksums of its turns and loss text (`SUMMARIES_SCHEMA`).

    Windows may be in any order. A conversation whose windows are contiguous and ordered is
    summarised map-side. The remaining windows are shuffled, sorted and hashed one at a time.
    """
    partial_df = map_to_records(
        windows_df,
        _summarise_complete_conversations,
        f"{WINDOWS_SCHEMA}, summary struct<{SUMMARIES_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_to_records(
        sorted_df, _summarise_remaining_conversations, SUMMARIES_SCHEMA
    )
