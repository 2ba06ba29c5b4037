import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tercet.llm import queries
from tercet.llm.cutting_stock import (
    best_fit_decreasing,
    plan_bins,
    generate_patterns,
    solve_lp_relaxation,
)
from tercet.llm.packing import assemble_sequences, pack, split_documents
from tercet.llm.queries import WORD_TOKENIZER
from tercet.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    fetch_sql_rows,
    unpack_token_ids,
)
from tests.support import create_df


def validate_and_count_bins(plan, demand):
    """Assert that the plan meets the demand exactly within capacity, and return its bin count."""
    packed = np.zeros_like(demand)
    for pattern, num_bins in plan:
        assert 0 < sum(length * copies for length, copies in pattern) < len(demand)
        for length, copies in pattern:
            packed[length] += copies * num_bins
    assert packed.tolist() == demand.tolist()
    return sum(num_bins for _, num_bins in plan)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, ids[start : start + capacity]


def validate_and_collect_sequences(packed_rows, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_pricing_finds_highest_value_pattern_per_length():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 4, 7, 9])
    prices = np.zeros(21)
    prices[lengths] = rng.random(4) * lengths
    counts = np.array(
        [c for c in itertools.product(range(7), repeat=4) if c @ lengths <= 20]
    )
    best_values = [(counts[counts[:, i] > 0] @ prices[lengths]).max() for i in range(4)]
    assert generate_patterns(prices, prices > 0, 0, rng).worth(prices) == pytest.approx(
        best_values
    )


def test_lp_finds_optimum_on_best_fit_worst_case():
    demand = np.bincount([1030, 530, 520, 490, 490], minlength=2049) * 6_000_000_000
    assert (
        validate_and_count_bins(best_fit_decreasing([], demand.tolist()), demand)
        == 11_000_000_000
    )
    assert validate_and_count_bins(plan_bins(demand), demand) == pytest.approx(
        9_000_000_000, rel=1e-3
    )


def test_lp_relaxation_covers_demand_with_small_rounding_gap():
    demand = np.bincount(
        np.random.default_rng(1).integers(400, 900, 100_000), minlength=2049
    )
    lower_bound = demand @ np.arange(2049) / 2048
    patterns, pattern_counts = solve_lp_relaxation(demand)
    assert patterns.coverage(pattern_counts, 2049) == pytest.approx(demand, rel=0.05)
    assert pattern_counts.sum() == pytest.approx(lower_bound, rel=2e-3)
    assert validate_and_count_bins(plan_bins(demand), demand) < 1.002 * lower_bound


@pytest.mark.parametrize("capacity", [1, 2, 7, 40])
@pytest.mark.parametrize("items", [0, 1, 30, 100_000])
def test_any_histogram_is_packed_exactly(capacity, items):
    lengths = np.random.default_rng(items).integers(1, capacity + 1, items)
    demand = np.bincount(lengths, minlength=capacity + 1)
    assert (
        validate_and_count_bins(plan_bins(demand), demand)
        <= validate_and_count_bins(best_fit_decreasing([], demand.tolist()), demand) + 1
    )


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, generate_text(n % 40, n)) for n in range(200)),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (4, "a"),
        (4, "other"),
        (50, generate_text(20_000, 1)),
    ]
    rows += [(1000 + n, "one very common text") for n in range(300)]
    pieces_df = split_documents(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 64
    )
    pieces_df = pieces_df.selectExpr(
        "*", "1 AS row", "2 AS stripe", "3 AS offset", "map(1, 2) AS rank"
    )
    packed_df = pack(pieces_df, 64)
    actual = packed_df.collect()
    assert Counter(
        (r.doc_id, r.piece, r.start, *unpack_token_ids(r.token_ids)) for r in actual
    ) == Counter((*piece_key, *ids) for *piece_key, ids in expected_pieces(rows, 64))
    assert {
        r.sequence_id: (r.doc_ids, r.token_ids)
        for r in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            [row.doc_id for row in members],
            b"".join(row.token_ids for row in members),
        )
        for sequence_id, members in validate_and_collect_sequences(actual, 64).items()
    }


def test_empty_input_produces_no_sequences(spark):
    pieces_df = split_documents(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    assert assemble_sequences(pack(pieces_df)).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(pieces_df, 8)


def test_corpus_sequence_count_is_near_lower_bound(spark, data_dir):
    actual = queries.packed_pieces(spark, data_dir).collect()
    pieces = expected_pieces(
        fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir), 2048
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in pieces
    )
    assert (
        len(validate_and_collect_sequences(actual, 2048))
        <= math.ceil(sum(r.length for r in actual) / 2048) + 1
    )
