import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tercet.llm import near_dedup, queries, queries_sql
from tercet.llm.minhash import RING_BITS, CirculantMinHash, SimilarityConfig
from tercet.llm.near_dedup import near_duplicates
from tercet.llm.tiles import compare_in_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    fetch_sql_rows,
)
from tests.support import collect_tuples


def shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def expected_rows(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets, 2)
        if None not in (left_id, right_id) and (overlap := len(a & b))
        if 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components((doc_id for doc_id, _ in rows), edges)
    return Counter(
        (doc_id, len(ngrams), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, ngrams in shingle_sets
    )


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(4, 5)
    hashes = SimilarityConfig().hashed_shingles(generate_text(3000, 1).encode())
    positions = minhash.scatter[hashes >> 64 - RING_BITS]
    expected = [
        np.roll(minhash.ranking, -shift)[positions].min() for shift in range(20)
    ]
    assert minhash.signature(hashes).tolist() == expected


def test_signatures_estimate_jaccard_and_lsh_bands_collide_at_threshold():
    config, estimates = SimilarityConfig(), []
    minhash = CirculantMinHash(config.bands, config.rows)
    for seed in range(300):
        words = generate_text(104, seed).encode().split()
        full_hashes, prefix_hashes = (
            config.hashed_shingles(b" ".join(w)) for w in (words, words[:79])
        )
        estimates.append(
            np.mean(minhash.signature(full_hashes) == minhash.signature(prefix_hashes))
        )
        assert (minhash.buckets(full_hashes) == minhash.buckets(prefix_hashes)).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(104, 1).split()
    long_text = generate_text(100_000, 2)
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS, start=20)]
    rows += enumerate(["One two", "oNE\n TWO", "one two three", "É", "é"], start=40)
    rows += [
        (50, " ".join(words)),
        (51, " ".join(words[:79])),
        (52, " ".join(words[26:])),
    ]
    rows += [
        (-5, long_text),
        (61, mutate_text(long_text, 500, 1)),
        (None, long_text),
        (None, None),
    ]
    rows += [
        (70, generate_text(50, 3)),
        (70, generate_text(50, 3)),
        (71, generate_text(50, 3)),
        (71, "one two"),
    ]
    expected = expected_rows(rows)
    assert {(51, 75, 50, False), (52, 74, 52, True)} <= set(expected)
    assert Counter(collect_tuples(near_duplicates(documents(spark, rows)))) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_finds_all_duplicates_in_large_clusters_chains_and_boilerplate(spark):
    base_text = generate_text(120, 1)
    boilerplate = generate_text(100, 2)
    chain_words = generate_text(900, 3).split()
    texts = [mutate_text(base_text, 1 + seed % 5, seed) for seed in range(250)] + [
        mutate_text(base_text, 3, 0)
    ] * 100
    texts += [
        f"{boilerplate} {generate_text(12 + seed % 40, seed + 10)}"
        for seed in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 12)]
    random.Random(0).shuffle(texts)
    result_df = near_duplicates(documents(spark, enumerate(texts)), block_documents=16)
    assert Counter(collect_tuples(result_df)) == expected_rows(list(enumerate(texts)))


def test_tile_rows_stay_bounded_when_cluster_does_not_match_pivot(spark, monkeypatch):
    def compare_spy(tiled_df, *args):
        tile_row_counts.append(tiled_df.count())
        return compare_in_tiles(tiled_df, *args)

    # The first 12 documents become pivots, but their suffixes are too long to match any document except the last.
    base_text = generate_text(104, 1)
    suffix_lengths = [28] * 12 + [10] * 400 + [5]
    tile_row_counts = []
    rows = [
        (i, f"{base_text} {generate_text(length, i + 10)}")
        for i, length in enumerate(suffix_lengths)
    ]
    monkeypatch.setattr(near_dedup, "compare_in_tiles", compare_spy)
    result_df = near_duplicates(documents(spark, rows), block_documents=16)
    assert Counter(collect_tuples(result_df)) == expected_rows(rows)
    assert sum(tile_row_counts) < 5 * len(rows)


def test_corpus_results_match_brute_force(spark, data_dir):
    expected = fetch_sql_rows(queries_sql.NEAR_DUPLICATE_DOCUMENTS, data_dir)
    assert sorted(
        collect_tuples(queries.near_duplicate_documents(spark, data_dir))
    ) == sorted(expected)
