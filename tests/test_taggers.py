"""Test the taggers on Spark: exact decoding, persisted models and holdout metrics."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from tercet.plans import tokens, tokens_sql
from tercet.sources.schemas import TOKEN_CORPUS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_tuples,
    write_tables,
)


def entity_f1(pairs):
    """Return the micro-averaged F1 of (true, predicted) pairs over all tags except ``O``."""
    true_positives = sum(tag == predicted != "O" for tag, predicted in pairs)
    return (
        2
        * true_positives
        / sum((tag != "O") + (predicted != "O") for tag, predicted in pairs)
    )


def held_out_f1(rows, *sentence_keys):
    """Check for a sentence-level 80/20 train/test split and return the test set F1."""
    splits = {(tuple(row[key] for key in sentence_keys), row.part) for row in rows}
    assert len(splits) == len(dict(splits))
    train_fraction = np.mean([split == "train" for _, split in splits])
    assert abs(train_fraction - 0.8) <= 2 / math.sqrt(len(splits))
    assert {row.predicted for row in rows} <= {
        row.tag for row in rows if row.part == "train"
    }
    return entity_f1([(row.tag, row.predicted) for row in rows if row.part == "test"])


def make_small_corpus():
    """Yield synthetic token rows with runs of repeated tags and one very long sentence."""
    rng = random.Random(4)
    ids = itertools.count()
    tag = "O"
    words = {
        "O": ["the", "The", "of", "", "x"],
        "I-Drug": ["Aspirin", "x"],
        "I-Dose": ["5", "x"],
    }
    for sentence_id, length in enumerate([300, 1, 8, 9, *[5] * 40]):
        for _ in range(length):
            tag = tag if rng.random() < 0.7 else rng.choice(list(words))
            yield 3 * next(ids), sentence_id, rng.choice(words[tag]), rng.choice(
                ["NN", None]
            ), tag


def best_path_score(tags, scores, transition):
    """Return the Viterbi score given ``scores`` (one mapping per token) and ``transition(a, b)``."""
    best = scores[0]
    for token_scores in scores[1:]:
        best = {
            b: max(best[a] + transition(a, b) for a in tags) + token_scores[b]
            for b in tags
        }
    return max(best.values())


def path_score(path, scores, transition):
    transition_scores = itertools.starmap(transition, itertools.pairwise(path))
    return sum(
        token_scores[tag] for token_scores, tag in zip(scores, path, strict=True)
    ) + sum(transition_scores)


def assert_optimal_hmm_paths(spark, table_dir):
    sentence_rows = run_sql(tokens_sql.SENTENCE_LISTS, table_dir).fetchall()
    sentences = {
        row[0]: ([word.lower() for word in row[2]], row[4]) for row in sentence_rows
    }
    emission_counts = Counter(
        pair for words, tags in sentences.values() for pair in zip(words, tags)
    )
    transition_counts = Counter(
        p for _, tags in sentences.values() for p in itertools.pairwise(tags)
    )
    tag_counts = Counter(tag for _, tag in emission_counts.elements())
    outgoing_counts = Counter(tag for tag, _ in transition_counts.elements())
    vocab_size = len({w for w, _ in emission_counts})

    def score_transition(prev_tag, next_tag):
        return math.log(
            (transition_counts[prev_tag, next_tag] + 1)
            / (outgoing_counts[prev_tag] + len(tag_counts))
        )

    rows = collect_tuples(tokens.tag_best_paths(spark, table_dir))
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in sentence_rows)
    for sentence_id, _, score, path in rows:
        scores = [
            {
                tag: math.log((emission_counts[word, tag] + 1) / (n + vocab_size))
                for tag, n in tag_counts.items()
            }
            for word in sentences[sentence_id][0]
        ]
        scores[0] = {
            t: s + math.log(tag_counts[t] / tag_counts.total())
            for t, s in scores[0].items()
        }
        assert score == pytest.approx(
            best_path_score(tag_counts, scores, score_transition), rel=1e-9
        )
        assert score == pytest.approx(
            path_score(path, scores, score_transition), rel=1e-9
        )


def test_hmm_paths_are_optimal(spark, tiny_dir):
    assert_optimal_hmm_paths(spark, tiny_dir)


def test_empty_corpus_returns_no_paths(spark, tmp_path):
    assert tokens.tag_best_paths(
        spark, write_tables(tmp_path, token_corpus=[])
    ).isEmpty()


def test_tag_queries_handle_high_cardinality_tags(spark, tmp_path):
    rows = [(n, n // 4, f"word{n}", None, f"I-{n:04}") for n in range(1100)]
    table_dir = write_tables(tmp_path, token_corpus=rows)
    for query, reference_sql in [
        (tokens.tag_transitions, tokens_sql.TAG_TRANSITIONS),
        (tokens.tag_confusion_matrix, tokens_sql.BASELINE_CONFUSION),
    ]:
        matrix_df = query(spark, table_dir)
        assert matrix_df.count() == len(run_sql(reference_sql, table_dir)) >= 1100**2
        assert_matches_sql(
            matrix_df.filter("n > 0"), f"FROM ({reference_sql}) WHERE n > 0", table_dir
        )
    paths_df = tokens.tag_best_paths(spark, table_dir).select("sentence_id", "tags")
    assert [tag for _, tags in sorted(collect_tuples(paths_df)) for tag in tags] == [
        row[4] for row in rows
    ]


def test_train_test_split_is_uniform_across_sentence_ids(spark, data_dir):
    rows = sorted(collect_tuples(tokens.sentence_split(spark, data_dir)))
    sentence_lengths = run_sql(
        f"SELECT sentence_id, n_tokens FROM ({tokens_sql.SENTENCE_LISTS})", data_dir
    )
    assert [row[:2] for row in rows] == sorted(sentence_lengths.fetchall())
    for subset in (rows, rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        train_fraction = np.mean([split == "train" for *_, split in subset])
        assert abs(train_fraction - 0.8) <= 2 / math.sqrt(len(subset))


def test_pos_tagger_holdout_accuracy(spark, data_dir):
    rows = tokens.pos_tagger_holdout(spark, data_dir).collect()
    assert all(row.predicted is not None for row in rows)
    test_rows = [row for row in rows if row.part == "test" and row.pos_tag]
    assert np.mean([row.predicted == row.pos_tag for row in test_rows]) >= 0.94


def test_token_classifier_holdout_f1(spark, data_dir):
    rows = tokens.token_classifier_holdout(spark, data_dir).collect()
    assert all(0 < row.probability <= 1 for row in rows)
    assert held_out_f1(rows, "sentence_id") >= 0.8


def test_sequence_tagger_holdout_f1_and_classification_report(spark, data_dir):
    rows = tokens.sequence_tagger_holdout(spark, data_dir).collect()
    cleaned_labels = run_sql(
        f"SELECT token_id, tag FROM ({tokens_sql.CLEANED_LABELS})", data_dir
    )
    assert_same_rows(
        [(row.token_id, row.tag) for row in rows], cleaned_labels.fetchall()
    )
    assert held_out_f1(rows, "sentence_id") >= 0.7
    is_correct = [row.predicted == row.tag for row in rows if row.part == "test"]
    micro_avg = (
        tokens.sequence_tagger_report(spark, data_dir).filter("label = 'micro'").first()
    )
    assert (micro_avg.f1, micro_avg.support) == pytest.approx(
        (np.mean(is_correct), len(is_correct))
    )


def test_exported_weights_cover_all_transitions_and_only_seen_features(spark, tiny_dir):
    rows = collect_tuples(tokens.sequence_tagger_weights(spark, tiny_dir))
    seen_features = {
        row[:2] for row in run_sql(tokens_sql.FEATURE_TAG_COUNTS, tiny_dir).fetchall()
    }
    tags = sorted({tag for _, tag in seen_features})
    transitions = sorted(row[1:3] for row in rows if row[0] == "transition")
    assert transitions == list(itertools.product(tags, tags))
    features = {row[1:3] for row in rows if row[0] == "feature"}
    assert features <= seen_features and 0 < len(features) < len(seen_features) / 2


def test_holdout_inspection_aligns_true_and_predicted_tags(spark, tiny_dir):
    rows = sorted(tokens.sequence_tagger_inspection(spark, tiny_dir).collect())
    expected = run_sql(
        f"""SELECT sentence_id, row_number() OVER (ORDER BY sentence_id),
                   list(lower(c.word) ORDER BY token_id), list(c.tag ORDER BY token_id)
            FROM ({tokens_sql.CLEANED_LABELS}) c JOIN token_corpus USING (token_id)
            WHERE sentence_id % 5 = 0 GROUP BY sentence_id ORDER BY sentence_id""",
        tiny_dir,
    )
    assert [row[:4] for row in rows] == expected.fetchall()
    pairs_by_sentence = [
        list(zip(row.tags, row.predicted, strict=True)) for row in rows
    ]
    assert [row.n_wrong for row in rows] == [
        sum(a != b for a, b in pairs) for pairs in pairs_by_sentence
    ]
    assert entity_f1(list(itertools.chain(*pairs_by_sentence))) >= 0.7


def test_tuning_selects_first_setting_with_highest_f1(spark, tiny_dir):
    results_by_setting = {
        row.setting: row
        for row in tokens.sequence_tagger_tuning(spark, tiny_dir).collect()
    }
    rows = [
        results_by_setting[name] for name in ("default", "more_l1", "more_l2", "short")
    ]
    assert [row.chosen for row in rows] == [
        row is max(rows, key=lambda r: r.f1) for row in rows
    ]
    assert (
        rows[0].n_weights > rows[1].n_weights
        and len({row.support for row in rows}) == 1
    )
    for row in rows:
        assert 0 < row.n_iterations <= row.max_iterations
        assert row.n_tokens == len(run_sql(tokens_sql.WORDS, tiny_dir))
        assert row.f1 == pytest.approx(
            2 * row.n_correct / (row.support + row.n_predicted)
        )
