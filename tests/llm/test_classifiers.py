import random
import zlib

import numpy as np
import pytest

from tercet.llm import queries
from tercet.llm.quality import (
    PASSAGE_CHARS,
    AttentionPass,
    QualityModel,
    passage_features,
)
from tercet.llm.toxicity import ToxicityModel, subword_buckets
from tercet.llm.training import collect_labelled_sample, load_weights, save_weights
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, fetch_sql_rows
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, label int"
# Made-up insults.
INSULTS = ["grumblewort", "snarfblat", "fizzwhack"]


def generate_toxic_text(toxic_words, seed):
    words = generate_text(60, seed).split() + toxic_words
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_toxicity_model_generalizes_to_unseen_misspellings():
    texts = [
        generate_toxic_text([INSULTS[n % 3]] * 2 * (n % 4 == 0), n) for n in range(400)
    ]
    model = ToxicityModel.train(texts, np.array([n % 4 == 0 for n in range(400)], int))
    for misspelling in ("grumblewoort", "SNARFBLATT!!", "f1zzwhack"):
        assert model(generate_toxic_text([misspelling] * 2, 1000)) > 0.3
    assert max(model(generate_text(60, seed)) for seed in range(1000, 1020)) < 0.1


@pytest.mark.parametrize("step", [1, 7, 64])
def test_subword_buckets_are_independent_of_chunk_size(step):
    words = ["a", "x" * 150, *generate_text(40, 1).split()]
    chunked, unchunked = (
        np.concatenate([*subword_buckets(words, n)]) for n in (step, 10_000)
    )
    assert sorted(chunked) == sorted(unchunked)
    assert len(unchunked) == sum(
        max(len(w) + 3 - size, 0) for w in words for size in range(3, 9)
    )


def test_attention_focuses_on_corrupted_passage():
    def make_text(seed, corrupt_index):
        passages = [generate_text(120, 8 * seed + n)[:PASSAGE_CHARS] for n in range(8)]
        return "".join(
            p.replace("a", "$") if n == corrupt_index else p
            for n, p in enumerate(passages)
        )

    labels = np.arange(160) % 2
    model = QualityModel.train(
        [make_text(n, None if labels[n] else n % 7) for n in range(160)], labels
    )
    output = model.attend(make_text(999, 7))
    assert output.attention[7] > 0.5 > output.scores[0]
    assert model(make_text(999, None)) > 0.5


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = QualityModel.train([], np.zeros(0)).weights
    weights = {
        name: array + rng.normal(0, 0.2, array.shape)
        for name, array in initial_weights.items()
    }
    bags = [passage_features(generate_text(n, n)) for n in (3, 200, 400)]
    labels = np.array([1, 0, 1])

    def forward(**overrides):
        return AttentionPass(
            weights | overrides, np.concatenate(bags), [len(bag) for bag in bags]
        )

    for name, gradient in forward().gradients(labels).items():
        step = rng.normal(0, 1e-5, gradient.shape)
        scores_plus, scores_minus = (
            forward(**{name: weights[name] + sign * step}).scores for sign in (1, -1)
        )
        loss_delta = (
            np.log(
                np.abs(1 - labels - scores_minus) / np.abs(1 - labels - scores_plus)
            ).mean()
            / 2
        )
        assert (gradient * step).sum() == pytest.approx(loss_delta, rel=1e-3), name


def test_sample_respects_limits_and_resolves_conflicting_labels(spark):
    docs_df = documents(
        spark, [(n, f"text {n:03}") for n in range(100)] * 2 + [(100, "x" * 999)]
    )
    label_rows = [(n, 0) for n in range(101)] + [
        (1, 1),
        (2, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (None, 1),
    ]
    labels_df = create_df(spark, label_rows, LABELS_SCHEMA)
    texts, labels = collect_labelled_sample(docs_df, labels_df, 1000, 900)
    assert len(texts) == 100 and [t for t, label in zip(texts, labels) if label] == [
        "text 001"
    ]
    assert (
        collect_labelled_sample(docs_df.repartition(2), labels_df, 30, 900)[0]
        == texts[:30]
    )
    assert collect_labelled_sample(docs_df, labels_df, 30, 85)[0] == texts[:10]


@pytest.mark.parametrize("model_type", [ToxicityModel, QualityModel])
def test_model_fits_reloads_and_scores_edge_case_rows(spark, tmp_path, model_type):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "a"),
        (20, generate_text(200_000, 1)),
    ]
    docs_df = documents(spark, rows)
    labels_df = create_df(spark, [(n, n % 2) for n in range(12)], LABELS_SCHEMA)
    model = model_type.fit(docs_df, labels_df)
    save_weights(spark, model.weights, f"{tmp_path}/model")
    scored = (
        model_type(load_weights(spark, f"{tmp_path}/model")).score(docs_df).collect()
    )
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.score <= 1 and row.score == pytest.approx(model(row.text or ""))
    untrained = model_type.fit(documents(spark, []), labels_df)
    assert {row.score for row in untrained.score(docs_df).collect()} == {0.5}
    assert untrained.score(documents(spark, [])).collect() == []
    assert (
        model_type.train(["some text", "more text"], np.array([1, 1]))("any text") > 0.5
    )


@pytest.mark.parametrize(
    "query, label, fold, folds, threshold",
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.3),
        (queries.quality_scores, "quality", 1, 3, 0.5),
    ],
)
def test_held_out_accuracy_on_corpus(
    spark, data_dir, query, label, fold, folds, threshold
):
    true_labels = dict(fetch_sql_rows(f"SELECT doc_id, {label} FROM labels", data_dir))
    rows = query(spark, data_dir).collect()
    assert [(len(rows),)] == fetch_sql_rows("SELECT count(*) FROM documents", data_dir)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= threshold)
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    train_ids = {
        row.doc_id for row in queries.training_labels(spark, data_dir, label).collect()
    }
    assert train_ids == true_labels.keys() - held_out.keys()
    assert (
        np.mean(
            [
                true_labels[doc_id] == prediction
                for doc_id, prediction in held_out.items()
            ]
        )
        > 0.95
    )
