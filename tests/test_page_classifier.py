"""Tests for the page classifier's holdout accuracy, convergence and persistence."""

import math
from collections import Counter

import numpy as np
import pytest

from tercet.plans import pages
from tests.plain_pages import ReferenceCrawl
from tests.support import run_sql, collect_tuples, write_tables


@pytest.fixture(scope="module")
def crawl(data_dir):
    return ReferenceCrawl(data_dir)


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    return pages.page_classifier_holdout(spark, data_dir).collect()


@pytest.fixture(scope="module")
def reloaded(spark, data_dir):
    return collect_tuples(pages.page_model_reload(spark, data_dir))


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ReferenceClassifier:
    """Dense softmax regression, trained to convergence by gradient descent with momentum."""

    def __init__(self, crawl):
        self.crawl = crawl
        self.terms = list(crawl.vocabulary)
        self.tags = sorted({tag for _, tag in crawl.examples})
        counts = self.counts([page_id for page_id, _ in crawl.examples])
        self.centre = counts.mean(axis=0)
        stddev = counts.std(axis=0, ddof=1)
        self.spread = np.where(stddev > 0, stddev, 1)
        x = (counts - self.centre) / self.spread
        y_one_hot = np.eye(len(self.tags))[
            [self.tags.index(tag) for _, tag in crawl.examples]
        ]
        x = np.column_stack([np.ones(len(x)), x])
        learning_rate = 1 / (np.linalg.norm(x, 2) ** 2 / (2 * len(x)) + 0.3)
        self.weights = np.zeros((x.shape[1], len(self.tags)))
        velocity, gradient = 0, 1
        while np.abs(gradient).max() > 1e-7:
            gradient = x.T @ (softmax(x @ self.weights) - y_one_hot) / len(x)
            gradient[1:] += 0.3 * self.weights[1:]
            velocity = 0.98 * velocity - learning_rate * gradient
            self.weights += velocity

    def counts(self, page_ids):
        return np.array(
            [
                [bag[term] for term in self.terms]
                for bag in map(self.crawl.bag, page_ids)
            ]
        )

    def probabilities(self, page_ids):
        x = (self.counts(page_ids) - self.centre) / self.spread
        return softmax(x @ self.weights[1:] + self.weights[0])


@pytest.fixture(scope="module")
def optimum(crawl):
    return ReferenceClassifier(crawl)


def test_holdout_accuracy_meets_threshold(crawl, holdout):
    assert sorted((row.webpage_id, row.tag) for row in holdout) == sorted(
        crawl.examples
    )
    assert all(0 < row.probability <= 1 for row in holdout)
    for split, fraction, min_accuracy in [("train", 0.7, 0.8), ("test", 0.3, 0.4)]:
        is_correct = [row.predicted == row.tag for row in holdout if row.part == split]
        assert abs(len(is_correct) / len(holdout) - fraction) <= 2 / math.sqrt(
            len(holdout)
        )
        assert np.mean(is_correct) >= min_accuracy


def test_report_and_confusion_matrix_match_holdout_predictions(
    spark, data_dir, holdout
):
    pair_counts = Counter(
        (row.tag, row.predicted) for row in holdout if row.part == "test"
    )
    matrix = collect_tuples(pages.page_confusion_matrix(spark, data_dir))
    assert {(tag, predicted): n for tag, predicted, n in matrix if n} == pair_counts
    report = pages.page_classifier_report(spark, data_dir).collect()
    assert {row.tag: row.n_examples for row in report} == Counter(
        row.tag for row in holdout
    )
    for row in report:
        support, n_predicted = (
            sum(n for p, n in pair_counts.items() if p[axis] == row.tag)
            for axis in (0, 1)
        )
        n_correct = pair_counts[row.tag, row.tag]
        metrics = (
            n_correct / max(n_predicted, 1),
            n_correct / max(support, 1),
            2 * n_correct / max(support + n_predicted, 1),
        )
        assert row[2:] == pytest.approx((support, n_predicted, n_correct, *metrics))


def test_reloaded_model_matches_original_predictions(crawl, holdout, reloaded):
    assert sorted(page_id for page_id, _, _ in reloaded) == sorted(crawl.texts)
    assert all(before == after for _, before, after in reloaded)
    tags = {page_id: tag for page_id, _, tag in reloaded}
    assert all(tags[row.webpage_id] == row.predicted for row in holdout)


def test_batch_and_stream_predictions_match(spark, data_dir, crawl, reloaded):
    tags = {page_id: tag for page_id, _, tag in reloaded}
    batch_predictions = sorted(
        collect_tuples(pages.page_classifier_job(spark, data_dir))
    )
    assert batch_predictions == sorted(
        (page_id, tags[page_id]) for page_id in crawl.requests
    )
    requests = run_sql(
        "SELECT DISTINCT webpage_id FROM page_requests", data_dir
    ).fetchall()
    expected = [
        (page_id, page_id in tags, tags.get(page_id))
        for (page_id,) in requests
        if page_id is not None
    ]
    assert sorted(collect_tuples(pages.stream_page_scoring(spark, data_dir))) == sorted(
        expected
    )


def test_converged_probabilities_match_reference(spark, data_dir, crawl, optimum):
    page_ids = sorted(crawl.requests)
    rows = sorted(collect_tuples(pages.page_classifier_converged(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (page_id, tag) for page_id in page_ids for tag in optimum.tags
    ]
    assert [row[2] for row in rows] == pytest.approx(
        optimum.probabilities(page_ids).ravel(), abs=1e-3
    )


def test_top_terms_match_largest_reference_weights(spark, data_dir, optimum):
    rows = collect_tuples(pages.page_model_top_terms(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (t, r) for t in optimum.tags for r in range(1, 11)
    ]
    for tag, rank, term, weight in rows:
        expected_weights = optimum.weights[1:, optimum.tags.index(tag)]
        assert weight == pytest.approx(
            expected_weights[optimum.terms.index(term)], abs=1e-4
        )
        assert weight == pytest.approx(np.sort(expected_weights)[-rank], abs=1e-4)


def test_tuning_selects_penalty_with_best_mean_accuracy(spark, data_dir, crawl):
    rows = pages.page_classifier_tuning(spark, data_dir).collect()
    penalties = (0.03, 0.3, 3.0)
    assert sorted(row[:2] for row in rows) == [
        (p, fold) for p in penalties for fold in range(3)
    ]
    assert {row.n_examples for row in rows} == {len(crawl.examples)}
    assert sum(row.n_test for row in rows) == 3 * len(crawl.examples)
    best_accuracy, best_penalty = max(
        (np.mean([r.accuracy for r in rows if r.penalty == p]), p) for p in penalties
    )
    assert best_accuracy >= 0.4 and all(
        row.chosen == (row.penalty == best_penalty) for row in rows
    )


@pytest.mark.parametrize("tags", [["only-one"], ["usual", "usual", "usual", "rare"]])
def test_predicts_majority_class_for_pages_without_terms(spark, tmp_path, tags):
    input_dir = write_tables(
        tmp_path,
        web_pages=[(page_id, None) for page_id in range(40)],
        page_tags=[
            (page_id, None, None, tags[page_id % len(tags)]) for page_id in range(40)
        ],
        page_requests=[(3, None, None)] * 2,
    )
    assert collect_tuples(pages.page_classifier_job(spark, input_dir)) == [(3, tags[0])]
    probabilities = {
        tag: p
        for _, tag, p in collect_tuples(
            pages.page_classifier_converged(spark, input_dir)
        )
    }
    assert probabilities == pytest.approx(
        {tag: tags.count(tag) / len(tags) for tag in tags}, abs=1e-3
    )


def test_training_without_labels_raises(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, web_pages=[(1, "text")], page_tags=[(2, None, None, "news")]
    )
    with pytest.raises(ValueError, match="nothing labelled"):
        pages.page_classifier_holdout(spark, input_dir)


def test_retraining_matches_lookup_indices_and_keeps_better_model(
    spark, data_dir, holdout
):
    candidate, current = sorted(pages.page_retrain_job(spark, data_dir).collect())
    vocabulary_df = pages.page_vocabulary(spark, data_dir).orderBy("term_index")
    tag_index_df = pages.page_tag_index(spark, data_dir).orderBy("tag_index")
    assert current.vocabulary == [row.term for row in vocabulary_df.collect()]
    assert current.tags == candidate.tags == [row.tag for row in tag_index_df.collect()]
    assert (
        candidate.vocabulary != current.vocabulary
        and "home" not in candidate.vocabulary
    )
    is_correct = [row.predicted == row.tag for row in holdout if row.part == "test"]
    assert (
        current[3:6] == (len(holdout), len(is_correct), sum(is_correct))
        and candidate[3:5] == current[3:5]
    )
    assert candidate.kept == (candidate.n_correct > current.n_correct) != current.kept
