"""Batch jobs for web pages: text extraction, model training and classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tercet.execution import run_concurrently
from tercet.functions.sampling import TEST
from tercet.models.page_classifier import (
    PageClassifier,
    PageClassifierConfig,
    TrainingSet,
)
from tercet.operators.pages import (
    example_split_column,
    examples,
    filter_labelled_pages,
    extract_page_texts,
    filter_requested_pages,
)
from tercet.sources.folders import Folder
from tercet.sources.readers import (
    create_literal_df,
    read_page_requests,
    read_page_tags,
    read_pages,
)
from tercet.sources.sinks import write_csv, write_pages_csv, write_table

COMPARISON_SCHEMA = (
    "model string, vocabulary array<string>, tags array<string>, n_examples bigint, n_test bigint, "
    "n_correct bigint, kept boolean"
)


def export_pages(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Export raw pages to quoted multi-line CSV in ``output/pages`` and read them back."""
    write_pages_csv(read_pages(spark, pages), f"{output}/pages")
    return read_pages(spark, f"{output}/pages", raw=True)


def clean_pages(
    spark: SparkSession, pages: str, output: str, raw: bool = False
) -> DataFrame:
    """Strip the markup from every page and write the table ``output/texts``."""
    return write_table(
        extract_page_texts(read_pages(spark, pages, raw)), f"{output}/texts"
    )


def train_classifier(
    spark: SparkSession,
    pages: str,
    labels: str,
    output: str,
    raw: bool = False,
    settings: PageClassifierConfig = PageClassifierConfig(),
) -> PageClassifier:
    """Train the page classifier and save it to ``output/model``.

    The saved model includes its settings, vocabulary, weights and tag-to-index mapping.
    """
    labels_df = read_page_tags(spark, labels, raw)
    classifier = TrainingSet.of(
        read_pages(spark, pages, raw), labels_df, settings
    ).fit()
    classifier.save(f"{output}/model")
    return classifier


def _classify_requested_pages(
    classifier: PageClassifier, pages_df: DataFrame, requests_df: DataFrame, output: str
) -> DataFrame:
    scored_df = classifier.classify(filter_requested_pages(pages_df, requests_df))
    predictions_df = write_table(
        scored_df.selectExpr("webpage_id", "predicted AS tag"), f"{output}/predictions"
    )
    write_csv(predictions_df.toDF("Webpage_id", "Tag"), f"{output}/tags", header=True)
    return predictions_df


def classify_requests(
    spark: SparkSession,
    pages: str,
    labels: str,
    requests: str,
    output: str,
    raw: bool = False,
    settings: PageClassifierConfig = PageClassifierConfig(),
) -> DataFrame:
    """Train and save the classifier, then predict a tag for each requested page.

    Predictions are written to the table ``output/predictions`` and, as ``Webpage_id,Tag`` CSV, to
    ``output/tags``.
    """
    pages_df = read_pages(spark, pages, raw)
    classifier = TrainingSet.of(
        pages_df, read_page_tags(spark, labels, raw), settings
    ).fit()
    predictions_df, _ = run_concurrently(
        spark,
        lambda: _classify_requested_pages(
            classifier, pages_df, read_page_requests(spark, requests, raw), output
        ),
        lambda: classifier.save(f"{output}/model"),
    )
    return predictions_df


def retrain_classifier(
    spark: SparkSession,
    pages: str,
    labels: str,
    requests: str,
    output: str,
    raw: bool = False,
    settings: PageClassifierConfig = PageClassifierConfig(),
) -> DataFrame:
    """Train a candidate with the given settings and promote it if it outperforms the current model.

    The current model is ``output/model``; if missing, it is first trained with the default
    settings. The candidate is saved to ``output/candidate`` and promoted only if its test set
    accuracy is higher. Metrics for both are written to ``output/comparison``, and the selected
    model classifies the requested pages as in `classify_requests`.
    """
    pages_df = read_pages(spark, pages, raw)
    labels_df = read_page_tags(spark, labels, raw)
    model_path = f"{output}/model"
    if not Folder(spark, model_path).exists():
        TrainingSet.of(pages_df, labels_df).fit().save(model_path)
    training_set = TrainingSet.of(pages_df, labels_df, settings)
    training_set.fit().save(f"{output}/candidate")
    current, candidate = map(PageClassifier.load, (model_path, f"{output}/candidate"))
    test_df = labels_df.filter(example_split_column() == TEST)
    test_df = examples(filter_labelled_pages(pages_df, test_df), test_df)

    def evaluate(classifier: PageClassifier) -> tuple:
        n_correct = count_if(col("predicted") == col("tag"))
        counts = classifier.classify(test_df).agg(count("*"), n_correct).first()
        return (
            classifier.vocabulary,
            classifier.tags,
            training_set.examples.count(),
            *counts,
        )

    current_stats, candidate_stats = run_concurrently(
        spark, lambda: evaluate(current), lambda: evaluate(candidate)
    )
    is_better = candidate_stats[-1] > current_stats[-1]
    if is_better:
        candidate.save(model_path)
    requests_df = read_page_requests(spark, requests, raw)
    _classify_requested_pages(
        candidate if is_better else current, pages_df, requests_df, output
    )
    rows = [
        ("current", *current_stats, not is_better),
        ("candidate", *candidate_stats, is_better),
    ]
    return write_table(
        create_literal_df(spark, rows, COMPARISON_SCHEMA), f"{output}/comparison"
    )


def classify_crawl(
    spark: SparkSession, pages: str, models: str, output: str, raw: bool = False
) -> DataFrame:
    """Classify every page with a saved model and write the table ``output/predictions``.

    ``models`` is the output directory of a training job. No labels are read.
    """
    scored_df = PageClassifier.load(f"{models}/model").classify(
        read_pages(spark, pages, raw)
    )
    return write_table(
        scored_df.selectExpr("webpage_id", "predicted AS tag"), f"{output}/predictions"
    )
