"""Queries on web pages: text extraction, tokenisation and tag classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    row_number,
)

from tercet.functions.sampling import TEST
from tercet.functions.terms import STOP_WORDS
from tercet.jobs import pages as jobs
from tercet.models.page_classifier import PageClassifierConfig, TrainingSet
from tercet.operators import labels, pages
from tercet.sources.readers import (
    read_page_requests,
    read_page_tags,
    read_pages,
    read_table,
    table_path,
)
from tercet.sources.scratch import scratch_folder
from tercet.sources.sinks import write_table
from tercet.streaming.documents import answer_page_requests
from tercet.streaming.feeds import request_feed

TOP_TERMS = 10
CANDIDATE_SETTINGS = PageClassifierConfig(
    vocabulary_size=2000,
    min_pages=3,
    stop_words=(*STOP_WORDS, "home", "about", "contact", "help"),
    penalty=0.1,
    max_iterations=50,
)


def _get_training_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "web_pages"), table_path(data_dir, "page_tags")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_path(data_dir, "web_pages"))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_page_tags(spark, table_path(data_dir, "page_tags"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_page_requests(spark, table_path(data_dir, "page_requests"))


def _read_example_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    page_ids_df = read_table(spark, data_dir, "web_pages").select("webpage_id")
    return pages.examples(page_ids_df, _read_labels(spark, data_dir))


def _build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(_pages(spark, data_dir), _read_labels(spark, data_dir))


def page_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw pages to quoted multi-line CSV and read them back."""
    return jobs.export_pages(
        spark, table_path(data_dir, "web_pages"), scratch_folder(spark, "csv")
    )


def page_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each page's text with the HTML markup stripped."""
    return jobs.clean_pages(
        spark, table_path(data_dir, "web_pages"), scratch_folder(spark, "text")
    )


def page_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each page into lower-case terms in text order, removing stop words."""
    return pages.extract_page_terms(pages.extract_page_texts(_pages(spark, data_dir)))


def page_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: distinct (page, tag) pairs with the page text."""
    examples_df = pages.examples(_pages(spark, data_dir), _read_labels(spark, data_dir))
    return write_table(
        pages.extract_page_texts(examples_df),
        f"{scratch_folder(spark, 'training')}/examples",
    )


def page_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training vocabulary's coverage of each requested page."""
    input_dfs = (
        _pages(spark, data_dir),
        _read_labels(spark, data_dir),
        _read_requests(spark, data_dir),
    )
    return pages.compute_vocabulary_coverage(*input_dfs)


def page_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that joining pages, labels and requests would drop or duplicate."""
    pages_df = read_table(spark, data_dir, "web_pages")
    return pages.audit_join_keys(
        pages_df, _read_labels(spark, data_dir), _read_requests(spark, data_dir)
    )


def page_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 10,000 most frequent terms found in at least five labelled pages."""
    labelled_df = pages.filter_labelled_pages(
        _pages(spark, data_dir), _read_labels(spark, data_dir)
    )
    vocabulary_df = pages.vocabulary(pages.extract_page_texts(labelled_df))
    return write_table(vocabulary_df, f"{scratch_folder(spark, 'terms')}/vocabulary")


def page_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each page as a bag of words over the training vocabulary."""
    return pages.build_bags_of_words(
        _pages(spark, data_dir), _read_labels(spark, data_dir)
    )


def page_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the tag-to-index lookup table, indexed by descending frequency."""
    tag_index_df = pages.tag_index(_read_example_ids(spark, data_dir))
    return write_table(tag_index_df, f"{scratch_folder(spark, 'tags')}/tag_index")


def page_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the examples to a deterministic 70/30 train/test split."""
    return _read_example_ids(spark, data_dir).select(
        "webpage_id", "tag", pages.example_split_column()
    )


def page_distinct_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in each tag's pages."""
    return pages.estimate_distinct_terms(
        _pages(spark, data_dir), _read_labels(spark, data_dir)
    )


def page_frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms in the crawl as candidates for the stop-word list."""
    return pages.find_frequent_terms(pages.extract_page_texts(_pages(spark, data_dir)))


def page_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then predict a tag for each requested page."""
    requests_path = table_path(data_dir, "page_requests")
    output_dir = scratch_folder(spark, "classifier")
    return jobs.classify_requests(
        spark, *_get_training_paths(data_dir), requests_path, output_dir
    )


def page_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline model with a smaller, less regularised one; report which is selected."""
    requests_path = table_path(data_dir, "page_requests")
    output_dir = scratch_folder(spark, "retrain")
    return jobs.retrain_classifier(
        spark,
        *_get_training_paths(data_dir),
        requests_path,
        output_dir,
        settings=CANDIDATE_SETTINGS,
    )


def page_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every example; only the test split measures how well the classifier generalises."""
    training_set = _build_training_set(spark, data_dir)
    predictions_df = training_set.fit().classify_examples(training_set.examples)
    return predictions_df.withColumn("probability", array_max("probabilities")).drop(
        "probabilities"
    )


def page_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per tag on the test split."""
    training_set = _build_training_set(spark, data_dir)
    predictions_df = training_set.fit().classify_examples(
        training_set.examples.filter(col("part") == TEST)
    )
    metrics_df = labels.metrics_per_label(labels.confusion_counts(predictions_df))
    tag_counts_df = training_set.examples.groupBy("tag").agg(
        count("*").alias("n_examples")
    )
    return tag_counts_df.join(
        metrics_df.withColumnRenamed("label", "tag"), "tag", "left"
    ).fillna(0)


def page_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true versus predicted tags on the test split."""
    training_set = _build_training_set(spark, data_dir)
    predictions_df = training_set.fit().classify_examples(
        training_set.examples.filter(col("part") == TEST)
    )
    return labels.confusion_matrix(labels.confusion_counts(predictions_df))


def page_classifier_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train to convergence and return every tag's probability for each requested page."""
    classifier = _build_training_set(spark, data_dir).fit_to_convergence()
    requested_df = pages.filter_requested_pages(
        _pages(spark, data_dir), _read_requests(spark, data_dir)
    )
    probability_by_tag = map_from_arrays(lit(classifier.tags), "probabilities")
    predictions_df = classifier.classify(requested_df)
    return predictions_df.select(
        "webpage_id", explode(probability_by_tag).alias("tag", "probability")
    )


def page_classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default regularisation penalty against a weaker and a stronger one."""
    return _build_training_set(spark, data_dir).compare_penalties()


def page_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions for the whole crawl before and after reloading the saved classifier."""
    output_dir = scratch_folder(spark, "reload")
    classifier = jobs.train_classifier(
        spark, *_get_training_paths(data_dir), output_dir
    )
    reloaded_predictions_df = jobs.classify_crawl(
        spark, table_path(data_dir, "web_pages"), output_dir, output_dir
    )
    comparison_df = classifier.classify(_pages(spark, data_dir)).join(
        reloaded_predictions_df, "webpage_id"
    )
    return comparison_df.selectExpr(
        "webpage_id", "predicted AS tag_before", "tag AS tag_after"
    )


def page_model_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train to convergence and return the ten most predictive terms for each tag."""
    training_set = _build_training_set(spark, data_dir)
    strengths_df = training_set.term_strengths(training_set.fit_to_convergence())
    rank = row_number().over(
        Window.partitionBy("tag").orderBy(desc("strength"), "term")
    )
    ranked_df = strengths_df.select("tag", rank.alias("place"), "term", "strength")
    return ranked_df.filter(col("place") <= TOP_TERMS)


def stream_page_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then score the stream of page requests."""
    (pages_path, tags_path), output_dir = _get_training_paths(data_dir), scratch_folder(
        spark, "scoring"
    )
    jobs.train_classifier(spark, pages_path, tags_path, output_dir)
    feed = request_feed(spark, table_path(data_dir, "page_requests"))
    return answer_page_requests(feed, pages_path, output_dir, output_dir)
