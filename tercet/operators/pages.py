"""Extract text, terms and labelled examples from web pages.

An *example* is a distinct (page, tag) pair from the labels table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    posexplode_outer,
    row_number,
    spark_partition_id,
    try_divide,
)

from tercet.functions.markup import html_to_text
from tercet.functions.sampling import random_split_label
from tercet.functions.sketches import estimate_distinct
from tercet.functions.terms import (
    STOP_WORDS,
    bag_of_words,
    tokenize_text,
    remove_stop_words,
)
from tercet.operators.joins import broadcast_if_small
from tercet.operators.labels import with_tag_index
from tercet.sources.scratch import materialize

VOCABULARY_SIZE = 10_000
MIN_PAGES = 5
TRAIN_FRACTION = 0.7
SKETCH_MERGE_GROUPS = 256


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the extracted ``text``."""
    return pages.withColumn("text", html_to_text(col("html"))).drop("html")


def extract_page_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its token count and ``terms`` (tokens excluding stop words)."""
    tokens = col("tokens")
    return (
        texts.withColumn("tokens", tokenize_text(col("text")))
        .withColumns({"n_tokens": F.size(tokens), "terms": remove_stop_words(tokens)})
        .drop("text", "tokens")
    )


def _terms_column(stop_words: Sequence[str] = STOP_WORDS) -> Column:
    return remove_stop_words(tokenize_text(col("text")), stop_words)


def examples(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join deduplicated labels to pages; ``n_label_rows`` counts the label rows per example."""
    grouped_labels = labels.dropna(subset=["webpage_id", "tag"]).groupBy(
        "webpage_id", "tag"
    )
    return grouped_labels.agg(count("*").alias("n_label_rows")).join(
        pages, "webpage_id"
    )


def filter_labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to pages with a tag. The HTML is not shuffled if their IDs can be broadcast."""
    labelled_ids = labels.filter("tag IS NOT NULL").select("webpage_id").distinct()
    return pages.join(broadcast_if_small(labelled_ids), "webpage_id", "left_semi")


def filter_requested_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per requested page, with its request count in ``n_requests``."""
    request_counts = requests.groupBy("webpage_id").agg(count("*").alias("n_requests"))
    return pages.join(broadcast_if_small(request_counts), "webpage_id")


def example_split_column() -> Column:
    """Return the train/test split label, assigned per page to prevent leakage between splits."""
    return random_split_label(["webpage_id"], TRAIN_FRACTION).alias("part")


def tag_index(examples_df: DataFrame) -> DataFrame:
    """Assign each tag a zero-based index, ordered by its number of examples."""
    counts = examples_df.groupBy("tag").agg(count("*").alias("n_examples"))
    return with_tag_index(materialize(counts, "tag-counts"), "n_examples")


def vocabulary(
    texts: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_pages: int = MIN_PAGES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the ``size`` most frequent terms in at least ``min_pages`` pages, indexed from 0."""
    order = [desc("n_occurrences"), asc("term")]
    index = row_number().over(Window.orderBy(*order)) - 1
    return (
        texts.select(_terms_column(stop_words).alias("terms"))
        .selectExpr(
            "stack(2, terms, false, array_distinct(terms), true) AS (terms, once_a_page)"
        )
        .selectExpr("explode(terms) AS term", "once_a_page")
        .groupBy("term")
        .agg(
            expr("count_if(NOT once_a_page) AS n_occurrences"),
            expr("count_if(once_a_page) AS n_pages"),
        )
        .filter(col("n_pages") >= min_pages)
        .orderBy(*order)
        .limit(size)
        .select("term", index.alias("term_index"), "n_occurrences", "n_pages")
    )


def _build_training_vocabulary(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Build and broadcast the labelled pages' vocabulary (at most VOCABULARY_SIZE rows)."""
    vocabulary_df = vocabulary(extract_page_texts(filter_labelled_pages(pages, labels)))
    return broadcast(vocabulary_df.select("term", "term_index"))


def build_bags_of_words(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the occurrences of each training vocabulary term in each page."""
    term_counts = extract_page_texts(pages).select(
        "webpage_id", inline(bag_of_words(_terms_column()))
    )
    in_vocabulary_df = term_counts.join(
        _build_training_vocabulary(pages, labels), "term"
    )
    return in_vocabulary_df.select("webpage_id", "term", "term_index", "n")


def compute_vocabulary_coverage(
    pages: DataFrame, labels: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the fraction of each requested page's terms that are in the training vocabulary."""
    return (
        extract_page_texts(filter_requested_pages(pages, requests))
        .select(
            "webpage_id", "n_requests", explode_outer(_terms_column()).alias("term")
        )
        .join(_build_training_vocabulary(pages, labels), "term", "left")
        .groupBy("webpage_id", "n_requests")
        .agg(count("term").alias("n_terms"), count("term_index").alias("n_known"))
        .withColumn("known_share", try_divide("n_known", "n_terms"))
    )


def audit_join_keys(
    pages: DataFrame, labels: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count page IDs by whether the page exists, whether it is requested, and its tag count."""
    key_references = (
        labels.selectExpr("webpage_id", "'label' AS origin", "tag")
        .union(pages.selectExpr("webpage_id", "'page'", "NULL"))
        .union(requests.selectExpr("webpage_id", "'request'", "NULL"))
        .filter("webpage_id IS NOT NULL")
    )
    key_stats = key_references.groupBy("webpage_id").agg(
        expr("bool_or(origin = 'page') AS has_page"),
        expr("bool_or(origin = 'request') AS requested"),
        expr("int(count(DISTINCT tag)) AS n_tags"),
        expr("count_if(origin = 'label') AS n_label_rows"),
        expr("count_if(origin = 'request') AS n_request_rows"),
    )
    return key_stats.groupBy("has_page", "requested", "n_tags").agg(
        count("*").alias("n_ids"),
        F.sum("n_label_rows").alias("n_label_rows"),
        F.sum("n_request_rows").alias("n_request_rows"),
    )


def estimate_distinct_terms(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the page count, term count and approximate distinct term count per tag."""
    return (
        extract_page_texts(examples(pages, labels))
        .select("tag", posexplode_outer(_terms_column()).alias("position", "term"))
        .groupBy("tag")
        .agg(
            expr("count_if(position IS NULL OR position = 0) AS n_pages"),
            count("term").alias("n_terms"),
            estimate_distinct(col("term")).alias("n_distinct"),
        )
    )


def find_frequent_terms(texts: DataFrame, min_frequency: float = 0.002) -> DataFrame:
    """Find all terms with relative frequency at least ``min_frequency``, and none below half that.

    Frequent-items sketches are built in one pass, so the long tail of rare terms is never shuffled.
    With ``20 / min_frequency`` counters, the sketch error is less than ``min_frequency / 4``.
    """
    num_counters = int(20 / min_frequency)
    num_candidates = int(2 / min_frequency)
    merge_group = (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger")
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        texts.select(explode(_terms_column()).alias("term"))
        .select(merge_group, "term")
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(term, {num_counters}) sketch"),
            expr("count(*) n"),
        )
        # Without a grouping key, a task with no input would emit an empty, unmergeable sketch.
        .groupBy(lit("all mergers"))
        .agg(
            expr(f"approx_top_k_estimate({merged_sketch}, {num_candidates}) top"),
            expr("sum(n) total"),
        )
        .selectExpr("inline(top) AS (term, n_estimate)", "total")
        .filter(col("n_estimate") >= col("total") * (0.75 * min_frequency))
        .drop("total")
    )
