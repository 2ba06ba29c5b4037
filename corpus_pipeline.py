"""Corpus pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve their input columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py FOLDER_OF_TABLES NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tercet.execution import spread
from tercet.llm.exact_dedup import drop_exact_duplicates
from tercet.llm.near_dedup import drop_near_duplicates
from tercet.llm.packing import pack, split_documents
from tercet.llm.quality import QualityModel
from tercet.llm.queries import (
    GOOD_FROM,
    WORD_TOKENIZER,
    read_corpus_table,
    training_labels,
)
from tercet.llm.secret_scan import redact_secrets
from tercet.llm.tokenizing import resolve_tokenizer_path
from tercet.session import build_session
from tercet.sources.scratch import materialize, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop rows that score below 0.5.

    Null text is scored as empty text. If ``sf_dir`` has no labelled documents, all rows are kept.
    """
    training_df = read_corpus_table(spark, sf_dir, "documents")
    model = QualityModel.fit(training_df, training_labels(spark, sf_dir, "quality"))
    scored_df = model.score(
        spread(docs, "doc_id").select(struct("*").alias("row"), "text")
    )
    return scored_df.filter(col("score") >= GOOD_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the lowest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(spread(docs, "doc_id"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Rows with null text are unchanged."""
    redacted_df = redact_secrets(spread(docs, "doc_id"))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    Null or empty text produces a chunk containing only the end-of-document token.
    """
    return pack(
        split_documents(spread(docs, "doc_id"), resolve_tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", blank_out_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as materialize_stage:
        for _, stage in cleaning_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus")


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus pipeline"), tables).write.parquet(output)
