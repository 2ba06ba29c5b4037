"""Streaming jobs for page classification requests and annotated reports."""

from pyspark.sql import DataFrame

from tercet.execution import cached, run_concurrently, spread
from tercet.models.page_classifier import PageClassifier
from tercet.operators import reports
from tercet.sources.page_store import PageStore
from tercet.sources.readers import read_table_or_empty
from tercet.sources.sinks import write_table
from tercet.sources.snapshots import SnapshotStore
from tercet.streaming.feeds import (
    Feed,
    append_batch,
    batch_path,
    build_foreach_batch_writer,
)

PREDICTIONS_SCHEMA = "webpage_id bigint, found boolean, tag string"
TAG_TOTALS_SCHEMA = "tag string, n_tokens bigint, n_sequences bigint, n_files bigint"


def answer_page_requests(feed: Feed, pages: str, models: str, output: str) -> DataFrame:
    """Deduplicate page requests and append one prediction per page to ``output/answers``.

    ``models`` is the output directory of the training job. Spark's state store tracks the IDs
    that have already been processed. On startup, the job refreshes the `PageStore` in
    ``output/pages``.
    """
    classifier = PageClassifier.load(f"{models}/model")
    store = PageStore(feed.spark, pages, f"{output}/pages")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            pages_df = store.fetch(batch_df)
            predictions_df = batch_df.join(
                classifier.classify(pages_df), "webpage_id", "left"
            ).selectExpr(
                "webpage_id", "predicted IS NOT NULL AS found", "predicted AS tag"
            )
            append_batch(predictions_df, f"{output}/answers", batch_id)

    feed.run(
        build_foreach_batch_writer(
            feed.rows.dropna().dropDuplicates(["webpage_id"]), process_batch, output
        )
    )
    return read_table_or_empty(feed.spark, f"{output}/answers", PREDICTIONS_SCHEMA)


def label_arriving_reports(feed: Feed, output: str) -> DataFrame:
    """Append each new file's tokens to ``output/tokens`` and maintain running totals per tag.

    Unreadable files are recorded in ``output/unreadable`` and do not fail the stream. Zero-byte
    files never appear in a batch, so they are recorded there under batch ID -1.
    """

    def record_skipped_files() -> None:
        if feed.skipped:
            skipped_df = reports.unreadable(reports.parse_reports(feed.skipped()))
            append_batch(skipped_df, f"{output}/unreadable", -1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_store = SnapshotStore(
            batch_df.sparkSession, f"{output}/totals", TAG_TOTALS_SCHEMA
        )

        def write_tokens_and_totals(parsed_df: DataFrame) -> None:
            tokens_path = batch_path(f"{output}/tokens", batch_id)
            batch_totals_df = reports.tag_totals(
                write_table(reports.token_table(parsed_df), tokens_path)
            )
            previous_totals_df = totals_store.before(batch_id).rows
            totals_store.save(
                batch_id,
                reports.add_tag_totals(previous_totals_df.unionByName(batch_totals_df)),
            )

        with cached(reports.parse_reports(spread(batch_df, "file_name"))) as parsed_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: write_tokens_and_totals(parsed_df),
                lambda: append_batch(
                    reports.unreadable(parsed_df), f"{output}/unreadable", batch_id
                ),
                *([record_skipped_files] if feed.live else []),
            )

    feed.run(build_foreach_batch_writer(feed.rows, process_batch, output))
    record_skipped_files()
    return (
        SnapshotStore(feed.spark, f"{output}/totals", TAG_TOTALS_SCHEMA).latest().rows
    )
