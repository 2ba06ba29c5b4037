"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import SparkSession

from tercet.jobs import meters, pages, reports, taggers
from tercet.models.tagger_training import Training
from tercet.plans.catalog import discover_queries
from tercet.session import build_session
from tercet.sources.folders import Folder
from tercet.sources.sinks import Topic, write_table
from tercet.streaming import (
    backfill,
    closed_hours,
    documents,
    feeds,
    hourly_alerts,
    messages,
    readings,
)

BATCH_JOBS = {
    "ingest-lines": meters.ingest_lines,
    "ingest-messages": meters.ingest_messages,
    "publish-lines": meters.publish_lines,
    "publish-readings": meters.publish_readings,
    "merge-partial-sums": meters.merge_partial_sums,
    "alerts-from-readings": meters.alerts_from_readings,
    "upsert-hours": meters.upsert_hours,
    "judge-day": meters.judge_day,
    "export-pages": pages.export_pages,
    "clean-pages": pages.clean_pages,
    "train-classifier": pages.train_classifier,
    "classify-requests": pages.classify_requests,
    "retrain-classifier": pages.retrain_classifier,
    "classify-crawl": pages.classify_crawl,
    "ingest-reports": reports.ingest_reports,
    "build-token-table": reports.build_token_table,
    "evaluate-on-reports": reports.evaluate_on_reports,
    "audit-labels": reports.audit_labels,
    "preannotate-reports": reports.preannotate_reports,
    "train-tagger": taggers.train_tagger,
    "inspect-tagger": taggers.inspect_tagger,
    "tune-tagger": taggers.tune_tagger,
    "tag-reports": reports.tag_reports,
}

# Maps each subcommand to its streaming job and feed factory.
STREAMING_JOBS = {
    "stream-partial-sums": (messages.partial_sums, feeds.message_feed),
    "stream-hourly-means": (messages.hourly_means, feeds.message_feed),
    "stream-closed-hours": (closed_hours.close_hours, feeds.message_feed),
    "stream-live-alerts": (messages.live_alerts, feeds.message_feed),
    "stream-profile-alerts": (messages.alerts_against_profile, feeds.message_feed),
    "stream-gap-fill": (readings.fill_gaps, feeds.reading_feed),
    "stream-reporting-households": (
        readings.count_reporting_households,
        feeds.reading_feed,
    ),
    "stream-own-alerts": (hourly_alerts.own_history_alerts, feeds.hourly_feed),
    "stream-peer-alerts": (hourly_alerts.peer_alerts, feeds.hourly_feed),
    "stream-page-requests": (documents.answer_page_requests, feeds.request_feed),
    "stream-reports": (documents.label_arriving_reports, feeds.report_feed),
}


def location(text: str) -> str:
    """Validate a path or URI, rejecting blank values such as an unset shell variable."""
    if not text.strip():
        raise ValueError("empty path")
    return text


def trial(text: str) -> tuple[str, Training]:
    """Parse a trial name and its hyperparameters from ``NAME=L1,L2,ITERATIONS``."""
    name, values = text.split("=")
    l1, l2, iterations = values.split(",")
    return name, Training(float(l1), float(l2), int(iterations))


OPTIONS = {
    "source": {"type": location, "help": "folder in which the stream's files arrive"},
    "archive": {
        "type": location,
        "help": "archived table to backfill from, into a new output",
    },
    "data_dir": {"type": location, "help": "folder of NAME.parquet tables"},
    "lines": {"type": location, "help": "uploaded meter files"},
    "messages": {"type": location, "help": "archived topic messages"},
    "readings": {"type": location, "help": "minute readings"},
    "partials": {"type": location, "help": "appended partial sums"},
    "deliveries": {"type": location, "help": "deliveries of hourly loads"},
    "history": {
        "type": location,
        "help": "hourly loads that give each household's usual load",
    },
    "pages": {"type": location, "help": "fetched pages"},
    "labels": {"type": location, "help": "tags of the training pages"},
    "requests": {"type": location, "help": "ids of the pages to classify"},
    "files": {"type": location, "help": "annotated reports as JSON"},
    "reports": {"type": location, "help": "typed reports"},
    "corpus": {"type": location, "help": "hand-labelled token table"},
    "models": {"type": location, "help": "output folder of the training job"},
    "output": {"type": location, "help": "folder for everything that the job writes"},
    "topic": {"type": Topic.parse, "metavar": "BROKERS/NAME", "help": "Kafka topic"},
    "raw": {
        "action": "store_true",
        "help": "read text, CSV or JSON files instead of Parquet",
    },
    "live": {
        "action": "store_true",
        "help": "keep running instead of stopping when drained",
    },
    "first": {"type": int, "help": "first delivery to merge"},
    "last": {"type": int, "help": "last delivery to merge"},
    "day": {
        "type": datetime.date.fromisoformat,
        "help": "date to judge (default: the newest)",
    },
    "forget_after": {
        "type": int,
        "help": "deliveries of silence after which a history is dropped",
    },
    "disorder_seconds": {
        "type": int,
        "help": "how far the feed may stray from arrival order",
    },
    "vocabulary_size": {"type": int, "help": "most terms in the vocabulary"},
    "min_pages": {
        "type": int,
        "help": "fewest labelled pages that a term must occur in",
    },
    "stop_words": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "words that are never terms",
    },
    "penalty": {"type": float, "help": "L2 penalty of the regression"},
    "max_iterations": {"type": int, "help": "most iterations of training"},
    "l1": {"type": float, "help": "penalty on the sum of absolute weights"},
    "l2": {"type": float, "help": "penalty on the sum of squared weights"},
    "tolerance": {
        "type": float,
        "help": "relative gain in ten iterations that ends training",
    },
    "max_tokens": {"type": int, "help": "most labelled tokens to learn from"},
    "rare_types": {"nargs": "*", "metavar": "TYPE", "help": "mention types to drop"},
    "drugs": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "drug names whose tag is forced",
    },
    "fillers": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "words that are never an indication",
    },
    "place": {"type": int, "help": "which held-out sentence to write, from 1"},
    "trials": {
        "type": trial,
        "nargs": "+",
        "metavar": "NAME=L1,L2,ITERATIONS",
        "help": "settings",
    },
}


def _add_cli_option(parser, name: str, **kwargs) -> None:
    parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_subcommand(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    """Add a subcommand with an option for each job parameter after the session or feed.

    A parameter with a dataclass default is expanded into one option per field.
    """
    description = inspect.getdoc(job).replace("`", "")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    for parameter in _get_job_parameters(job):
        if parameter.default is parameter.empty:
            _add_cli_option(subparser, parameter.name, required=True)
        elif is_dataclass(parameter.default):
            for field_name, default in vars(parameter.default).items():
                _add_cli_option(subparser, field_name, default=default)
        else:
            _add_cli_option(subparser, parameter.name, default=parameter.default)
    return subparser


def _build_job_arguments(job: Callable, options: dict) -> dict:
    def resolve_argument(name: str, default: object) -> object:
        if not is_dataclass(default):
            return options[name]
        return replace(
            default, **{field.name: options[field.name] for field in fields(default)}
        )

    return {
        p.name: resolve_argument(p.name, p.default) for p in _get_job_parameters(job)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tercet",
        description="Smart-meter alerts, page classification and report tagging.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in BATCH_JOBS.items():
        _add_subcommand(subparsers, name, job)
    for name, (job, open_feed) in STREAMING_JOBS.items():
        subparser = _add_subcommand(subparsers, name, job)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        _add_cli_option(source_group, "source")
        _add_cli_option(source_group, "archive")
        if open_feed is feeds.message_feed:
            _add_cli_option(source_group, "topic")
        _add_cli_option(subparser, "raw")
        _add_cli_option(subparser, "live")
    query_parser = subparsers.add_parser(
        "query", help="Write the result of a named query as a table."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", metavar="NAME", required=True
    )
    for name, query_fn in discover_queries().items():
        _add_cli_option(
            _add_subcommand(query_subparsers, name, query_fn), "output", required=True
        )
    return parser


def _run_stream(
    spark: SparkSession, job: Callable, open_feed: Callable, options: dict
) -> None:
    topic, source_dir, archive, raw, live = (
        options.pop(name, None)
        for name in ("topic", "source", "archive", "raw", "live")
    )
    if not archive:
        job(replace(open_feed(spark, topic or source_dir, raw), live=live), **options)
    elif Folder(spark, options["output"]).names("checkpoint"):
        raise SystemExit(
            "a stream has already run in this output; a backfill needs a new one"
        )
    else:
        job(backfill.replay_in_order(spark, archive, open_feed), **options)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if options.get("archive") and (options["raw"] or options["live"]):
        parser.error(
            "--archive reads a finite Parquet table, so it takes neither --raw nor --live"
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tercet").setLevel(logging.INFO)
    job_name = options.pop("job")
    spark = build_session(f"tercet {job_name}")
    if job_name in BATCH_JOBS:
        BATCH_JOBS[job_name](
            spark, **_build_job_arguments(BATCH_JOBS[job_name], options)
        )
    elif job_name in STREAMING_JOBS:
        _run_stream(spark, *STREAMING_JOBS[job_name], options)
    else:
        result_df = discover_queries()[options["query"]](spark, options["data_dir"])
        write_table(result_df, f"{options['output']}/{options['query']}")
