"""Streaming sources and sinks, and the query runner shared by all streaming jobs.

A batch reads at most `get_max_batch_bytes` of the backlog and leaves the rest for later batches.
A source's ``options`` are passed to Spark's stream reader.
"""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tercet.execution import get_shuffle_parallelism
from tercet.functions.clock import to_epoch_seconds
from tercet.sources import schemas
from tercet.sources.readers import (
    QUOTED_CSV_OPTIONS,
    as_report_files,
    empty_report_files,
)
from tercet.sources.sinks import Topic

BATCH_SECONDS = 3
LIVE_TRIGGER = {"processingTime": f"{BATCH_SECONDS} seconds"}
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

TASK_BYTES_SETTING = "spark.tercet.batchBytesPerTask"
TASK_BYTES = 256 << 20
MESSAGE_BYTES = 128
# Disables the batch size limit, for files that must be processed in the same batch.
ALL_FILES_OPTIONS = {"maxBytesPerTrigger": 2**63 - 1}


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame, ``rows``, and the settings for running queries on it.

    A ``live`` feed triggers a batch every three seconds until the job is stopped. Otherwise the
    job processes all available data and stops, once for each element of ``arrivals``.
    ``skipped`` returns the input that Spark never includes in a batch, in the same schema.
    """

    rows: DataFrame
    live: bool = False
    arrivals: Iterable[object] = (None,)
    skipped: Callable[[], DataFrame] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def run(self, *writers: DataStreamWriter) -> None:
        """Run streaming queries on this feed concurrently, stopping all of them if one fails."""
        trigger_options = LIVE_TRIGGER if self.live else AVAILABLE_NOW_TRIGGER
        for _ in self.arrivals:
            with ExitStack() as stack:
                queries = []
                for writer in writers:
                    queries.append(writer.trigger(**trigger_options).start())
                    stack.callback(queries[-1].stop)
                while queries:
                    queries = [
                        query for query in queries if not query.awaitTermination(1)
                    ]


def build_foreach_batch_writer(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` and checkpoints to ``output/checkpoint``.

    After a failure, the last batch is replayed with the same ID and rows, so ``process_batch``
    must be idempotent.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/batch={batch_id}"


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append to a Parquet table exactly once: a replayed batch overwrites its own partition."""
    df.write.mode("overwrite").parquet(batch_path(table_path, batch_id))


def get_max_batch_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES))
    ) * get_shuffle_parallelism(spark)


def _files(spark: SparkSession, path: str, options: dict) -> DataStreamReader:
    if not path:
        raise ValueError("a feed needs a topic or a folder to read")
    default_options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": get_max_batch_bytes(spark),
    }
    return spark.readStream.options(**default_options | options)


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message feed schema."""
    return kafka_df.selectExpr(
        "partition",
        "offset",
        "string(value) AS payload",
        "unix_seconds(timestamp) AS arrival",
    )


def message_feed(
    spark: SparkSession, source: Topic | str, raw: bool = False, **options
) -> Feed:
    """Stream meter messages with their ``payload`` and ``arrival`` time in epoch seconds.

    ``source`` is a Kafka topic or a directory. The directory holds archived messages or, if
    ``raw``, text files with one payload per line, whose arrival time is the file modification time.
    """
    if isinstance(source, Topic):
        rate_limit_options = {
            "maxOffsetsPerTrigger": max(1, get_max_batch_bytes(spark) // MESSAGE_BYTES)
        }
        reader = spark.readStream.options(
            **source.consumer_options() | rate_limit_options | options
        )
        return Feed(as_messages(reader.format("kafka").load()))
    reader = _files(spark, source, options)
    if raw:
        mtime_expr = "unix_seconds(_metadata.file_modification_time) AS arrival"
        return Feed(reader.text(source).selectExpr("value AS payload", mtime_expr))
    archived_df = reader.schema(schemas.METER_MESSAGES).parquet(source)
    arrival = to_epoch_seconds(col("arrived_at")).alias("arrival")
    return Feed(archived_df.select("message_id", "payload", arrival))


def reading_feed(
    spark: SparkSession, source: str, raw: bool = False, **options
) -> Feed:
    """Stream per-minute readings from Parquet files or, if ``raw``, headerless CSV files.

    Files are processed in order of modification time.
    """
    reader = _files(spark, source, options).schema(schemas.METER_READINGS)
    return Feed(reader.csv(source) if raw else reader.parquet(source))


def hourly_feed(spark: SparkSession, source: str, raw: bool = False, **options) -> Feed:
    """Stream hourly loads from Parquet files or, if ``raw``, headerless CSV files.

    All files of a delivery must land together. Each batch reads every available file, since a size
    limit could split a delivery and change the alerts; the jobs never hold a batch in memory.
    """
    reader = _files(spark, source, ALL_FILES_OPTIONS | options).schema(
        schemas.METER_HOURS
    )
    return Feed(reader.csv(source) if raw else reader.parquet(source))


def request_feed(
    spark: SparkSession, source: str, raw: bool = False, **options
) -> Feed:
    """Stream page IDs to classify from Parquet files or, if ``raw``, CSV files with a header."""
    reader = _files(spark, source, options).schema(schemas.PAGE_REQUESTS)
    requests_df = (
        reader.options(**QUOTED_CSV_OPTIONS).csv(source, header=True)
        if raw
        else reader.parquet(source)
    )
    return Feed(requests_df.select("webpage_id"))


def report_feed(spark: SparkSession, source: str, raw: bool = False, **options) -> Feed:
    """Stream annotation exports from Parquet files or, if ``raw``, one per ``*.json`` file."""
    reader = _files(spark, source, options)
    if raw:
        text_df = reader.text(source, wholetext=True, pathGlobFilter="*.json")
        list_empty_files = partial(
            empty_report_files, spark, source, recursiveFileLookup=True
        )
        return Feed(as_report_files(text_df), skipped=list_empty_files)
    return Feed(reader.schema(schemas.REPORT_FILES).parquet(source))
