"""Batch writers. Writing to an existing path overwrites the previous output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tercet.functions.markup import normalise_line_breaks
from tercet.sources.readers import QUOTED_CSV_OPTIONS

STATUS_OK = "ok"

# Kafka producer settings: gzip, 64 KiB batches, 2 ms linger, and acks from all in-sync replicas.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "2",
    "kafka.acks": "all",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(df: DataFrame, path: str, raw_column: str) -> DataFrame:
    """Write parsed rows to accepted and quarantine partitions in a single pass and commit.

    Rows whose ``status`` is ``'ok'`` go to ``path/verdict=accepted`` with their raw text nulled.
    Other rows go to ``path/verdict=quarantine`` with their raw text, and ``status`` gives the
    rejection reason. Returns all rows, read back from storage.
    """
    is_valid = col("status") == STATUS_OK
    output_df = df.withColumns(
        {
            raw_column: when(~is_valid, col(raw_column)),
            "verdict": when(is_valid, "accepted").otherwise("quarantine"),
        }
    )
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, partitionBy="verdict")
    return df.sparkSession.read.schema(output_df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, *, header: bool) -> None:
    """Write a CSV directory. Sort order is preserved when part files are read in name order."""
    df.write.mode("overwrite").options(**QUOTED_CSV_OPTIONS).csv(path, header=header)


def write_pages_csv(pages_df: DataFrame, path: str) -> None:
    """Export raw pages as ``Webpage_id,Html``, every line break inside a page as one LF."""
    html = normalise_line_breaks(col("html"))
    output_df = pages_df.select(
        col("webpage_id").alias("Webpage_id"), html.alias("Html")
    )
    output_df.write.mode("overwrite").options(**QUOTED_CSV_OPTIONS).csv(
        path, header=True, quoteAll=True
    )


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Reading or writing requires Spark's Kafka connector on the classpath."""

    brokers: str
    name: str

    def __post_init__(self) -> None:
        if not self.brokers or not self.name:
            raise ValueError("a topic needs both a broker list and a name")

    @classmethod
    def parse(cls, address: str) -> "Topic":
        """Parse a topic address of the form ``host:port,host:port/name``."""
        brokers, _, name = address.rpartition("/")
        return cls(brokers, name)

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }

    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


def publish(messages_df: DataFrame, destination: Topic | str) -> None:
    """Write the ``payload`` column, gzip-compressed, to a Kafka topic or a text file directory.

    Blocks until every message has been delivered.
    """
    writer = messages_df.select(col("payload").alias("value")).write
    if isinstance(destination, Topic):
        writer.format("kafka").options(**destination.producer_options()).save()
    else:
        writer = writer.mode("overwrite").option("zlib.compress.level", "BEST_SPEED")
        writer.text(destination, compression="gzip")
