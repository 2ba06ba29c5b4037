"""Replay an archived table through a streaming job without modifying its rows."""

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size

from tercet.execution import get_shuffle_parallelism, spread
from tercet.functions.clock import to_epoch_seconds
from tercet.sources.folders import Folder
from tercet.sources.readers import (
    read_meter_hours,
    read_meter_messages,
    read_meter_readings,
)
from tercet.sources.scratch import scratch_folder
from tercet.streaming.feeds import (
    ALL_FILES_OPTIONS,
    TASK_BYTES,
    Feed,
    hourly_feed,
    message_feed,
    reading_feed,
)

NUM_BATCHES_SETTING = "spark.tercet.backfillDrops"
MIN_BATCHES = 2
BACKFILL_TASK_BYTES_SETTING = "spark.tercet.backfillBytesPerTask"

# Maps each feed factory to its archive reader and an integer expression for arrival order.
ARCHIVE_SOURCES = {
    message_feed: (read_meter_messages, lambda df: to_epoch_seconds(df.arrived_at)),
    reading_feed: (read_meter_readings, lambda df: df.reading_no),
    hourly_feed: (read_meter_hours, lambda df: df.delivery),
}


def _get_num_batches(spark: SparkSession, table_path: str) -> int:
    """Return the number of replay batches needed to bound the input size per task."""
    batch_bytes = int(
        spark.conf.get(BACKFILL_TASK_BYTES_SETTING, str(TASK_BYTES))
    ) * get_shuffle_parallelism(spark)
    min_batches = int(spark.conf.get(NUM_BATCHES_SETTING, str(MIN_BATCHES)))
    return max(min_batches, -(-Folder(spark, table_path).size() // batch_bytes))


def compute_batch_ranges(
    df: DataFrame, order_col: Column, table_path: str
) -> list[tuple[int, int]]:
    """Split an integer column into ascending, inclusive ranges with roughly equal row counts.

    Rows with the same value, such as a delivery number, always fall in the same range.
    """
    num_batches = _get_num_batches(df.sparkSession, table_path)
    quantiles = [i / num_batches for i in range(num_batches)]
    lower_bounds, max_value = df.agg(
        percentile_approx(order_col, quantiles), F.max(order_col)
    ).first()
    lower_bounds = sorted(set(lower_bounds or []))
    return list(
        zip(lower_bounds, [*(bound - 1 for bound in lower_bounds[1:]), max_value])
    )


def replay_in_order(
    spark: SparkSession,
    table_path: str,
    feed_factory: Callable[..., Feed],
    as_csv: bool = False,
) -> Feed:
    """Return a feed that replays the table as batches of files in the original arrival order.

    The job stops after each batch and resumes from its checkpoint for the next. A table with
    no recorded arrival order is read in place.
    """
    if feed_factory not in ARCHIVE_SOURCES:
        return feed_factory(spark, table_path)
    read_archive, get_order_col = ARCHIVE_SOURCES[feed_factory]
    archive_df = read_archive(spark, table_path)
    order_col = get_order_col(archive_df)
    root_dir = Folder(spark, scratch_folder(spark, "backfill"))
    staging_dir = Folder(spark, f"{root_dir.path}/waiting")
    input_dir = Folder(spark, f"{root_dir.path}/inbox")
    lower_bounds = lit(
        [bound for bound, _ in compute_batch_ranges(archive_df, order_col, table_path)]
    ).cast("array<bigint>")
    batch_col = size(F.filter(lower_bounds, lambda bound: bound <= order_col))
    writer = spread(archive_df).withColumn("drop", batch_col).write.partitionBy("drop")
    writer.format("csv" if as_csv else "parquet").save(staging_dir.path)
    input_dir.create()

    def publish_batches() -> Iterator[int]:
        for batch_id in sorted(
            int(name.split("=")[1]) for name in staging_dir.names("drop=*")
        ):
            root_dir.rename(f"waiting/drop={batch_id}", f"inbox/{batch_id}")
            yield batch_id

    return replace(
        feed_factory(spark, input_dir.path, raw=as_csv, **ALL_FILES_OPTIONS),
        arrivals=publish_batches(),
    )
