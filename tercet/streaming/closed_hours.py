"""Finalized hourly means, each emitted once, one hour after its hour ends.

The watermark tracks arrival time rather than event time, so a meter with a skewed clock cannot
close other meters' hours. Each message opens a session window that ends when its hour closes.
The sessions of a household-hour therefore merge into one, which Spark emits and evicts from the
state store when the watermark reaches the session end.

Spark silently drops a message that is read after its session has closed. To capture these, a copy
of every message bypasses the aggregation and is diverted if the same watermark shows that Spark
dropped it.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    make_interval,
    session_window,
    timestamp_seconds,
    when,
)

from tercet.execution import cached
from tercet.functions.clock import epoch_hour
from tercet.operators.meter_hours import row_epoch_hour
from tercet.operators.meter_records import decode_messages
from tercet.operators.meter_series import HOUSEHOLD_HOUR
from tercet.sources.folders import Folder
from tercet.sources.readers import create_empty_df, read_table_or_empty
from tercet.sources.sinks import write_table
from tercet.streaming.feeds import Feed, append_batch, build_foreach_batch_writer

SUMS_SCHEMA = (
    "house_id bigint, household_id bigint, dt date, hr int, n bigint, load_sum double"
)

GRACE_HOURS = 1
MAX_OUT_OF_ORDER_SECONDS = 300


def close_hours(
    feed: Feed, output: str, disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS
) -> DataFrame:
    """Append each household-hour's mean to ``output/hours`` once, one hour after the hour ends.

    Closing is delayed by a further ``disorder_seconds`` to tolerate out-of-order input, such as
    reads across topic partitions. Every message is either aggregated or written to
    ``output/diverted`` with a reason: undecodable, ``late``, or ``overtaken`` (on time, but out of
    order by more than that tolerance). Once the feed is drained, hours that are still open are
    written to ``output/open_hours``, which the next run overwrites. Returns closed and open hours.
    """
    status = col("status")
    checkpoint_path = f"{output}/checkpoint"
    is_late = epoch_hour(col("arrival")) >= _closing_hour()
    messages_df = decode_messages(feed.rows)
    messages_df = messages_df.withColumn(
        "status", when(is_late, "late").otherwise(status)
    )
    means_df = _with_mean(
        _aggregate_until_closed(messages_df.filter(status == "ok"), disorder_seconds)
    )
    passthrough_df = messages_df.select(
        *feed.rows.columns, status, (_closing_hour() * 3600).alias("closes")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_closed = col("closes") <= _read_late_event_watermark(
            batch_df.sparkSession, checkpoint_path, batch_id
        )
        reason = when((status == "ok") & is_closed, "overtaken").otherwise(status)
        with cached(
            batch_df.withColumn("status", reason).filter(~status.eqNullSafe("ok"))
        ) as output_df:
            diverted_df = output_df.filter(status.isNotNull()).select(
                *feed.rows.columns, status
            )
            append_batch(
                output_df.filter(status.isNull()).select(*means_df.columns),
                hours_path,
                batch_id,
            )
            append_batch(diverted_df, f"{output}/diverted", batch_id)

    hours_path = f"{output}/hours"
    feed.run(
        build_foreach_batch_writer(
            means_df.unionByName(passthrough_df, allowMissingColumns=True),
            process_batch,
            output,
        )
    )
    open_hours_df = write_table(
        _with_mean(_read_open_sums(feed.spark, checkpoint_path)), f"{output}/open_hours"
    )
    return _with_mean(
        read_table_or_empty(feed.spark, hours_path, SUMS_SCHEMA)
    ).unionByName(open_hours_df)


def _read_late_event_watermark(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> int:
    """Return the previous batch's watermark in seconds, which Spark uses to drop late events."""
    entry = Folder(spark, f"{checkpoint_path}/offsets").read_text(str(batch_id - 1))
    return json.loads(entry.splitlines()[1])["batchWatermarkMs"] // 1000 if entry else 0


def _closing_hour() -> Column:
    return row_epoch_hour() + (1 + GRACE_HOURS)


def _with_mean(sums_df: DataFrame) -> DataFrame:
    return sums_df.withColumn("avg_load", expr("load_sum / n"))


def _aggregate_until_closed(loads_df: DataFrame, disorder_seconds: int) -> DataFrame:
    # Align sessions to the hour so that a household's messages pre-aggregate before the shuffle.
    session_start_hour = epoch_hour(col("arrival") - disorder_seconds)
    gap_duration = make_interval(
        hours=(_closing_hour() - session_start_hour).cast("int")
    )
    return (
        loads_df.withColumn("heard", timestamp_seconds(session_start_hour * 3600))
        .withWatermark("heard", "0 seconds")
        .groupBy(*HOUSEHOLD_HOUR, session_window("heard", gap_duration))
        .agg(count("*").alias("n"), F.sum("load_value").alias("load_sum"))
        .drop("session_window")
    )


def _read_open_sums(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Read the open aggregates of `_aggregate_until_closed` from the state store."""
    if not Folder(spark, f"{checkpoint_path}/state").exists():
        return create_empty_df(spark, SUMS_SCHEMA)
    sessions_df = (
        spark.read.format("statestore").load(checkpoint_path).select("value.*")
    )
    return sessions_df.selectExpr(*HOUSEHOLD_HOUR, "count AS n", "sum AS load_sum")
