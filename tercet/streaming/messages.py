"""Streaming jobs on the meter message topic: partial sums, hourly means and live alerts.

Every job appends the messages that it cannot decode, with the reason, to ``output/invalid``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, sqrt, when

from tercet.execution import cached, run_concurrently, spread
from tercet.functions.meter_codec import plain_decimal
from tercet.functions.moments import exceeds_stddev, merge_moments
from tercet.operators import alerts
from tercet.operators.meter_hours import (
    HISTORY_KEYS,
    get_latest_hours_partitioned,
    row_epoch_hour,
    aggregate_load_moments,
)
from tercet.operators.meter_records import decode_messages
from tercet.operators.meter_series import HOUSEHOLD_HOUR
from tercet.sources.partitioned_table import (
    PartitionedTable,
    filter_affected_partitions,
)
from tercet.sources.readers import read_meter_hours, read_table_or_empty
from tercet.sources.sinks import write_csv, write_table
from tercet.streaming.feeds import (
    BATCH_SECONDS,
    Feed,
    append_batch,
    batch_path,
    build_foreach_batch_writer,
)
from tercet.streaming.settled import Bounds, lookup_hour_bound, compute_moments_before

PARTIAL_SUMS_SCHEMA = (
    "batch_start bigint, dt_hr_hh string, load_sum double, load_count bigint"
)
HOURS_SCHEMA = (
    "house_id bigint, household_id bigint, dt date, hr int, n bigint, load_sum double, "
    "avg_load double"
)
ALERTS_SCHEMA = f"{HOURS_SCHEMA}, own_alert int, peer_alert int"
PROFILE_ALERTS_SCHEMA = f"{HOURS_SCHEMA}, mean double, sd double, alert int"


def _consume_feed(
    feed: Feed,
    output: str,
    columns: Sequence[str],
    process_loads: Callable[[DataFrame, int], None],
) -> None:
    """Run the feed, passing the given ``columns`` of each batch's loads to ``process_loads``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_messages(spread(batch_df)).selectExpr(
            *columns,
            f"if(status = 'ok', NULL, struct({', '.join(batch_df.columns)}, status)) AS fault",
        )
        with cached(decoded_df):
            loads = decoded_df.filter("fault IS NULL").select(*columns)
            invalid_df = decoded_df.filter("fault IS NOT NULL").select("fault.*")
            run_concurrently(
                batch_df.sparkSession,
                lambda: process_loads(loads, batch_id),
                lambda: append_batch(invalid_df, f"{output}/invalid", batch_id),
            )

    feed.run(build_foreach_batch_writer(feed.rows, process_batch, output))


def partial_sums(feed: Feed, output: str) -> DataFrame:
    """Append a load sum and count per key and three-second interval of arrival time.

    The ``key,sum,count`` lines are written to ``output/partials``, sorted by key within each batch,
    and the same sums with their interval start to ``output/intervals``. An interval that spans
    two batches has a line in each; the returned table sums them.
    """

    def write_partial_sums(loads: DataFrame, batch_id: int) -> None:
        interval_start = floor(col("arrival") / BATCH_SECONDS) * BATCH_SECONDS
        sums_df = loads.groupBy(interval_start.alias("batch_start"), "dt_hr_hh").agg(
            F.sum("load_value").alias("load_sum"), count("*").alias("load_count")
        )
        stored = write_table(sums_df, batch_path(f"{output}/intervals", batch_id))
        sorted_df = stored.orderBy("dt_hr_hh", "batch_start")
        csv_df = sorted_df.select(
            "dt_hr_hh", plain_decimal(col("load_sum")), "load_count"
        )
        write_csv(csv_df, batch_path(f"{output}/partials", batch_id), header=False)

    _consume_feed(
        feed, output, ["arrival", "dt_hr_hh", "load_value"], write_partial_sums
    )
    return (
        read_table_or_empty(feed.spark, f"{output}/intervals", PARTIAL_SUMS_SCHEMA)
        .groupBy("batch_start", "dt_hr_hh")
        .agg(
            F.sum("load_sum").alias("load_sum"), F.sum("load_count").alias("load_count")
        )
    )


def _merge_loads(hours_df: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge new loads into the hourly aggregates and return `HOURS_SCHEMA` rows."""
    increments_df = loads.selectExpr(
        *HOUSEHOLD_HOUR, "1L AS n", "load_value AS load_sum"
    )
    return (
        increments_df.unionByName(hours_df.select(*increments_df.columns))
        .groupBy(*HOUSEHOLD_HOUR)
        .agg(F.sum("n").alias("n"), F.sum("load_sum").alias("load_sum"))
        .withColumn("avg_load", expr("load_sum / n"))
    )


def _get_earliest_hours(loads: DataFrame) -> Bounds:
    """Return the earliest epoch hour for each hour of day present in the batch."""
    return dict(loads.groupBy("hr").agg(F.min(row_epoch_hour())).collect())


def _maintain_hours_table(
    feed: Feed,
    output: str,
    schema: str,
    build_partitions: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Update ``output/hours/table`` with ``build_partitions(stored, loads)`` for each batch.

    State is kept in the table, so late messages are never dropped and no state grows in memory.
    """

    def get_table(spark: SparkSession) -> PartitionedTable:
        return PartitionedTable(spark, f"{output}/hours", schema, ["dt", "hr"])

    def update_table(loads: DataFrame, batch_id: int) -> None:
        get_table(loads.sparkSession).revise(
            lambda stored: build_partitions(stored, loads), batch_id
        )

    _consume_feed(feed, output, [*HOUSEHOLD_HOUR, "load_value"], update_table)
    return get_table(feed.spark).read()


def _merge_affected_partitions(stored: DataFrame, loads: DataFrame) -> DataFrame:
    return _merge_loads(
        filter_affected_partitions(stored, loads, row_epoch_hour()), loads
    )


def hourly_means(feed: Feed, output: str) -> DataFrame:
    """Maintain a table of hourly means, rewriting only the partitions affected by each batch."""
    return _maintain_hours_table(feed, output, HOURS_SCHEMA, _merge_affected_partitions)


def alerts_against_profile(feed: Feed, history: str, output: str) -> DataFrame:
    """Maintain hourly means and flag those above the household's baseline for that hour of day.

    Baseline loads are computed from the hourly data at ``history`` and written to
    ``output/profile`` when the job starts.
    """
    hours_df = get_latest_hours_partitioned(
        read_meter_hours(feed.spark, history), HISTORY_KEYS
    )
    profile_df = write_table(
        aggregate_load_moments(hours_df, HISTORY_KEYS).sortWithinPartitions("hr"),
        f"{output}/profile",
    )
    baseline = col("moments")
    is_high = exceeds_stddev(col("avg_load") - baseline["mean"], baseline)
    alert_columns = {
        "mean": baseline["mean"],
        "sd": sqrt(baseline["variance"]),
        "alert": when(is_high, 1).otherwise(0),
    }

    def compute_profile_alerts(stored: DataFrame, loads: DataFrame) -> DataFrame:
        batch_profile_df = profile_df.filter(
            col("hr").isin(list(_get_earliest_hours(loads)))
        )
        means_df = _merge_affected_partitions(stored, loads)
        return means_df.join(batch_profile_df, list(HISTORY_KEYS), "left").withColumns(
            alert_columns
        )

    return _maintain_hours_table(
        feed, output, PROFILE_ALERTS_SCHEMA, compute_profile_alerts
    )


def live_alerts(feed: Feed, output: str) -> DataFrame:
    """Maintain hourly means with own-history and peer high-load alerts, updated for late messages.

    A load affects the peer statistics for its hour, and its household's history at that hour of day
    on all later dates. Only those hours are rewritten; earlier ones are summarised in
    ``output/settled``.
    """
    mean_as_load = {"load_value": col("avg_load")}

    def recompute_alerts(stored: DataFrame, loads: DataFrame) -> DataFrame:
        earliest_hours = _get_earliest_hours(loads)
        prior_moments_df = compute_moments_before(
            stored.withColumns(mean_as_load), earliest_hours, f"{output}/settled"
        )
        affected_df = stored.filter(
            row_epoch_hour() >= lookup_hour_bound(earliest_hours)
        )
        hours_df = _merge_loads(affected_df, loads).withColumns(mean_as_load)
        with_history_df = (
            alerts.with_own_history(hours_df)
            .join(prior_moments_df, list(HISTORY_KEYS), "left")
            .withColumn("history", merge_moments(col("moments"), col("history")))
        )
        return alerts.with_all_peers(
            with_history_df, hours_df, like=hours_df
        ).withColumns(
            {
                "own_alert": alerts.high_outlier_flag("history"),
                "peer_alert": alerts.high_outlier_flag("peers"),
            }
        )

    return _maintain_hours_table(feed, output, ALERTS_SCHEMA, recompute_alerts)
