"""Streaming jobs for per-minute meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from tercet.execution import cached, run_concurrently
from tercet.functions.clock import date_and_hour_columns, epoch_hour
from tercet.functions.sketches import estimate_distinct
from tercet.operators.meter_series import (
    HOUSEHOLD_KEYS,
    to_imputed_rows,
    to_observed_rows,
    filter_valid_readings,
)
from tercet.operators.ordered import OrderedGroups
from tercet.operators.ranges import explode_range
from tercet.sources.readers import read_table_or_empty
from tercet.sources.sinks import write_table
from tercet.streaming.feeds import Feed, append_batch, build_foreach_batch_writer
from tercet.streaming.keyed_state import BatchState

LAST_MINUTES_SCHEMA = "house_id bigint, household_id bigint, minute bigint"
SERIES_SCHEMA = (
    "house_id bigint, household_id bigint, epoch_seconds bigint, load_value double, "
    "imputed boolean"
)
REPORTING_SCHEMA = "dt date, hr int, n_readings bigint, n_households bigint"


def fill_gaps(feed: Feed, output: str) -> DataFrame:
    """Append each household's readings to ``output/minutes``, zero-filling missing minutes.

    The state holds each household's latest minute. Duplicate or late readings at or before that
    minute are dropped, so a minute is never updated once it has been appended.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = BatchState(
            batch_df, batch_id, f"{output}/state", LAST_MINUTES_SCHEMA, HOUSEHOLD_KEYS
        )
        # State rows have a null reading_no, so they sort before the household's new readings.
        combined_df = batch_df.unionByName(state.rows, allowMissingColumns=True)
        groups = OrderedGroups.of(batch_df, HOUSEHOLD_KEYS, ["reading_no"])
        accepted_df = (
            groups.with_running_max(
                combined_df, "reached", col("minute"), include_own=False
            )
            .filter("reading_no IS NOT NULL AND (reached IS NULL OR minute > reached)")
            .select(*HOUSEHOLD_KEYS, "minute", "load_value", "reached")
        )
        last_minutes_df = combined_df.groupBy(*HOUSEHOLD_KEYS).agg(
            F.max("minute").alias("minute")
        )
        with cached(accepted_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_batch(
                    _zero_fill_gaps(accepted_df), f"{output}/minutes", batch_id
                ),
                lambda: state.save(last_minutes_df),
            )

    feed.run(
        build_foreach_batch_writer(
            filter_valid_readings(feed.rows), process_batch, output
        )
    )
    return read_table_or_empty(feed.spark, f"{output}/minutes", SERIES_SCHEMA)


def _zero_fill_gaps(accepted_df: DataFrame) -> DataFrame:
    """Return the readings plus zero-load rows for the gaps between ``reached`` and ``minute``."""
    gaps_df = accepted_df.filter("minute > reached + 1").withColumnRenamed(
        "minute", "resumed"
    )
    gap_bounds = expr("reached + 1"), expr("resumed - 1")
    missing_df = explode_range(gaps_df, "minute", *gap_bounds, scatter=True)
    return to_observed_rows(accepted_df).unionByName(to_imputed_rows(missing_df))


def count_reporting_households(feed: Feed, output: str) -> DataFrame:
    """Maintain the reading count and approximate distinct household count for each hour.

    The counts are written to ``output/reporting``. Spark's state store holds one fixed-size sketch
    per hour, regardless of the number of households.
    """
    hourly_counts_df = (
        filter_valid_readings(feed.rows)
        .groupBy(*date_and_hour_columns(epoch_hour(col("epoch_seconds"))))
        .agg(
            count("*").alias("n_readings"),
            estimate_distinct(xxhash64(*HOUSEHOLD_KEYS)).alias("n_households"),
        )
    )
    table_path = f"{output}/reporting"
    feed.run(
        build_foreach_batch_writer(
            hourly_counts_df,
            lambda df, _: write_table(df, table_path),
            output,
            "complete",
        )
    )
    return read_table_or_empty(feed.spark, table_path, REPORTING_SCHEMA)
