"""Queries that backfill the meter streams from their archives and return the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tercet.execution import run_concurrently
from tercet.functions.moments import moments_to_columns
from tercet.jobs.meters import merge_partial_sums, publish_lines
from tercet.operators.alerts import alert_id_column
from tercet.operators.meter_hours import HISTORY_KEYS
from tercet.operators.meter_series import HOUSEHOLD_HOUR
from tercet.sources.readers import table_path
from tercet.sources.scratch import scratch_folder
from tercet.streaming import hourly_alerts, messages, readings
from tercet.streaming.backfill import replay_in_order
from tercet.streaming.closed_hours import close_hours
from tercet.streaming.feeds import Feed, hourly_feed, message_feed, reading_feed
from tercet.streaming.hourly_alerts import OWN_HISTORY_SCOPE

DELIVERIES_PER_WEEK = 7


def _open_message_feed(spark: SparkSession, data_dir: str) -> Feed:
    return message_feed(spark, table_path(data_dir, "meter_messages"))


def _open_delivery_feed(
    spark: SparkSession, data_dir: str, as_csv: bool = False
) -> Feed:
    return replay_in_order(
        spark, table_path(data_dir, "meter_hours"), hourly_feed, as_csv
    )


def meter_partial_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load sum and count per household-hour key and three-second arrival window."""
    return messages.partial_sums(
        _open_message_feed(spark, data_dir), scratch_folder(spark, "partials")
    )


def stream_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly means from the message topic, with no cutoff for late data."""
    hourly_df = messages.hourly_means(
        _open_message_feed(spark, data_dir), scratch_folder(spark, "means")
    )
    return hourly_df.select(*HOUSEHOLD_HOUR, "n", "avg_load")


def stream_hourly_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means from messages that arrive within an hour of the window's end."""
    feed = replay_in_order(spark, table_path(data_dir, "meter_messages"), message_feed)
    hourly_df = close_hours(feed, scratch_folder(spark, "closed"))
    return hourly_df.select(*HOUSEHOLD_HOUR, "n", "avg_load")


def stream_messages_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute own-history and peer high-load alerts from the topic, updating them on late data."""
    alerts_df = messages.live_alerts(
        _open_message_feed(spark, data_dir), scratch_folder(spark, "live")
    )
    return alerts_df.select(*HOUSEHOLD_HOUR, "avg_load", "own_alert", "peer_alert")


def stream_alerts_against_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate streaming hourly loads against each household's stored history."""
    history_path = table_path(data_dir, "meter_hours")
    output_dir = scratch_folder(spark, "profile")
    alerts_df = messages.alerts_against_profile(
        _open_message_feed(spark, data_dir), history_path, output_dir
    )
    return alerts_df.select(*HOUSEHOLD_HOUR, "avg_load", "mean", "sd", "alert")


def stream_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing minutes in the stream; late readings never overwrite imputed zeros."""
    feed = replay_in_order(spark, table_path(data_dir, "meter_readings"), reading_feed)
    return readings.fill_gaps(feed, scratch_folder(spark, "fill"))


def reporting_households_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and estimate reporting households per hour, to detect sparse peer groups."""
    feed = reading_feed(spark, table_path(data_dir, "meter_readings"))
    return readings.count_reporting_households(feed, scratch_folder(spark, "reporting"))


def own_history_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each hourly load on arrival against the household's history for that hour of day."""
    output_dir = scratch_folder(spark, "own")
    alerts_df = hourly_alerts.own_history_alerts(
        _open_delivery_feed(spark, data_dir, as_csv=True), output_dir
    )
    return alerts_df.select("row_no", alert_id_column(), "alert")


def peer_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each hourly load on arrival against the households seen so far for that hour."""
    output_dir = scratch_folder(spark, "peer")
    alerts_df = hourly_alerts.peer_alerts(
        _open_delivery_feed(spark, data_dir, as_csv=True), output_dir
    )
    return alerts_df.select("row_no", alert_id_column(), "alert")


def stream_alerts_expiring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute own-history alerts, expiring each key's state after a week of inactivity."""
    feed = _open_delivery_feed(spark, data_dir)
    output_dir = scratch_folder(spark, "expiring")
    alerts_df = hourly_alerts.evaluate_alerts_on_arrival(
        feed, output_dir, OWN_HISTORY_SCOPE, DELIVERIES_PER_WEEK
    )
    return alerts_df.select("row_no", "n", "alert")


def stream_history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the own-history stream's state after restarting it between input batches."""
    output_dir = scratch_folder(spark, "history")
    hourly_alerts.evaluate_alerts_on_arrival(
        _open_delivery_feed(spark, data_dir), output_dir, OWN_HISTORY_SCOPE
    )
    return hourly_alerts.read_state(spark, output_dir).select(
        *HISTORY_KEYS,
        *moments_to_columns(col("moments")),
        col("dt").alias("last_dt"),
        col("load_value").alias("last_load"),
    )


def meter_files_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts for the uploaded files with five jobs chained through their output files.

    The jobs publish messages, compute partial sums, merge them by hour and evaluate both alerts.
    """
    output_dir = scratch_folder(spark, "chain")
    publish_lines(spark, table_path(data_dir, "meter_lines"), output_dir)
    messages.partial_sums(
        message_feed(spark, f"{output_dir}/messages", raw=True), f"{output_dir}/sums"
    )
    merge_partial_sums(spark, f"{output_dir}/sums/partials", output_dir, raw=True)
    feed = hourly_feed(spark, f"{output_dir}/hourly", raw=True)
    own_alerts_df, peer_alerts_df = run_concurrently(
        spark,
        lambda: hourly_alerts.own_history_alerts(feed, f"{output_dir}/own"),
        lambda: hourly_alerts.peer_alerts(feed, f"{output_dir}/peer"),
    )
    return (
        own_alerts_df.selectExpr(
            *HOUSEHOLD_HOUR, "load_value AS avg_load", "alert AS own_alert"
        )
        .join(
            peer_alerts_df.selectExpr(*HOUSEHOLD_HOUR, "alert AS peer_alert"),
            list(HOUSEHOLD_HOUR),
        )
        .select(alert_id_column(), "avg_load", "own_alert", "peer_alert")
    )
