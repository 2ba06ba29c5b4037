"""Queries that generate and summarise alerts from stored meter data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tercet.functions.moments import moments_to_columns
from tercet.jobs import meters as jobs
from tercet.operators import alerts
from tercet.operators.meter_hours import (
    HISTORY_KEYS,
    get_latest_hours,
    get_latest_hours_partitioned,
)
from tercet.operators.meter_series import HOUSEHOLD_KEYS, HOUSEHOLD_HOUR
from tercet.sources.readers import read_table, table_path
from tercet.sources.scratch import scratch_folder

LOAD_COLUMNS = (*HOUSEHOLD_HOUR, "load_value")


def _read_current_hours(
    spark: SparkSession, data_dir: str, by: Sequence[str] = HISTORY_KEYS
) -> DataFrame:
    return get_latest_hours_partitioned(read_table(spark, data_dir, "meter_hours"), by)


def meter_alerts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means from raw readings, with own-history and running peer alerts."""
    output_dir = scratch_folder(spark, "alerts")
    alerts_df = jobs.alerts_from_readings(
        spark, table_path(data_dir, "meter_readings"), output_dir
    )
    return alerts_df.select(
        alerts.alert_id_column(), "avg_load", "own_alert", "peer_alert"
    )


def alert_own_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected hourly load with its household's history statistics and alert flag."""
    return alerts.with_own_history(_read_current_hours(spark, data_dir)).select(
        *LOAD_COLUMNS,
        *moments_to_columns(col("history")),
        alerts.outlier_flag("history").alias("alert"),
    )


def alert_own_history_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high outliers against each household's history, with the threshold exceeded."""
    high_outliers = alerts.with_own_history(
        _read_current_hours(spark, data_dir)
    ).filter(alerts.high_outlier_flag("history") == 1)
    threshold = expr("history.mean + sqrt(history.variance) AS threshold")
    return high_outliers.select(alerts.alert_id_column(), "load_value", threshold)


def alert_peer_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected hourly loads with alerts and running peer statistics in household order."""
    raw_hours = read_table(spark, data_dir, "meter_hours")
    groups = alerts.peer_groups(raw_hours)
    return alerts.with_running_peers(
        get_latest_hours(groups.together(raw_hours)), groups
    ).select(
        *LOAD_COLUMNS,
        *moments_to_columns(col("peers")),
        alerts.outlier_flag("peers").alias("alert"),
    )


def alert_peer_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected hourly loads with alerts and statistics over all households in that hour."""
    raw_hours = read_table(spark, data_dir, "meter_hours")
    latest_hours = get_latest_hours(raw_hours)
    return alerts.with_all_peers(latest_hours, latest_hours, like=raw_hours).select(
        *LOAD_COLUMNS,
        *moments_to_columns(col("peers")),
        alerts.high_outlier_flag("peers").alias("alert"),
        alerts.outlier_flag("peers").alias("alert_two_sided"),
    )


def alert_new_days_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return the stored history summaries with the latest day's alerts."""
    output_dir = scratch_folder(spark, "nightly")
    summaries = jobs.judge_day(spark, table_path(data_dir, "meter_hours"), output_dir)
    return summaries.select(
        *HISTORY_KEYS, "last_dt", *moments_to_columns(col("moments")), "alert"
    )


def alert_house_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count own-history alerts, peer alerts and their overlap per house and day."""
    return alerts.house_daily_summary(read_table(spark, data_dir, "meter_hours"))


def alert_top_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 households per day by own-history alert count."""
    return alerts.top_households(
        _read_current_hours(spark, data_dir, by=HOUSEHOLD_KEYS)
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a household's consecutive alert hours into episodes, to notify once per incident."""
    return alerts.find_alert_episodes(read_table(spark, data_dir, "meter_hours"))


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find own-history alerts to raise or retract after applying late and corrected data."""
    return alerts.find_revised_alerts(read_table(spark, data_dir, "meter_hours"))
