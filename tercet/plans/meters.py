"""Queries on the meter feeds: ingestion, gap filling and hourly load aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tercet.execution import spread
from tercet.jobs import meters as jobs
from tercet.operators import meter_hours, meter_records, meter_series
from tercet.operators.meter_hours import (
    HISTORY_KEYS,
    PEER_KEYS,
    get_latest_hours,
    get_latest_hours_partitioned,
)
from tercet.operators.meter_series import HOUSEHOLD_KEYS, HOUSEHOLD_HOUR
from tercet.sources.readers import read_table, table_path
from tercet.sources.scratch import materialize, scratch_folder
from tercet.sources.sinks import write_table
from tercet.streaming.backfill import compute_batch_ranges


def meter_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded line into a typed reading, or report why it was quarantined."""
    output_dir = scratch_folder(spark, "lines")
    lines_df = jobs.ingest_lines(spark, table_path(data_dir, "meter_lines"), output_dir)
    return lines_df.select(
        "file_name", "line_no", "status", *HOUSEHOLD_KEYS, "epoch_seconds", "load_value"
    )


def meter_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploaded lines as messages, emitting zeros where readings are not a minute apart."""
    output_dir = scratch_folder(spark, "publish")
    return jobs.publish_lines(spark, table_path(data_dir, "meter_lines"), output_dir)


def meter_publish_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per household, the readings zeroed by publishing and the effect on the mean."""
    lines_df = meter_records.parse_lines(
        spread(read_table(spark, data_dir, "meter_lines"))
    )
    valid_df = materialize(lines_df.filter("status = 'ok'").drop("line_text"), "lines")
    return meter_records.summarise_publishing_losses(
        meter_records.compute_message_runs(valid_df)
    )


def meter_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored readings and return the encoded messages."""
    output_dir = scratch_folder(spark, "encode")
    return jobs.publish_readings(
        spark, table_path(data_dir, "meter_readings"), output_dir
    )


def meter_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into typed columns, or report why it was quarantined."""
    output_dir = scratch_folder(spark, "decode")
    decoded_df = jobs.ingest_messages(
        spark, table_path(data_dir, "meter_messages"), output_dir
    )
    return decoded_df.select("message_id", "status", *HOUSEHOLD_HOUR, "load_value")


def meter_hourly_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the appended partial sums into hourly means and write them as CSV."""
    output_dir = scratch_folder(spark, "merge")
    return jobs.merge_partial_sums(
        spark, table_path(data_dir, "meter_partials"), output_dir
    )


def meter_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, non-minute-aligned, duplicate and late readings per household."""
    return meter_series.audit_feed(read_table(spark, data_dir, "meter_readings"))


def meter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's per-minute series, filling missing minutes with zero."""
    return meter_series.fill_gaps(read_table(spark, data_dir, "meter_readings"))


def meter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every meter outage with its duration and the loads before and after it."""
    return meter_series.find_outages(read_table(spark, data_dir, "meter_readings"))


def meter_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly consumption table, counting missing minutes as zero."""
    hourly_df = meter_series.compute_hourly_means(
        read_table(spark, data_dir, "meter_readings")
    )
    return write_table(hourly_df, f"{scratch_folder(spark, 'means')}/hourly")


def house_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per house and day, how many minutes are imputed and how that lowers the mean."""
    return meter_series.compute_daily_coverage(
        read_table(spark, data_dir, "meter_readings")
    )


def load_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and peak per-minute loads by house and hour of day."""
    return meter_series.estimate_load_quantiles(
        read_table(spark, data_dir, "meter_readings")
    )


def meter_hours_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the hourly table from the first batch of deliveries, then upsert later batches."""
    deliveries_path = table_path(data_dir, "meter_hours")
    output_dir = scratch_folder(spark, "upsert")
    batch_ranges = compute_batch_ranges(
        read_table(spark, data_dir, "meter_hours"), col("delivery"), deliveries_path
    )
    for first_delivery, last_delivery in batch_ranges or [(None, None)]:
        hourly_df = jobs.upsert_hours(
            spark, deliveries_path, output_dir, first_delivery, last_delivery
        )
    return hourly_df


def meter_gap_fill_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's hourly series, filling missing hours with zero."""
    return meter_hours.fill_missing_hours(read_table(spark, data_dir, "meter_hours"))


def household_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load mean, variance and standard deviation per household and hour of day."""
    hourly_df = get_latest_hours_partitioned(
        read_table(spark, data_dir, "meter_hours"), HISTORY_KEYS
    )
    profile_df = meter_hours.aggregate_load_moments(hourly_df, HISTORY_KEYS)
    return profile_df.selectExpr(
        *HISTORY_KEYS, "moments.*", "sqrt(moments.variance) AS sd"
    )


def peer_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load total, mean and standard deviation across households per date and hour."""
    hourly_df = get_latest_hours(read_table(spark, data_dir, "meter_hours"))
    stats_df = meter_hours.aggregate_load_moments(
        hourly_df, PEER_KEYS, F.sum("load_value").alias("total")
    )
    return stats_df.selectExpr(
        *PEER_KEYS, "moments.n", "total", "moments.mean", "sqrt(moments.variance) AS sd"
    )
