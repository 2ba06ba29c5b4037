"""Deduplication, gap filling and statistics for the hourly load table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from tercet.functions.clock import date_and_hour_columns, to_epoch_hour
from tercet.functions.moments import aggregate_moments
from tercet.operators.meter_series import (
    HOUSEHOLD_KEYS,
    HOUSEHOLD_HOUR,
    is_finite,
    find_missing_steps,
)
from tercet.operators.skew import together

# A load is compared with its household's history at the same hour of day, or with its peers.
HISTORY_KEYS = (*HOUSEHOLD_KEYS, "hr")
PEER_KEYS = ("dt", "hr")


def row_epoch_hour() -> Column:
    """Return the epoch hour for a row's ``dt`` and ``hr``."""
    return to_epoch_hour(col("dt"), col("hr"))


def is_valid_hour() -> Column:
    """Check that the household-hour keys are non-null, ``hr`` is in 0-23 and the load is finite."""
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in HOUSEHOLD_HOUR)
    return expr(f"{keys_not_null} AND hr >= 0 AND hr <= 23") & is_finite(
        col("load_value")
    )


def filter_valid_hours(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(is_valid_hour())


def get_latest_hours(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by household-hour, keeping the valid version with the highest ``row_no``."""
    return (
        filter_valid_hours(deliveries)
        .groupBy(*HOUSEHOLD_HOUR)
        .agg(
            max_by("load_value", "row_no").alias("load_value"),
            F.max("row_no").alias("row_no"),
            max_by("delivery", "row_no").alias("delivery"),
        )
    )


def get_latest_hours_partitioned(
    deliveries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `get_latest_hours` partitioned by ``keys``, so later per-key operations avoid a shuffle."""
    return get_latest_hours(together(filter_valid_hours(deliveries), keys))


def aggregate_load_moments(
    hours: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the load ``moments`` per key, along with any ``extra_aggs``."""
    return hours.groupBy(*keys).agg(
        aggregate_moments(col("load_value")).alias("moments"), *extra_aggs
    )


def fill_missing_hours(deliveries: DataFrame) -> DataFrame:
    """Return `get_latest_hours`, zero-filling gaps between each household's first and last hour."""
    valid_hours = filter_valid_hours(deliveries).withColumn("hour", row_epoch_hour())
    missing = find_missing_steps(valid_hours, "hour").select(
        *HOUSEHOLD_KEYS, *date_and_hour_columns(col("hour"))
    )
    observed = get_latest_hours(deliveries).selectExpr(
        *HOUSEHOLD_HOUR, "load_value", "false AS imputed"
    )
    return observed.unionByName(
        missing.selectExpr("*", "0D AS load_value", "true AS imputed")
    )
