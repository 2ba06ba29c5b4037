"""Incremental summaries of an hourly table's older rows, so batches avoid a full history scan.

For each hour of day, the summaries cover all dates before the cutoff ``until``, which lags the
stream by a few days. They are rebuilt only when a late message falls before that cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tercet.functions.moments import MOMENTS_TYPE, merge_moments
from tercet.operators.meter_hours import (
    HISTORY_KEYS,
    row_epoch_hour,
    aggregate_load_moments,
)
from tercet.sources.partitioned_table import PartitionedTable

# Each hour of day has an extra metadata row, with null household keys, that stores ``until``.
SUMMARIES_SCHEMA = f"house_id bigint, household_id bigint, hr int, moments {MOMENTS_TYPE}, until bigint"
TRAILING_HOURS = 3 * 24

# Maps an hour of day to an epoch hour. Not every hour of day needs an entry.
Bounds = dict[int, int]


def lookup_hour_bound(bounds: Bounds) -> Column:
    """Return the bound for a row's ``hr``, or null if there is none."""
    bounds_sql = ", ".join(f"bigint({bounds.get(hr, 'NULL')})" for hr in range(24))
    return expr(f"array({bounds_sql})[hr]")


def compute_moments_before(hours_df: DataFrame, bounds: Bounds, path: str) -> DataFrame:
    """Compute each history's ``moments`` over the rows before the bound for its hour of day.

    Rows of ``hours_df`` before these bounds must not change until the next call. The summaries at
    ``path`` are updated to trail the bounds; this update is idempotent.
    """
    if hours_df.isEmpty():
        return aggregate_load_moments(hours_df, HISTORY_KEYS)
    spark = hours_df.sparkSession
    table = PartitionedTable(spark, path, SUMMARIES_SCHEMA, ["hr"])
    table.finish()
    stored_cutoffs = dict(
        table.read().filter("until IS NOT NULL").select("hr", "until").collect()
    )
    valid_cutoffs = {
        hr: cutoff
        for hr, cutoff in stored_cutoffs.items()
        if hr in bounds and cutoff <= bounds[hr]
    }
    target_cutoffs = {hr: bound - TRAILING_HOURS for hr, bound in bounds.items()}
    new_cutoffs = {
        hr: cutoff
        for hr, cutoff in target_cutoffs.items()
        if hr not in valid_cutoffs or valid_cutoffs[hr] < cutoff
    }

    def refresh_summaries(summaries_df: DataFrame) -> DataFrame:
        cutoffs_df = (
            spark.range(24)
            .selectExpr("int(id) AS hr")
            .withColumn("until", lookup_hour_bound(new_cutoffs))
        )
        extended_df = _extend_summaries(
            summaries_df, valid_cutoffs, hours_df, new_cutoffs
        )
        return extended_df.unionByName(cutoffs_df.dropna(), allowMissingColumns=True)

    if new_cutoffs:
        table.revise(refresh_summaries)
    return _extend_summaries(
        table.read(), valid_cutoffs | new_cutoffs, hours_df, bounds
    )


def _extend_summaries(
    summaries_df: DataFrame, cutoffs: Bounds, hours_df: DataFrame, bounds: Bounds
) -> DataFrame:
    """Compute moments up to ``bounds`` by merging the summaries at ``cutoffs`` with later rows."""
    reusable_df = summaries_df.filter("until IS NULL").filter(
        col("hr").isin(set(cutoffs) & set(bounds))
    )
    is_new = coalesce(row_epoch_hour() >= lookup_hour_bound(cutoffs), lit(True))
    new_moments_df = aggregate_load_moments(
        hours_df.filter(is_new & (row_epoch_hour() < lookup_hour_bound(bounds))),
        HISTORY_KEYS,
    )
    joined_df = reusable_df.join(
        new_moments_df.withColumnRenamed("moments", "since"), list(HISTORY_KEYS), "full"
    )
    return joined_df.select(
        *HISTORY_KEYS, merge_moments(col("moments"), col("since")).alias("moments")
    )
