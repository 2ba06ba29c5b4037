"""Time series operators for minute readings: deduplication, gaps, hourly means and data quality.

Windows over a household's readings are split into blocks when the household is a hot key. All
other windows run on hourly or daily aggregates, so a household has at most 8,784 rows per year
regardless of its input volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    sequence,
    when,
)

from tercet.functions.clock import (
    date_and_hour_columns,
    epoch_hour_to_date,
    epoch_hour,
    hour_of_day,
    epoch_minute,
)
from tercet.operators.ordered import OrderedGroups
from tercet.operators.ranges import explode_range
from tercet.operators.skew import together

HOUSEHOLD_KEYS = ("house_id", "household_id")
HOUSEHOLD_HOUR = (*HOUSEHOLD_KEYS, "dt", "hr")

HOUR, DAY = 60, 24 * 60
BITMAP_STEPS = 60
BITMAP_WIDTH = 64
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def is_finite(value: Column) -> Column:
    """Return false for null, infinities and NaN, which Spark orders above infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def is_valid_reading() -> Column:
    """Check that a reading has non-null household keys, a timestamp and a finite load."""
    required_not_null = "house_id IS NOT NULL AND household_id IS NOT NULL AND epoch_seconds IS NOT NULL"
    return expr(required_not_null) & is_finite(col("load_value"))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Filter to valid readings and add the epoch ``minute``."""
    minute = epoch_minute(col("epoch_seconds"))
    return readings.filter(is_valid_reading()).withColumn("minute", minute)


def _deduplicate_minute_loads(valid_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by household and minute, keeping the load of the first reading to arrive."""
    first_load = min_by("load_value", "reading_no").alias("load_value")
    return valid_df.groupBy(*HOUSEHOLD_KEYS, *extra_keys, "minute").agg(first_load)


def to_observed_rows(loads: DataFrame) -> DataFrame:
    """Project observed minute loads to the gap-filled series schema."""
    return loads.selectExpr(
        *HOUSEHOLD_KEYS, "minute * 60 epoch_seconds", "load_value", "false imputed"
    )


def to_imputed_rows(missing_minutes: DataFrame) -> DataFrame:
    """Project missing minutes to the gap-filled series schema, imputing a zero load."""
    zero_filled_df = to_observed_rows(
        missing_minutes.withColumn("load_value", lit(0.0))
    )
    return zero_filled_df.withColumn("imputed", lit(True))


def _assign_periods(df: DataFrame, step_col: str, period_length: int) -> DataFrame:
    """Add ``seen``, the index of the period of ``period_length`` steps that contains each row."""
    return df.withColumn("seen", floor(col(step_col) / period_length))


def _aggregate_periods(
    df: DataFrame, step_col: str, period_length: int, aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate `_assign_periods` output for every period from a household's first to its last.

    The ``aggs`` columns are 0 for empty periods. ``first`` and ``last`` bound the steps of the
    ``period`` that fall within the household's series. Long outages are distributed across tasks.
    """
    observed_period = col("seen")
    period_window = Window.partitionBy(*HOUSEHOLD_KEYS).orderBy(observed_period)
    observed_df = (
        df.groupBy(*HOUSEHOLD_KEYS, observed_period)
        .agg(
            F.min(step_col).alias("first"),
            F.max(step_col).alias("last"),
            *(agg_expr.alias(name) for name, agg_expr in aggs.items()),
        )
        .withColumns(
            {
                "previous": lag(observed_period).over(period_window),
                "next": lead(observed_period).over(period_window),
            }
        )
    )
    period = col("period")
    is_first = col("previous").isNull() & (period == observed_period)
    is_last = col("next").isNull()
    range_end = coalesce(col("next") - 1, observed_period)
    periods = explode_range(
        observed_df,
        "period",
        observed_period,
        range_end,
        scatter=True,
        chunk_size=BITMAP_WIDTH,
    )
    return periods.select(
        *HOUSEHOLD_KEYS,
        period,
        when(is_first, col("first")).otherwise(period * period_length).alias("first"),
        when(is_last, col("last"))
        .otherwise((period + 1) * period_length - 1)
        .alias("last"),
        *(
            when(period == observed_period, col(name)).otherwise(0).alias(name)
            for name in aggs
        ),
    )


def _aggregate_period_loads(readings: DataFrame, period_length: int) -> DataFrame:
    """Compute load sum, observed minutes and total minutes per period, without imputing rows."""
    aggs = {"n_real": count("*"), "load_sum": F.sum("load_value")}
    valid_df = _assign_periods(filter_valid_readings(readings), "minute", period_length)
    minute_loads = _deduplicate_minute_loads(
        together(valid_df, [*HOUSEHOLD_KEYS, "seen"]), "seen"
    )
    periods = _aggregate_periods(minute_loads, "minute", period_length, aggs)
    return periods.withColumn("n_minutes", expr("last - first + 1"))


def _bitmap_agg(step_col: str) -> Column:
    """Aggregate a 60-step period into a bitmap with one bit set per observed step."""
    return expr(f"bit_or(shiftleft(1L, int(pmod({step_col}, {BITMAP_STEPS}))))")


def find_missing_steps(df: DataFrame, step_col: str) -> DataFrame:
    """Find the integers missing from ``step_col`` between each household's minimum and maximum.

    Gaps are detected from bitmaps to avoid shuffling or sorting the input rows.
    """
    with_periods_df = _assign_periods(df, step_col, BITMAP_STEPS)
    return (
        _aggregate_periods(
            with_periods_df, step_col, BITMAP_STEPS, {"bitmap": _bitmap_agg(step_col)}
        )
        .filter("bit_count(bitmap) <= last - first")
        .withColumn(step_col, explode(sequence("first", "last")))
        .filter(f"bit_get(bitmap, int(pmod({step_col}, {BITMAP_STEPS}))) = 0")
        .select(*HOUSEHOLD_KEYS, step_col)
    )


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Return every minute from each household's first reading to its last, zero-filling gaps."""
    valid_df = filter_valid_readings(readings)
    missing_minutes = find_missing_steps(valid_df, "minute")
    return to_observed_rows(_deduplicate_minute_loads(valid_df)).unionByName(
        to_imputed_rows(missing_minutes)
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find each run of missing minutes, with its bounds, length and the loads before and after."""
    valid_df = filter_valid_readings(readings)
    household_groups = OrderedGroups.of(
        valid_df, HOUSEHOLD_KEYS, ["minute", "reading_no"]
    )
    # The max of this struct is the latest minute's first reading, so no deduplication is needed.
    reading_struct = expr("struct(minute, ~reading_no AS earliness, load_value)")
    return (
        household_groups.with_running_max(
            valid_df, "previous", reading_struct, include_own=False
        )
        .filter("minute > previous.minute + 1")
        .selectExpr(
            *HOUSEHOLD_KEYS,
            "(previous.minute + 1) * 60 AS gap_start",
            "(minute - 1) * 60 AS gap_end",
            "minute - previous.minute - 1 AS n_minutes",
            "previous.load_value AS load_before",
            "load_value AS load_after",
        )
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the mean load per household and hour, treating missing minutes as zero."""
    return _aggregate_period_loads(readings, HOUR).select(
        *HOUSEHOLD_KEYS,
        *date_and_hour_columns(col("period")),
        "n_minutes",
        expr("n_minutes - n_real AS n_imputed"),
        "load_sum",
        expr("load_sum / n_minutes AS avg_load"),
    )


def compute_daily_coverage(readings: DataFrame) -> DataFrame:
    """Compute imputed minutes and the mean load with and without them, per house and day."""
    return (
        _aggregate_period_loads(readings, DAY)
        .groupBy("house_id", epoch_hour_to_date(col("period") * 24).alias("dt"))
        .agg(
            expr("count(*) AS n_households"),
            expr("sum(n_real) AS n_real"),
            expr("sum(n_minutes - n_real) AS n_imputed"),
            expr("sum(load_sum) / sum(n_minutes) AS avg_filled"),
            expr("try_divide(sum(load_sum), sum(n_real)) AS avg_real"),
        )
    )


def audit_feed(readings: DataFrame) -> DataFrame:
    """Count total, valid, non-minute-aligned, duplicate and late readings per household."""
    valid_df = filter_valid_readings(readings)
    arrival_groups = OrderedGroups.of(valid_df, HOUSEHOLD_KEYS, ["reading_no"])
    period_counts = (
        arrival_groups.with_running_max(
            valid_df, "latest", col("minute"), include_own=False
        )
        .groupBy(*HOUSEHOLD_KEYS, floor(col("minute") / BITMAP_STEPS).alias("period"))
        .agg(
            count("*").alias("n_rows"),
            count("*").alias("n_usable"),
            expr("count_if(epoch_seconds % 60 != 0) AS n_off_minute"),
            (count("*") - bit_count(_bitmap_agg("minute"))).alias("n_repeats"),
            expr("count_if(minute < latest) AS n_late"),
        )
    )
    invalid_df = readings.filter(~is_valid_reading()).select(
        *HOUSEHOLD_KEYS, lit(1).alias("n_rows")
    )
    count_cols = ["n_rows", "n_usable", "n_off_minute", "n_repeats", "n_late"]
    return (
        period_counts.unionByName(invalid_df, allowMissingColumns=True)
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )


def estimate_load_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate load quantiles per house and hour of day, with rank error up to ``n / accuracy``."""
    hr = hour_of_day(epoch_hour(col("epoch_seconds"))).alias("hr")
    estimates = percentile_approx("load_value", list(QUANTILES.values()), accuracy)
    return (
        readings.filter(is_valid_reading())
        .groupBy("house_id", hr)
        .agg(
            count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
