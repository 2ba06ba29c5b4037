"""Mergeable summary statistics and the standard deviation threshold for alerts.

*Moments* are a ``struct<n, mean, variance>`` using population variance. They summarise a history
of any length and can be merged without the catastrophic cancellation of a sum-of-squares approach.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

MOMENTS_TYPE = "struct<n bigint, mean double, variance double>"

# Relative and absolute tolerance added to the standard deviation threshold, so that
# floating-point error never triggers an alert.
TOLERANCE = 1e-9


def _moments_struct(n: Column, mean: Column, variance: Column) -> Column:
    return struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))


def aggregate_moments(value: Column) -> Column:
    """Aggregate values into moments. Constant input gives an exact mean and zero variance."""
    low, high = F.min(value), F.max(value)
    mean = greatest(low, least(avg(value), high))
    return _moments_struct(
        count(value), mean, when(low == high, 0.0).otherwise(var_pop(value))
    )


def window_moments(value: Column, window: WindowSpec) -> Column:
    return _moments_struct(
        *(agg_fn(value).over(window) for agg_fn in (count, avg, var_pop))
    )


def correct_constant_mean(moments: Column, observed_value: Column) -> Column:
    """Replace the mean with an observed value if the variance is zero, removing rounding error."""
    mean = coalesce(when(moments["variance"] == 0, observed_value), moments["mean"])
    return _moments_struct(moments["n"], mean, moments["variance"])


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two samples, ignoring a null or empty side."""
    n = left["n"] + right["n"]
    left_weight = try_divide(left["n"], n)
    right_weight = try_divide(right["n"], n)
    delta = right["mean"] - left["mean"]
    variance = (
        left_weight * left["variance"]
        + right_weight * right["variance"]
        + left_weight * right_weight * delta * delta
    )
    merged = _moments_struct(n, left["mean"] + delta * right_weight, variance)
    return when(left["n"] > 0, when(right["n"] > 0, merged).otherwise(left)).otherwise(
        right
    )


def merge_all_moments(summaries: Column) -> Column:
    """Merge an array of moments into a single summary."""
    return aggregate(summaries, lit(None).cast(MOMENTS_TYPE), merge_moments)


def moments_to_columns(moments: Column) -> list[Column]:
    """Expand moments into ``n``, ``mean`` and ``sd`` columns."""
    sd = sqrt(moments["variance"])
    return [moments["n"].alias("n"), moments["mean"].alias("mean"), sd.alias("sd")]


def exceeds_stddev(deviation: Column, moments: Column) -> Column:
    return deviation > sqrt(moments["variance"]) * (1 + TOLERANCE) + TOLERANCE


def alert_flag(value: Column, moments: Column, *, two_sided: bool) -> Column:
    """Return 1 if a value in the sample is over one standard deviation above the mean, else 0.

    With ``two_sided``, deviations below the mean also count. At least three observations are
    required, because both values in a sample of two are exactly one standard deviation away.
    """
    deviation = value - moments["mean"]
    is_outlier = exceeds_stddev(F.abs(deviation) if two_sided else deviation, moments)
    return when((moments["n"] >= 3) & is_outlier, 1).otherwise(0)
