"""Approximate aggregates with fixed memory usage and a small, known error."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

# 2**14 registers take 8 KiB and give a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def estimate_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values using a HyperLogLog sketch."""
    return hll_sketch_estimate(hll_sketch_agg(value, HLL_PRECISION_BITS))
