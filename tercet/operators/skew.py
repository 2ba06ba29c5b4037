"""Detect hot keys that have too many rows for one task. Sampling never affects query results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, xxhash64

from tercet.execution import get_shuffle_parallelism

MIN_BLOCK_ROWS_SETTING = "spark.tercet.minBlockRows"
MIN_BLOCK_ROWS = 16_384
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 8192
SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True, eq=False)
class HotKeys:
    """``is_hot`` matches rows whose key would fill at least two blocks of ``block_rows`` rows."""

    is_hot: Column
    block_rows: float


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a separate task."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find up to MAX_BLOCKS / 2 hot keys by sampling, or return None if there are none."""
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    min_block_rows = get_min_block_rows(spark)
    sample_fraction = min(1.0, SAMPLES_PER_BLOCK / min_block_rows)
    num_blocks = min(BLOCKS_PER_TASK * get_shuffle_parallelism(spark), MAX_BLOCKS)
    estimated_counts = dict(
        df.select(key_hash.alias("key"))
        .sample(sample_fraction, seed=1)
        .rollup("key")
        .agg(expr(f"count(*) / {sample_fraction}D AS size"))
        .orderBy(desc("size"))
        .limit(num_blocks // 2 + 1)
        .filter(f"size >= {2 * min_block_rows}")
        .collect()
    )
    block_rows = max(min_block_rows, estimated_counts.pop(None, 0) / num_blocks)
    hot_hashes = sorted(
        hash_value
        for hash_value, count in estimated_counts.items()
        if count >= 2 * block_rows
    )
    return HotKeys(key_hash.isin(hot_hashes), block_rows) if hot_hashes else None


def together(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so downstream aggregations and windows on them share one shuffle.

    If any key is hot, skip repartitioning so each step partially aggregates before its own shuffle.
    """
    return df if find_hot_keys(df, keys) else df.repartition(*keys)
