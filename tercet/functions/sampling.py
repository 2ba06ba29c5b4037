"""Deterministic sampling by key hash, stable across retries and file layouts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

SEED = 100
TRAIN, TEST = "train", "test"


def random_fold(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Hash the key columns to a uniformly distributed fold from 0 to ``num_folds - 1``."""
    return pmod(xxhash64(lit(seed), *keys), num_folds).cast("int")


def random_split_label(
    keys: Sequence[str], train_ratio: float, seed: int = SEED
) -> Column:
    """Return ``'train'`` with probability ``train_ratio``, otherwise ``'test'``."""
    buckets = 1_000_000
    return when(
        random_fold(keys, buckets, seed) < train_ratio * buckets, TRAIN
    ).otherwise(TEST)
