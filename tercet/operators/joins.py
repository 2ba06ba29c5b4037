"""Join helpers that broadcast tables known to be small and otherwise fall back to a shuffle join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from tercet.execution import get_shuffle_parallelism
from tercet.operators.skew import find_hot_keys

BROADCAST_BYTES_SETTING = "spark.tercet.broadcastBytes"
BROADCAST_BYTES = 64 << 20
MAX_PUSHDOWN_KEYS = 1000
MAX_SALTS = 1024


def fits_broadcast(df: DataFrame, size_bound: int | None = None) -> bool:
    """Return whether ``df`` is within the broadcast threshold.

    ``size_bound`` is an upper bound on its size in bytes. If omitted, ``df`` is scanned to
    estimate its size, so it should be materialized.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    if size_bound is None:
        size_bound = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bound <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `fits_broadcast` is true. ``df`` should be cheap to scan."""
    return broadcast(df) if fits_broadcast(df) else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``keys_df``, which should be materialized or cached.

    Small key sets are pushed down as a predicate so the Parquet scan can skip non-matching rows.
    """
    key_rows = keys_df.take(MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) <= MAX_PUSHDOWN_KEYS:
        return df.filter(col(key).isin([row[key] for row in key_rows]))
    return df.join(broadcast_if_small(keys_df), key, "left_semi")


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    size_bound: int | None = None,
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    The lookup table is broadcast if `fits_broadcast` is true. Otherwise both sides are shuffled:
    hot keys are salted with a hash of ``salt_cols`` and their lookup rows are replicated per salt.
    If given, ``proxy_df`` is used to detect hot keys; it should have the same keys as ``df`` and
    be cheaper to scan.
    """
    if fits_broadcast(lookup_df, size_bound):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    hot_keys = find_hot_keys(df if proxy_df is None else proxy_df, join_keys)
    if hot_keys is None:
        return df.join(lookup_df, list(join_keys), "left")
    n_salts = when(
        hot_keys.is_hot, min(get_shuffle_parallelism(df.sparkSession), MAX_SALTS)
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*salt_cols), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")
