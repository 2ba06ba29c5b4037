"""Partition pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tercet.execution import get_shuffle_parallelism
from tercet.sources.scratch import Store

LARGE_GROUP_BLOCKS = 4
SAMPLING_ROUNDS = 2


def assign_tiles(
    members: DataFrame, id_col: str, weight: Column, store: Store
) -> DataFrame:
    """Replicate each row (``group``, ``is_guest``, ``id_col``) to every tile that needs it.

    Each pair in a group is compared in exactly one tile, unless both rows are replicas
    (``is_guest``). Primary and replica rows are hashed into separate blocks, each with a total
    ``weight`` of about 1. A tile consists of one or two blocks, and a small group is a single tile.
    """
    is_replica = col("is_guest")
    block = col("block")
    partner = col("partner")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)))

    replica_blocks = when(F.sum(weight) > 1, count_blocks(is_replica)).otherwise(0)
    group_sizes = members.groupBy("group").agg(
        count_blocks(~is_replica).alias("own"), replica_blocks.alias("more")
    )
    n_primary = col("own")
    n_replica = col("more")
    id_hash = xxhash64(id_col)
    block_id = when(
        is_replica & (n_replica > 0), n_primary + pmod(id_hash, n_replica)
    ).otherwise(pmod(id_hash, n_primary))
    partners = sequence(
        lit(0), when(block < n_primary, n_primary + n_replica).otherwise(n_primary) - 1
    )
    return (
        members.join(store(group_sizes.filter(n_primary > 0)), "group")
        .withColumn("block", block_id)
        .withColumn("partner", explode(partners))
        .withColumns({"low": least(block, partner), "high": greatest(block, partner)})
        .select(*members.columns, "block", "low", "high")
    )


def assign_random_tiles(
    members: DataFrame, id_col: str, weight: Column, store: Store
) -> DataFrame:
    """Assign rows to single-block tiles, each a random sample of its group, replicas included.

    Applies only to groups whose primary rows fill more than `LARGE_GROUP_BLOCKS` blocks, since
    `assign_tiles` is quadratic in that count. Each such group is hashed into blocks
    `SAMPLING_ROUNDS` times so that its blocks overlap.
    """
    primary_weight = F.sum(when(~col("is_guest"), weight))
    n_blocks = ceil(F.sum(weight))
    group_sizes = members.groupBy("group").agg(
        primary_weight.alias("own"), n_blocks.alias("blocks")
    )
    block = col("deal") * col("blocks") + pmod(xxhash64(id_col, "deal"), "blocks")
    return (
        members.join(
            store(group_sizes.filter(col("own") > LARGE_GROUP_BLOCKS)), "group"
        )
        .withColumn("deal", explode(lit(list(range(SAMPLING_ROUNDS)))))
        .select(
            *members.columns,
            block.alias("block"),
            block.alias("low"),
            block.alias("high")
        )
    )


def compare_in_tiles(
    tiled: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``compare`` on each tile's two blocks. A single-block tile is compared with itself."""

    def compare_blocks(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        is_low = pc.equal(tile["block"], tile["low"])
        return compare(tile.filter(is_low), tile.filter(pc.invert(is_low)))

    tile_keys = ("group", "low", "high")
    partitioned = tiled.repartition(
        get_shuffle_parallelism(tiled.sparkSession), *tile_keys
    )
    return partitioned.groupBy(*tile_keys).applyInArrow(compare_blocks, schema)
