"""Test that skew handling spreads hot keys across partitions without changing results."""

import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tercet.operators.joins import skew_aware_left_join, filter_by_keys
from tercet.operators.labels import with_tag_index
from tercet.operators.meter_series import fill_gaps
from tercet.operators.ordered import OrderedGroups
from tercet.operators.ranges import explode_range
from tercet.operators.skew import together
from tercet.sources.schemas import METER_READINGS
from tests.support import create_df, get_executed_plan, settings, collect_tuples


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    return spark.range(400_000).selectExpr(
        "if(id % 10 < 8, -1, id % 997) AS key", "id AS place"
    )


def test_skewed_group_is_spread_across_partitions(spark):
    df = make_skewed_df(spark)
    numbered_df = OrderedGroups.of(df, ["key"], ["place"]).with_position(df, "position")
    assert max_partition_fraction(numbered_df.filter("position >= 0")) < 0.6
    assert numbered_df.filter(
        "key = -1 AND position != place DIV 10 * 8 + place % 10"
    ).isEmpty()


def test_unskewed_groups_use_plain_window(spark):
    df = spark.range(400_000).selectExpr("id % 997 AS key", "id AS place")
    plan = get_executed_plan(
        OrderedGroups.of(df, ["key"], ["place"]).with_position(df, "position")
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_repartition_by_key_is_skipped_for_skewed_data(spark):
    df = make_skewed_df(spark)
    assert "Exchange" not in get_executed_plan(together(df, ["key"]))
    assert "Exchange hashpartitioning(key" in get_executed_plan(
        together(df.filter("key >= 0"), ["key"])
    )


def test_block_windows_match_sequential_reference(spark, as_if_huge):
    rng = random.Random(3)
    values = [None, *map(float, range(-50, 50))]
    rows = [
        (
            rng.choice(["hot", "hot", "warm", None, f"k{i % 9}"]),
            f"é{i}",
            rng.choice(values),
        )
        for i in range(900)
    ] + [("hot", None, 7.0)]
    df = create_df(spark, rows, "key string, place string, x double")
    groups = OrderedGroups.of(df, ["key"], ["place"])
    x = col("x")
    assert groups.cuts.count > 4
    df = groups.with_neighbours(
        groups.with_position(df, "position"), "around", ["place"]
    )
    df = groups.with_running_max(df, "peak", x, include_own=False)
    actual = {
        (r.key, r.place): r
        for r in groups.with_running_moments(df, "so_far", x).collect()
    }

    rows_by_key = defaultdict(list)
    for key, sort_key, value in sorted(rows, key=lambda row: row[1] or ""):
        rows_by_key[key].append((sort_key, value))
    assert len(actual) == len(rows)
    for key, group in rows_by_key.items():
        sort_keys = [None, *((sort_key,) for sort_key, _ in group), None]
        seen = []
        for position, (sort_key, value) in enumerate(group):
            row = actual[key, sort_key]
            assert row.position == position and row.peak == max(seen, default=None)
            assert row.around == (
                position,
                sort_keys[position],
                sort_keys[position + 2],
            )
            seen += [] if value is None else [value]
            if seen:
                expected = len(seen), statistics.fmean(seen), statistics.pvariance(seen)
                assert tuple(row.so_far) == pytest.approx(expected, abs=1e-9)


def test_large_lookup_join_salts_hot_key(spark, as_if_huge):
    lookup_df = spark.range(-1, 500).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = skew_aware_left_join(
        make_skewed_df(spark), lookup_df, ["key"], ["place"]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert max_partition_fraction(joined_df.filter("hash(place, doubled) != 0")) < 0.6
    assert (
        joined_df.filter("doubled <=> if(key < 500, key * 2, NULL)").count() == 400_000
    )


def test_small_lookup_is_broadcast(spark):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS doubled")
    assert "BroadcastHashJoin" in get_executed_plan(
        skew_aware_left_join(make_skewed_df(spark), lookup_df, ["key"], ["place"])
    )


@pytest.mark.parametrize(
    "keys, strategy", [(0, "Range|Scan"), (50, "INSET"), (5000, "Broadcast")]
)
def test_filter_by_keys_selects_strategy_by_key_count(spark, keys, strategy):
    filtered_df = filter_by_keys(spark.range(0, 20_000, 2), spark.range(keys), "id")
    assert (
        re.search(strategy, get_executed_plan(filtered_df))
        and filtered_df.count() == keys // 2
    )


def test_fill_gaps_spreads_long_gap_across_partitions(spark):
    endpoints_df = create_df(
        spark, [(1, 7, 1, 0, 1.0), (2, 7, 1, 60 * 500_000, 2.0)], METER_READINGS
    )
    assert max_partition_fraction(fill_gaps(endpoints_df)) < 0.4
    assert collect_tuples(
        fill_gaps(endpoints_df).selectExpr("count(*)", "sum(load_value)")
    ) == [(500_001, 3.0)]


def test_explode_range_emits_each_value_of_long_range_once(spark):
    exploded_df = explode_range(spark.range(1), "n", lit(-5), lit(100_000))
    summary_df = exploded_df.selectExpr(
        "min(n)", "max(n)", "count(*)", "count(DISTINCT n)"
    )
    assert collect_tuples(summary_df) == [(-5, 100_000, 100_006, 100_006)]


@pytest.mark.usefixtures("as_if_huge")
def test_high_cardinality_tags_are_indexed_across_partitions(spark):
    counts = [(None, 1), *((f"tag {n}", max(1, n % 7 - 3)) for n in range(5000))]
    indexed_df = with_tag_index(create_df(spark, counts, "tag string, n bigint"), "n")
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0] or ""))
    assert set(collect_tuples(indexed_df)) == {
        (tag, idx, n) for idx, (tag, n) in enumerate(sorted_counts)
    }
    assert max_partition_fraction(indexed_df.filter("tag_index >= 0")) < 0.6
