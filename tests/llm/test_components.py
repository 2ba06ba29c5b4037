import random
from collections import Counter
from itertools import chain, combinations, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tercet.llm.components import (
    EDGES_SCHEMA,
    EDGES_PER_TASK_SETTING,
    connected_components,
)
from tercet.llm.tiles import assign_tiles, compare_in_tiles
from tercet.sources.scratch import scratch_tables
from tests.llm.support import reference_connected_components
from tests.support import create_df, settings, collect_tuples


@pytest.mark.parametrize("links_per_task", ["300", "100000"])
def test_connected_components_match_reference_for_any_task_count(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:]),
        *((9999, n) for n in range(1000, 1400)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    with settings(spark, {EDGES_PER_TASK_SETTING: links_per_task}):
        with scratch_tables(spark, "test") as store:
            actual = collect_tuples(
                connected_components(create_df(spark, edges, EDGES_SCHEMA), store)
            )
    expected = reference_connected_components(chain(*edges), edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_pairs_are_compared_exactly_once_in_bounded_tiles(spark):
    rows = [("large", n % 3 > 0, n) for n in range(120)]
    rows += [("small", n > 201, n) for n in range(200, 205)] + [("guests", True, 300)]
    members_df = create_df(spark, rows, "group string, is_guest boolean, member bigint")

    def generate_pairs(left, right):
        left_ids = left["member"].to_pylist()
        right_ids = right["member"].to_pylist()
        assert len(left_ids) <= 25
        pairs = (
            combinations(left_ids, 2) if left is right else product(left_ids, right_ids)
        )
        return pa.table({"pair": pa.array(map(sorted, pairs), pa.list_(pa.int64()))})

    with scratch_tables(spark, "test") as store:
        tiled_df = assign_tiles(members_df, "member", lit(0.1), store)
        compared_pairs = compare_in_tiles(
            tiled_df, generate_pairs, "pair array<bigint>"
        ).collect()
    pair_counts = Counter(tuple(row.pair) for row in compared_pairs)
    for pair in combinations(rows, 2):
        groups, guest_flags, ids = zip(*pair)
        if "small" not in groups or not all(guest_flags):
            assert pair_counts[ids] == (groups[0] == groups[1] and not all(guest_flags))
