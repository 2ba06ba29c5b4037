import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tercet.llm import queries, queries_sql
from tercet.llm.embedding_dedup import embedding_duplicates
from tercet.llm.subspaces import find_cells_within_distance, compute_grid_boundaries
from tests.llm.support import (
    reference_connected_components,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples


def create_embeddings_df(spark, rows):
    df = create_df(spark, rows, "vec_id bigint, embedding array<float>")
    return with_clashing_columns(df.repartition(3))


def expected_rows(rows):
    unit_vectors = {}
    for index, (vec_id, values) in enumerate(rows):
        vector = np.array(values or [], np.float32).astype(np.float64)
        if vec_id is not None and np.isfinite(vector).all() and vector.any():
            unit_vectors[index] = vector / np.linalg.norm(vector)
    pairs = [
        (left, right)
        for (left, a), (right, b) in itertools.combinations(unit_vectors.items(), 2)
        if len(a) == len(b) and a @ b >= 0.9
    ]
    ids = [vec_id for vec_id, _ in rows]
    degrees = Counter(itertools.chain(*pairs))
    roots = reference_connected_components(
        ids, [(ids[left], ids[right]) for left, right in pairs]
    )
    return Counter(
        (node, degrees[i], roots[node], node == roots[node])
        for i, node in enumerate(ids)
    )


def test_grid_compares_close_points_in_one_cell_and_prunes_most_pairs():
    points = np.random.default_rng(0).integers(-60, 60, (400, 3))
    rows, cells, is_replica = find_cells_within_distance(
        points, compute_grid_boundaries(points, 200), 150
    )
    membership = np.zeros((400, cells.max() + 1), bool)
    membership[rows, cells] = True
    is_candidate = membership[:, cells[~is_replica]]
    is_close = ((points[:, None] - points) ** 2).sum(axis=2) <= 150
    assert (is_candidate | is_candidate.T)[
        is_close
    ].all() and is_candidate.mean() < 0.05
    assert (
        (is_candidate & is_candidate.T)
        == (cells[~is_replica][:, None] == cells[~is_replica])
    ).all()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "dimensions, block_width, cell_points", [(64, 8, 40), (13, 4, 8192)]
)
def test_pairs_near_threshold_are_counted_once(
    spark, dimensions, block_width, cell_points
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(30, dimensions))
    loose_clusters = centroids[rng.integers(30, size=400)] + rng.normal(
        0, 0.33, (400, dimensions)
    )
    tight_cluster = centroids[0] + rng.normal(0, 0.01, (250, dimensions))
    points = np.concatenate(
        [
            loose_clusters * rng.uniform(0.1, 9, (400, 1)),
            tight_cluster,
            [tight_cluster[0]] * 60,
        ]
    )
    rows = list(zip(rng.permutation(len(points)).tolist(), points.tolist()))
    result_df = embedding_duplicates(
        create_embeddings_df(spark, rows), 0.9, block_width, cell_points
    )
    assert Counter(collect_tuples(result_df)) == expected_rows(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += enumerate(
        [[1.0, 0.0], [1.0, -0.0], [3e38, 1e38], [1e-40, 0.0], [-1.0, 0.0]], start=20
    )
    rows += enumerate(
        [[1.0], [2.0], [1.0, 0.0, 0.0], [1.0] * 3000, [2.0] * 3000], start=30
    )
    rows += [
        (None, [1.0, 0.0]),
        (40, [0.0, 1.0]),
        (40, [0.0, 1.0]),
        (40, [1.0]),
        (41, [0.1, 1.0]),
    ]
    assert Counter(
        collect_tuples(embedding_duplicates(create_embeddings_df(spark, rows)))
    ) == expected_rows(rows)
    assert embedding_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1, 0, 0, 0]),
        (2, [9, 3, 3, 1]),
        (3, [899_999_999, -3 * 10**8, -3 * 10**8, 10**8]),
    ]
    result_df = embedding_duplicates(
        create_df(spark, rows, "vec_id bigint, embedding array<int>")
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_corpus_results_match_brute_force(spark, tiny_dir):
    expected = fetch_sql_rows(queries_sql.NEAR_DUPLICATE_EMBEDDINGS, tiny_dir)
    assert sorted(
        collect_tuples(queries.near_duplicate_embeddings(spark, tiny_dir))
    ) == sorted(expected)
