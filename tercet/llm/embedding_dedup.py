"""Find near-duplicate embeddings with an exact subspace pigeonhole join (see `subspaces`).

Identical vectors are deduplicated to one point before the join. Each subspace is range-joined on a
quantile grid, with oversized cells split into tiles, and candidate pairs are verified within their
tile. Each tile returns neighbour counts and a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from tercet.execution import spread
from tercet.llm.batches import flatten, map_batches, to_binary_array
from tercet.llm.components import connected_components, contract_to_stars
from tercet.llm.subspaces import (
    Subspaces,
    find_cells_within_distance,
    compute_grid_boundaries,
    rotate_and_quantise,
)
from tercet.llm.tiles import assign_tiles, compare_in_tiles
from tercet.sources.scratch import materialize, scratch_tables

COSINE_THRESHOLD = 0.9
BLOCK_WIDTH = 8
POINTS_PER_CELL = 8192
GRID_SAMPLE_SIZE = 2048
POINTS_PER_STEP = 1024


def _column_to_matrix(
    rows: pa.RecordBatch | pa.Table, column: str, dtype_kind: str
) -> np.ndarray:
    """Decode a binary column of equal-length vectors to a matrix of the given NumPy dtype kind."""
    blobs = (
        rows[column].combine_chunks() if isinstance(rows, pa.Table) else rows[column]
    )
    itemsize = len(blobs[0].as_py()) // rows["dimensions"][0].as_py()
    return flatten(blobs, np.dtype(f"{dtype_kind}{itemsize}"))[0].reshape(len(rows), -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _split_by_dimensions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions in pc.unique(batch["dimensions"]):
            yield batch.filter(pc.equal(batch["dimensions"], dimensions))


def _serialise_vectors(df: DataFrame) -> DataFrame:
    """Serialise embeddings to a binary ``vector`` column, which is faster to shuffle and compare.

    Rows with a null id or an invalid embedding get an empty vector.
    """

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimensions(batches):
            values = (
                pc.list_flatten(batch["embedding"]).to_numpy().reshape(len(batch), -1)
            )
            yield batch.drop_columns("embedding").append_column(
                "vector", _matrix_to_binary(values)
            )

    if dict(df.dtypes)["embedding"] != "array<float>":
        df = df.withColumn("embedding", col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    embedding = when(is_valid, col("embedding")).otherwise(array()).alias("embedding")
    cleaned_df = df.select(col("vec_id").cast("bigint"), embedding)
    cleaned_df = cleaned_df.withColumn("dimensions", size("embedding"))
    return map_batches(
        cleaned_df, serialise, "vec_id bigint, dimensions int, vector binary"
    )


def _build_distinct_points(vectors_df: DataFrame) -> DataFrame:
    """Deduplicate vectors, adding the minimum id, row count, rotated coordinates and a point id."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimensions(batches):
            rotated = rotate_and_quantise(_column_to_matrix(batch, "vector", "f"))
            yield batch.append_column("rotated", _matrix_to_binary(rotated))

    aggs = [F.min("vec_id").alias("first_id"), count("*").alias("copies")]
    distinct_df = (
        vectors_df.filter("dimensions > 0").groupBy("dimensions", "vector").agg(*aggs)
    )
    points_df = map_batches(
        distinct_df, rotate, f"{distinct_df.schema.toDDL()}, rotated binary"
    )
    return points_df.withColumn("point", monotonically_increasing_id())


def _assign_grid_cells(
    points_df: DataFrame, threshold: float, block_width: int, points_per_cell: int
) -> DataFrame:
    """Assign each point to its own grid cell and replicate it to neighbouring cells within range.

    Sampling is only used to choose the grid boundaries.
    """
    fraction = min(1.0, GRID_SAMPLE_SIZE / max(points_df.count(), 1))
    sample_table = (
        points_df.select("dimensions", "rotated")
        .sample(fraction, seed=1)
        .toArrow()
        .combine_chunks()
    )
    samples = [
        _column_to_matrix(batch, "rotated", "i")
        for batch in _split_by_dimensions(sample_table.to_batches())
    ]
    grids = {}
    for sample in samples:
        subspaces = Subspaces(sample.shape[1], block_width, threshold)
        for block in range(len(subspaces)):
            boundaries = compute_grid_boundaries(
                sample[:, subspaces.axes(block)],
                len(sample) / fraction / points_per_cell,
            )
            grids[subspaces.dimensions, block] = boundaries

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimensions(batches):
            rotated = _column_to_matrix(batch, "rotated", "i")
            subspaces = Subspaces(rotated.shape[1], block_width, threshold)
            for block in range(len(subspaces)):
                boundaries = grids.get((subspaces.dimensions, block), [])
                for start in range(0, len(batch), POINTS_PER_STEP):
                    chunk = rotated[
                        start : start + POINTS_PER_STEP, subspaces.axes(block)
                    ]
                    rows, cells, is_replica = find_cells_within_distance(
                        chunk, boundaries, subspaces.budget(block)
                    )
                    yield pa.record_batch(
                        {
                            "point": batch["point"].take(start + rows),
                            "dimensions": np.full(len(rows), subspaces.dimensions),
                            "subspace": np.full(len(rows), block),
                            "cell": cells,
                            "is_guest": is_replica,
                        }
                    )

    schema = "point bigint, dimensions bigint, subspace bigint, cell bigint, is_guest boolean"
    coordinates_df = spread(points_df.select("point", "dimensions", "rotated"), "point")
    assignments_df = map_batches(coordinates_df, assign_cells, schema)
    group_key = concat_ws("/", "dimensions", "subspace", "cell").alias("group")
    return assignments_df.select(group_key, "subspace", "is_guest", "point")


def _merge_components(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components connected by an adjacency block and return each point's root.

    Each matched column is merged with one of its rows, and rows that share a column are merged.
    """
    matched_cols = np.flatnonzero(adjacency.any(axis=0))
    src_rows, dst_rows = np.nonzero(adjacency @ adjacency.T)
    src = root[rows[np.append(adjacency.argmax(axis=0)[matched_cols], src_rows)]]
    dst = root[np.append(columns[matched_cols], rows[dst_rows])]
    nodes, parents = contract_to_stars(src[src != dst], dst[src != dst])
    root[nodes] = parents
    return root[root]


def _find_edges_in_tile(
    threshold: float, block_width: int, left: pa.Table, right: pa.Table
) -> pa.Table:
    """For each matched point in a tile, return its neighbour count and an edge towards its root."""
    if left is right:
        tile = left.sort_by("is_guest")
        left_slice, right_slice = slice(
            len(tile) - pc.sum(tile["is_guest"]).as_py()
        ), slice(0, None)
    else:
        tile = pa.concat_tables([left, right])
        left_slice, right_slice = slice(len(left)), slice(len(left), None)
    rotated = _column_to_matrix(tile, "rotated", "i")
    vectors = _column_to_matrix(tile, "vector", "f")
    subspaces = Subspaces(rotated.shape[1], block_width, threshold)
    sides = [(rotated[side], vectors[side]) for side in (left_slice, right_slice)]

    copies = tile["copies"].to_numpy().astype(float)
    ids = tile["first_id"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for rows, columns, adjacency in subspaces.links(
        tile["subspace"][0].as_py(), *sides
    ):
        columns = columns + right_slice.start
        adjacency = (adjacency & (rows[:, None] < columns)).astype(float)
        degrees[rows] += (adjacency @ copies[columns]).astype(np.int64)
        degrees[columns] += (copies[rows] @ adjacency).astype(np.int64)
        root = _merge_components(root, rows, columns, adjacency)
    edges = {
        "point": tile["point"],
        "n_links": degrees,
        "node": ids,
        "parent": ids[root],
    }
    return pa.table(edges).filter(degrees > 0)


def embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_width: int = BLOCK_WIDTH,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows match if and only if their double-precision cosine similarity is at least
    ``threshold``, and ``n_links`` counts a row's matches. ``component_id`` is the smallest id in
    the connected component, and that vector is kept.

    Vectors that are null, empty, all zero or contain a null or non-finite element never match.
    Neither do rows with a null id, which are kept with a null component. Vectors of different
    dimensions never match. Duplicate rows match each other, and rows that share an id share a
    component. Other columns are ignored, and empty input produces an empty result.

    ``block_width`` and ``points_per_cell`` trade shuffle volume against the number of comparisons
    and do not affect the result.
    """
    with scratch_tables(vectors_df.sparkSession, "embedding-duplicates") as store:
        vectors_df = store(_serialise_vectors(vectors_df))
        points_df = store(_build_distinct_points(vectors_df))
        assignments_df = store(
            _assign_grid_cells(points_df, threshold, block_width, points_per_cell)
        )
        tiled_df = assign_tiles(
            assignments_df, "point", lit(0.5 / points_per_cell), store
        )
        find_edges = partial(_find_edges_in_tile, threshold, block_width)
        schema = "point bigint, n_links bigint, node bigint, parent bigint"
        edges_df = store(
            compare_in_tiles(tiled_df.join(points_df, "point"), find_edges, schema)
        )

        counts_df = edges_df.groupBy("point").agg(F.sum("n_links").alias("n_links"))
        degree = zeroifnull("n_links") + zeroifnull(col("copies") - 1)
        df = vectors_df.join(
            points_df.join(counts_df, "point", "left"), ["vector", "dimensions"], "left"
        )
        df = store(df.select("vec_id", degree.alias("n_links"), "first_id"))
        duplicates_df = df.filter("vec_id > first_id").select("vec_id", "first_id")
        components_df = connected_components(
            edges_df.select("node", "parent").union(duplicates_df), store
        )
        df = df.join(
            components_df.withColumnRenamed("node", "vec_id"), "vec_id", "left"
        )
        component_id = coalesce("parent", "vec_id").alias("component_id")
        df = df.select("vec_id", "n_links", component_id)
        is_canonical = col("vec_id").eqNullSafe(col("component_id"))
        return materialize(df.withColumn("kept", is_canonical), "embedding-duplicates")
