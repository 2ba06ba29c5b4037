"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tercet.llm.batches import map_batches
from tercet.sources.scratch import Store

EDGES_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK_SETTING = "spark.tercet.linksPerTask"
EDGES_PER_TASK = 1 << 20


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with one edge from every other node to its smallest."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        node, parent = contract_to_stars(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": node, "parent": parent})


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``parent``), omitting the roots.

    ``edges_df`` has the same two columns and is treated as undirected. Each task applies
    `contract_to_stars` to a bounded partition of the edges. With multiple partitions, further
    rounds repoint each edge to its grandparent (pointer jumping), repartition by node and contract
    again. Each round halves the path lengths, and partitioning by ``node`` rather than ``parent``
    avoids skew from high-degree nodes.
    """
    limit = int(
        edges_df.sparkSession.conf.get(EDGES_PER_TASK_SETTING, str(EDGES_PER_TASK))
    )
    edges_df = store(edges_df.select("node", "parent").distinct())
    n_partitions = max(1, -(-edges_df.count() // limit))
    edges_df = store(
        map_batches(
            edges_df.repartition(n_partitions), _contract_partition, EDGES_SCHEMA
        )
    )
    while n_partitions > 1:
        parent_aggs = [F.min("parent").alias("above"), count("*").alias("ups")]
        nodes_df = store(edges_df.groupBy("node").agg(*parent_aggs))
        joined_df = store(
            edges_df.join(
                nodes_df.withColumnRenamed("node", "parent"), "parent", "left"
            )
        )
        if (
            joined_df.filter("above IS NOT NULL").isEmpty()
            and nodes_df.filter("ups > 1").isEmpty()
        ):
            break
        reparented_df = joined_df.select(
            "node", coalesce("above", "parent").alias("parent")
        )
        edges_df = store(
            map_batches(
                reparented_df.repartition(n_partitions, "node"),
                _contract_partition,
                EDGES_SCHEMA,
            )
        )
    return edges_df
