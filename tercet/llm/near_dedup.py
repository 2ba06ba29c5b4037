"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

Documents that share a band are candidates. Enumerating candidate pairs would be quadratic for
near-duplicate clusters and for documents that only share boilerplate. Instead, verification runs
in two stages without losing any candidates:

1. Each document is compared with one pivot, the document that is most often the smallest id in
   its buckets. This connects a cluster of any size with one comparison per member.
2. A bucket is resolved once all its members are connected. Members of unresolved buckets are
   grouped by their rarest shingles, at least one of which any two similar sets must share (prefix
   filtering). They are compared across components only, in tiles of bounded size. If many failed
   to match their pivot, each is first compared with a small random sample of its group. This
   connects a loose cluster in linear time, and only the documents that remain unmatched are
   compared with the whole cluster.

Per-bucket and per-shingle aggregates are materialized before being joined back, because adaptive
query execution (AQE) only splits a hot key across tasks if the join's stage has no aggregate.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    mode,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from tercet.llm.batches import WorkerSingleton, batch_udf, map_batches
from tercet.llm.components import EDGES_SCHEMA, connected_components, contract_to_stars
from tercet.llm.minhash import CirculantMinHash, SimilarityConfig
from tercet.llm.tiles import assign_tiles, compare_in_tiles, assign_random_tiles
from tercet.operators.joins import broadcast_if_small
from tercet.sources.scratch import Store, materialize, scratch_tables

DOCUMENTS_PER_BLOCK = 512
SHINGLES_PER_DOCUMENT = 512
SHINGLES_PER_PRODUCT = 4096


def _select_texts(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit("")).cast("binary").alias("text")
    return docs.select(col("doc_id").cast("bigint"), text)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and LSH buckets."""
    minhash = WorkerSingleton(
        texts.sparkSession, CirculantMinHash, similarity.bands, similarity.rows
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                similarity.hashed_shingles(text) for text in batch["text"].to_pylist()
            ]
            buckets = [minhash.get().buckets(hashes) for hashes in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_batches(texts, sketch_batches, schema)


def _find_candidate_buckets(sketches: DataFrame, store: Store) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``pivot`` (its smallest id) for multi-document buckets."""
    bands = sketches.select("doc_id", explode("buckets").alias("bucket"))
    id_ranges = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("top")
    )
    return bands.join(store(id_ranges.filter("pivot < top").drop("top")), "bucket")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge from each document to its most frequent pivot, if the two are similar."""

    def verify_pairs(doc_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        doc_sets = map(similarity.shingles, doc_texts.to_pylist())
        pivot_sets = map(
            lru_cache(maxsize=1)(similarity.shingles), pivot_texts.to_pylist()
        )
        is_similar = [
            similarity.holds(len(a & b), len(a), len(b))
            for a, b in zip(doc_sets, pivot_sets)
        ]
        return pa.array(is_similar, pa.bool_())

    most_frequent_pivot = mode("pivot", deterministic=True).alias("pivot")
    pairs = members.filter("doc_id > pivot").groupBy("doc_id").agg(most_frequent_pivot)
    return (
        pairs.join(texts, "doc_id")
        .join(texts.toDF("pivot", "pivot_text"), "pivot")
        .filter(
            batch_udf(texts.sparkSession, verify_pairs, "boolean")("text", "pivot_text")
        )
        .select(col("doc_id").alias("node"), col("pivot").alias("parent"))
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _find_unresolved_documents(members: DataFrame, store: Store) -> DataFrame:
    """Return the documents that share a bucket with another component."""
    is_mixed = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    mixed_buckets = store(members.groupBy("bucket").agg(is_mixed).filter("is_mixed"))
    return (
        members.join(mixed_buckets, "bucket", "left_semi")
        .select("doc_id", "component_id")
        .distinct()
    )


def _prefix_filter_shingles(
    shingles: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Keep only the shingles needed to match similar documents across components.

    Similar sets overlap by at least ``percent`` of either set. Under any global shingle ordering
    (here, descending frequency), their last shared shingle is therefore at least that far through
    both sets. Shingles that occur in only one component are ordered last and can be omitted.
    """
    is_mixed = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    shared = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("uses"), is_mixed)
        .filter("is_mixed")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("uses"), "shingle"
    )
    rank = row_number().over(frequency_window).cast("bigint")
    ranked = shingles.join(store(shared), "shingle").withColumn("rank", rank)
    is_rare = 100 * col("rank") >= similarity.percent * col("size")
    return ranked.filter(is_rare).select(*shingles.columns)


def _largest_component() -> Column:
    """Return an aggregate expression for the id of the largest component.

    As with pivots, ties go to the smallest id so that a cluster's shingles map to the same group.
    """
    return min_by("component_id", struct(-col("count"), "component_id"))


def _build_candidate_groups(rare_shingles: DataFrame, store: Store) -> DataFrame:
    """Group each rare shingle's documents under the component that contains most of them.

    Documents in that component are flagged ``is_guest`` because they are already connected.
    """
    counts = rare_shingles.groupBy("shingle", "component_id").count()
    largest = _largest_component().alias("group")
    shingle_groups = counts.groupBy("shingle").agg(
        largest, count("*").alias("components")
    )
    in_largest = (col("component_id") == col("group")).alias("is_guest")
    members = rare_shingles.join(
        store(shingle_groups.filter("components > 1")), "shingle"
    )
    return members.select(
        "group", in_largest, "doc_id", "component_id", "size"
    ).distinct()


def _reassign_probe_members(
    members: DataFrame, merged: DataFrame, store: Store
) -> DataFrame:
    """Apply the ``merged`` component ids and flag each group's largest component ``is_guest``."""
    joined = members.join(
        merged.withColumnRenamed("node", "component_id"), "component_id", "left"
    )
    joined = store(
        joined.withColumn("component_id", coalesce("parent", "component_id"))
    )
    counts = joined.groupBy("group", "component_id").count()
    largest = store(counts.groupBy("group").agg(_largest_component().alias("largest")))
    in_largest = col("component_id") == col("largest")
    return (
        joined.join(largest, "group")
        .withColumn("is_guest", in_largest)
        .select(*members.columns)
    )


def _find_edges_in_tile(
    similarity: SimilarityConfig, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return edges between two blocks' components, using a matrix product for exact overlaps."""
    tile = left if left is right else pa.concat_tables([left, right])
    components = tile["component_id"].to_numpy()
    vocabulary: dict[tuple[bytes, ...], int] = {}
    shingle_sets = [
        np.array(
            [
                vocabulary.setdefault(s, len(vocabulary))
                for s in similarity.shingles(text)
            ],
            int,
        )
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingles = np.concatenate(shingle_sets)
    is_repeated = np.bincount(shingles) > 1
    entries = np.flatnonzero(is_repeated[shingles])
    entries = entries[np.argsort(shingles[entries])]
    row_idx = row_idx[entries]
    col_idx = (np.cumsum(is_repeated) - 1)[shingles[entries]]

    left_rows = slice(len(left))
    right_rows = slice(len(tile) - len(right), None)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, is_repeated.sum(), SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(col_idx, [start, start + SHINGLES_PER_PRODUCT]))
        matrix = np.zeros((len(tile), col_idx[chunk].max() - start + 1), np.float32)
        matrix[row_idx[chunk], col_idx[chunk] - start] = 1
        overlaps += matrix[left_rows] @ matrix[right_rows].T
    left_idx, right_idx = np.nonzero(
        similarity.holds(overlaps, sizes[left_rows, None], sizes[right_rows])
    )
    node, parent = contract_to_stars(
        components[left_rows][left_idx], components[right_rows][right_idx]
    )
    return pa.table({"node": node, "parent": parent})


def _find_remaining_edges(
    texts: DataFrame, similarity: SimilarityConfig, block_documents: int, store: Store
) -> DataFrame:
    """Return edges that connect the components of every pair of similar texts."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            similarity.hashed_shingles(text).view(np.int64)
            for text in texts.to_pylist()
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    def find_edges(tiled: DataFrame) -> DataFrame:
        with_texts = tiled.drop("component_id").join(texts, "doc_id")
        return compare_in_tiles(
            with_texts, partial(_find_edges_in_tile, similarity), EDGES_SCHEMA
        )

    hashed = batch_udf(texts.sparkSession, hash_shingles, "array<bigint>")(
        "text"
    ).alias("set")
    shingle_sets = store(texts.select("doc_id", "component_id", hashed))
    size = F.size("set").cast("bigint").alias("size")
    shingles = shingle_sets.select("doc_id", "component_id", size, "set")
    shingles = shingles.withColumn("shingle", explode("set")).drop("set")
    members = store(
        _build_candidate_groups(
            store(_prefix_filter_shingles(shingles, similarity, store)), store
        )
    )
    doc_weight = greatest(col("size") / SHINGLES_PER_DOCUMENT, lit(1))
    load = least(doc_weight / block_documents, lit(1))

    random_tiles = assign_random_tiles(members, "doc_id", load, store)
    if random_tiles.isEmpty():
        return find_edges(assign_tiles(members, "doc_id", load, store))
    merged = connected_components(find_edges(random_tiles), store)
    members = store(_reassign_probe_members(members, merged, store))
    return find_edges(assign_tiles(members, "doc_id", load, store)).union(merged)


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component of the full-text
    similarity graph, and the document with that id is kept. Texts that are null or have no words
    match nothing. Rows with a null id also match nothing; they are kept and have a null component.
    Rows that share an id count as one document, which can match on any of their texts. Other
    columns are ignored, and empty input gives an empty result. ``block_documents`` bounds the work
    per task and does not affect the result.
    """
    texts = _select_texts(docs)
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(texts, similarity))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        aggregates = [
            F.min("doc_id").alias("doc_id"),
            any_value("buckets").alias("buckets"),
        ]
        unique_sketches = store(valid_sketches.groupBy("digest").agg(*aggregates))
        exact_edges = valid_sketches.select(col("doc_id").alias("node"), "digest")
        exact_edges = exact_edges.join(
            unique_sketches.select(col("doc_id").alias("parent"), "digest"), "digest"
        )

        members = store(_find_candidate_buckets(unique_sketches, store))
        candidates = broadcast_if_small(store(members.select("doc_id").distinct()))
        texts = store(texts.join(candidates, "doc_id", "left_semi").distinct())
        pivot_components = connected_components(
            _find_pivot_edges(members, texts, similarity), store
        )
        unresolved = _find_unresolved_documents(
            store(_with_component_id(members, pivot_components)), store
        )
        unresolved_texts = store(texts.join(unresolved, "doc_id"))
        edges = store(
            _find_remaining_edges(unresolved_texts, similarity, block_documents, store)
        )

        edges = edges.union(pivot_components).union(
            exact_edges.filter("node > parent").select("node", "parent")
        )
        rows = sketches.select("doc_id", "n_shingles")
        rows = _with_component_id(rows, connected_components(edges, store))
        is_representative = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(
            rows.withColumn("kept", is_representative), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all columns unchanged."""
    duplicates = near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
