"""Pack tokenised documents into as few training sequences as possible.

`split_documents` chunks only documents that exceed the sequence length, `pack` assigns each chunk
a sequence and offset, and `assemble_sequences` concatenates the chunks. The packing plan is built
from the histogram of chunk lengths (see `cutting_stock`); the n-th chunk of a given length is
assigned to the plan's n-th slot of that length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tercet.execution import get_shuffle_parallelism
from tercet.llm.batches import (
    batch_udf,
    lengths_to_offsets,
    concatenated_ranges,
    map_batches,
    to_binary_array,
    sanitised_text,
)
from tercet.llm.cutting_stock import Plan, plan_bins
from tercet.llm.tokenizing import broadcast_library_encoder, append_end_id
from tercet.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
MIN_SALT_BUCKETS = 256


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and split into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and
    ``token_ids``; other columns are ignored. A null or empty text yields one chunk containing only
    ``end_id``. Each row is chunked independently, even if its id is null or duplicated.
    """
    encoder = broadcast_library_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, doc_offsets = append_end_id(encoder.get()(batch["text"]), end_id)
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_idx = concatenated_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(
                doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_offsets),
                    "token_ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), sanitised_text()),
        encode_and_split,
        schema,
    )


def _build_slot_runs(plan: Plan) -> np.ndarray:
    """Build the lookup table of slot runs, sorted by ascending length.

    Each column describes one run: first slot, length, copies, first sequence and offset.
    """
    runs, first_sequence = [], 0
    for pattern, num_bins in plan:
        offset = 0
        for length, copies in pattern:
            runs.append((length, copies, first_sequence, offset, num_bins * copies))
            offset += length * copies
        first_sequence += num_bins
    *columns, slot_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return np.array([lengths_to_offsets(slot_counts)[:-1], *columns])


def _locate_slots(
    runs: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> pa.StructArray:
    slots = runs[0, np.searchsorted(runs[1], lengths)] + ranks
    first_slot, _, copies, first_sequence, offset = runs[
        :, np.searchsorted(runs[0], slots, "right") - 1
    ]
    sequence_idx, copy_idx = np.divmod(slots - first_slot, copies)
    columns = [first_sequence + sequence_idx, offset + copy_idx * lengths]
    return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing columns with
    those two names are replaced, duplicate rows each get their own slot, and empty input gives no
    sequences. A length outside 1 to ``capacity`` raises ``ValueError``. Chunks of the same length
    are ranked in salt buckets, which distributes frequent lengths across all tasks to avoid skew.
    """
    num_buckets = max(
        MIN_SALT_BUCKETS, 2 * get_shuffle_parallelism(chunks.sparkSession)
    )
    rows = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    rows = rows.withColumn("row_no", monotonically_increasing_id())
    salt = pmod(xxhash64(coalesce("row.doc_id", "row_no"), "row.piece"), num_buckets)
    rows = materialize(rows.withColumn("stripe", salt), "pieces")

    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(
            f"{demand[0]} pieces do not have a length from 1 to {capacity}"
        )
    slot_runs = rows.sparkSession.sparkContext.broadcast(
        _build_slot_runs(plan_bins(demand))
    )
    locate_slots_udf = batch_udf(
        rows.sparkSession,
        lambda lengths, ranks: _locate_slots(
            slot_runs.value, lengths.to_numpy(), ranks.to_numpy()
        ),
        "sequence_id bigint, offset bigint",
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    rank_offsets = (
        rows.groupBy("length", "stripe")
        .count()
        .withColumn("first_rank", preceding_count)
    )
    bucket_window = Window.partitionBy("length", "stripe").orderBy(
        "row.doc_id", "row.piece", "row_no"
    )
    rank = col("first_rank") + row_number().over(bucket_window) - 1
    ranked = rows.join(rank_offsets, ["length", "stripe"]).withColumn("rank", rank)
    packed = ranked.select("row", locate_slots_udf("length", "rank").alias("place"))
    return packed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per sequence, with document ids and offsets for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )
