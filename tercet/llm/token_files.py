"""Read and write a corpus as binary shards of Simple-8b encoded token ids, sorted by document id.

``shards/`` holds the files, and the Parquet table ``index/`` records each file's token offset in
the corpus. All numbers are little-endian and, except for escapes, 64 bits wide. The file layout is:

    header     `MAGIC`, then the fields of `ShardHeader`
    documents  non-null document ids, then all token counts (documents with null ids come last)
    offsets    id, word and escape offsets of each block, then the totals
    words      see `simple8b`
    escapes    ``escape_bytes`` each
    trailer    `MAGIC`

All I/O goes through Spark, so any file system it supports will work, and its commit protocol
discards partial output from lost executors.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    conv,
    crc32,
    inline,
    struct,
    substring,
    xxhash64,
)

from tercet.llm.batches import (
    lengths_to_offsets,
    map_batches,
    to_binary_array,
    sanitised_text,
)
from tercet.llm.simple8b import CodedIds, choose_escape_dtype
from tercet.llm.tokenizing import broadcast_library_encoder, append_end_id
from tercet.operators.joins import broadcast_if_small

MAGIC = "SIMPLE8B"
IDS_PER_SHARD = 1 << 24
IDS_PER_READ = 1 << 20


class ShardHeader(NamedTuple):
    """Shard metadata. ``part`` is the range partition id; ``ids_before``, the offset within it."""

    part: int
    ids_before: int
    n_ids: int
    n_documents: int
    n_doc_ids: int
    n_blocks: int
    escape_bytes: int


class Shard(NamedTuple):
    """The non-null document ids, token counts and encoded tokens of consecutive documents."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    coded: CodedIds

    @classmethod
    def concatenate(cls, shards: list["Shard"]) -> "Shard":
        doc_ids, lengths, coded = zip(*shards)
        return cls(
            np.concatenate(doc_ids),
            np.concatenate(lengths),
            CodedIds.concatenate(coded),
        )

    def to_bytes(self, partition_id: int, token_offset: int) -> bytes:
        """Serialise the shard, excluding the file trailer."""
        coded = self.coded
        escapes = coded.escapes.astype(choose_escape_dtype(coded.escapes))
        counts = (
            len(coded),
            len(self.lengths),
            len(self.doc_ids),
            len(coded.offsets) - 1,
        )
        header = ShardHeader(partition_id, token_offset, *counts, escapes.itemsize)
        tables = np.concatenate(
            [header, self.doc_ids, self.lengths, coded.offsets.ravel()]
        )
        return b"".join(
            [MAGIC.encode(), tables.astype("<i8"), coded.words.astype("<u8"), escapes]
        )

    @classmethod
    def parse(cls, content: bytes) -> "Shard":
        if not content[: len(MAGIC)] == content[-len(MAGIC) :] == MAGIC.encode():
            raise ValueError("not a complete token file")
        position = len(MAGIC)

        def read_array(count: int, dtype: str = "<i8") -> np.ndarray:
            nonlocal position
            values = np.frombuffer(content, dtype, count, position)
            position += values.nbytes
            return values

        header = ShardHeader(*read_array(len(ShardHeader._fields)))
        doc_ids, lengths = read_array(header.n_doc_ids), read_array(header.n_documents)
        offsets = read_array(3 * (header.n_blocks + 1)).reshape(-1, 3)
        words = read_array(offsets[-1, 1], "<u8")
        escapes = read_array(offsets[-1, 2], f"<u{header.escape_bytes}")
        return cls(doc_ids, lengths, CodedIds(words, escapes, offsets))

    def documents(self, corpus_offset: int) -> Iterator[pa.RecordBatch]:
        """Decode the documents in batches with a bounded number of token ids."""
        null_ids = pa.nulls(len(self.lengths) - len(self.doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(self.doc_ids), null_ids])
        offsets = lengths_to_offsets(self.lengths)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // IDS_PER_READ, prepend=-1)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            ids = self.coded.decode(offsets[start], offsets[end])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": corpus_offset + offsets[start:end],
                    "n_tokens": self.lengths[start:end],
                    "token_ids": to_binary_array(
                        ids, offsets[start : end + 1] - offsets[start]
                    ),
                }
            )


def _merge_into_shards(chunks: Iterable[Shard], shard_ids: int) -> Iterator[Shard]:
    buffer: list[Shard] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(shard.coded) for shard in buffer) >= shard_ids:
            yield Shard.concatenate(buffer)
            buffer = []
    if buffer:
        yield Shard.concatenate(buffer)


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{path}/shards")
    return files.select(col("_metadata.file_name").alias("file"), "content")


def _parse_header_field(name: str) -> Column:
    last_byte = len(MAGIC) + 8 * (ShardHeader._fields.index(name) + 1)
    hex_digits = concat(
        *(F.hex(substring("content", last_byte - i, 1)) for i in range(8))
    )
    return conv(hex_digits, 16, 10).cast("bigint").alias(name)


def _build_index(files: DataFrame) -> DataFrame:
    """Compute each file's token offset in the corpus, along with its counts and checksum.

    The unpartitioned window processes only one row per write task.
    """
    fields = map(_parse_header_field, ["part", "ids_before", "n_ids", "n_documents"])
    metadata = files.select("file", crc32("content").alias("crc32"), *fields)
    partitions = metadata.groupBy("part").agg(
        F.sum("n_ids").alias("size"),
        collect_list(struct(*metadata.columns)).alias("files"),
    )
    partition_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    entries = partitions.withColumn("start", partition_start).select(
        "start", inline("files")
    )
    start = (col("start") + col("ids_before")).alias("start")
    return entries.select("file", start, "n_ids", "n_documents", "crc32")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize each full text, append ``end_id`` and write the token ids to a new ``path``.

    Null and empty texts produce only the end id. Rows with a duplicate ``doc_id`` are all written,
    ordered by text hash, and null ids sort last. Other columns are ignored, and empty input gives
    an empty index. A new file starts after the batch that reaches ``shard_ids`` tokens.
    """
    spark = docs.sparkSession
    encoder = broadcast_library_encoder(spark, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Shard:
        ids, offsets = append_end_id(encoder.get()(batch["text"]), end_id)
        doc_ids = batch["doc_id"].drop_null().to_numpy().copy()
        return Shard(doc_ids, np.diff(offsets), CodedIds.encode(ids))

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard in _merge_into_shards(map(encode_batch, batches), shard_ids):
            yield pa.record_batch(
                {"content": [shard.to_bytes(partition_id, token_offset)]}
            )
            token_offset += len(shard.coded)

    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    texts = docs.select(col("doc_id").cast("bigint"), sanitised_text())
    partitioned = texts.withColumn("tie", xxhash64("text")).repartitionByRange(
        *sort_keys
    )
    files = map_batches(
        partitioned.sortWithinPartitions(*sort_keys),
        serialise_partition,
        "content binary",
    )
    # The text writer outputs bytes unchanged, and its line separator serves as the trailer.
    writer = files.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{path}/shards", compression="none", lineSep=MAGIC)
    _build_index(_read_shard_files(spark, path)).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``token_ids``.

    Fails if a file is missing or its checksum does not match the index.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            if not file["intact"]:
                raise ValueError(f"{file['file']} does not match the index")
            yield from Shard.parse(file["content"]).documents(file["start"])

    index = spark.read.parquet(f"{path}/index")
    files = _read_shard_files(spark, path)
    if files.count() < index.count():
        raise ValueError(f"some token files of {path} are missing")
    files = files.join(broadcast_if_small(index), "file", "left")
    crc_matches = (crc32("content") == col("crc32")).alias("intact")
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(
        files.select("file", "content", "start", crc_matches), decode_shards, schema
    )
