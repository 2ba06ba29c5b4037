"""Helpers for running NumPy code on size-limited Arrow batches."""

import itertools
from collections.abc import Callable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
RECORDS_PER_BATCH = 512

Built = TypeVar("Built")


def sanitised_text() -> Column:
    """Return the ``text`` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF with a limited batch size."""
    limit_batch_size(spark)
    return arrow_udf(lambda *columns: func(*columns), return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `DataFrame.mapInArrow` with a limited batch size."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_to_records(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, for a function that yields one dictionary per row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def batch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = func(batches)
        while chunk := list(itertools.islice(records, RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, batch_records, schema)


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast data, once per Python worker, and reused by tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten(blobs: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary or string array into values and offsets, treating nulls as empty."""
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split a flat array at ``offsets`` into Arrow binary values, without copying the data."""
    buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, buffer, pa.py_buffer(data)]
    )
