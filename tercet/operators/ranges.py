"""Expansion of integer ranges into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tercet.execution import get_shuffle_parallelism

DEFAULT_CHUNK_SIZE = 4096


def explode_range(
    df: DataFrame,
    output_col: str,
    start: Column,
    end: Column,
    scatter: bool = False,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end]``. Requires ``start <= end``.

    The range is exploded in chunks to avoid materializing it as a single array.
    ``scatter`` repartitions the chunks round-robin, which parallelizes even a single long range.
    """
    chunk_start = col("_chunk")
    chunks = df.withColumn("_chunk", explode(sequence(start, end, lit(chunk_size))))
    if scatter:
        chunks = chunks.repartition(get_shuffle_parallelism(df.sparkSession))
    chunk_values = sequence(chunk_start, least(chunk_start + (chunk_size - 1), end))
    return chunks.withColumn(output_col, explode(chunk_values)).drop("_chunk")
