"""Helpers that tune Spark execution without changing query results."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan with too few partitions to use all cores. Larger scans are unchanged.

    Rows are hash-partitioned by ``unique_key``, or by all columns if no key is given.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism, *(unique_key or rows.columns))


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst's predicate pushdown inlines a projected expression into the filter, which repeats
    any parsing for each predicate. Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(value)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
