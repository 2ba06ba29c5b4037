"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tercet.sources.folders import Folder
from tercet.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tercet-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted on application exit and return its path."""
    return Folder(spark, scratch_root(spark)).create_temporary(
        f"{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a scratch table to truncate lineage and survive executor loss."""
    return write_table(df, f"{scratch_folder(df.sparkSession, label)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with Folder(spark, scratch_root(spark)).temporary(
        f"{label}-{uuid.uuid4().hex}"
    ) as temp_dir:
        yield lambda df: write_table(df, f"{temp_dir}/{next(table_ids)}")
