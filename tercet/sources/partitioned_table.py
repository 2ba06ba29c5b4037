"""Upserts into a plain, partitioned Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tercet.operators.joins import filter_by_keys
from tercet.sources.folders import Folder
from tercet.sources.readers import read_table_or_empty

PENDING, APPLIED = "_PENDING-", "_APPLIED-"


class PartitionedTable:
    """A single-writer table at ``path/table``, updated by overwriting whole partitions.

    New partitions are staged in ``path/staged`` before they overwrite the existing ones.
    An update interrupted during staging leaves the table unchanged; one interrupted after
    staging is recovered from the staged data when the next update starts.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self._spark = spark
        self._path = f"{path}/table"
        self._staged = Folder(spark, f"{path}/staged")
        self._schema = schema
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._path, self._schema)

    def revise(
        self,
        build_partitions: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions for which ``build_partitions(current_df)`` returns rows.

        Pass ``batch_id`` so that a non-idempotent update, such as incrementing sums, runs once.
        """
        self.finish()
        if batch_id is not None and self._staged.names(f"{APPLIED}{batch_id}"):
            return
        current_df = self.read()
        updated_df = build_partitions(current_df).select(*current_df.columns)
        updated_df.write.mode("overwrite").parquet(self._staged.path)
        self._staged.write_text(f"{PENDING}{batch_id}", "")
        self.finish()

    def finish(self) -> None:
        """Commit any update that has been staged but not yet fully applied."""
        for marker in self._staged.names(f"{PENDING}*"):
            staged_df = self._spark.read.schema(self._schema).parquet(self._staged.path)
            rebalanced_df = staged_df.hint("rebalance", *self._partition_by)
            rebalanced_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._path, partitionBy=self._partition_by)
            self._staged.rename(marker, marker.replace(PENDING, APPLIED))


def filter_affected_partitions(
    target_df: DataFrame, changes_df: DataFrame, partition_key: Column
) -> DataFrame:
    """Return the target rows whose ``partition_key`` also occurs in ``changes_df``.

    ``partition_key`` is an expression over the partition columns. A small set of keys is applied
    as a filter, which enables partition pruning; larger sets use a join.
    """
    keys_df = changes_df.select(partition_key.alias("_partition")).distinct()
    keyed_target_df = target_df.withColumn("_partition", partition_key)
    return filter_by_keys(keyed_target_df, keys_df, "_partition").select(
        *target_df.columns
    )
