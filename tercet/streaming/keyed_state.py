"""Streaming state in a hash-bucketed table, where each batch rewrites only the affected buckets.

Each bucket is double-buffered across two directories, or slots. A small metadata file per batch,
written last, records the active slots, so an interrupted or replayed batch starts from the same
state.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, split, xxhash64

from tercet.sources.folders import Folder
from tercet.sources.readers import create_literal_df, create_empty_df

BUCKETS_SETTING = "spark.tercet.stateBuckets"


def _read_batch_metadata(spark: SparkSession, path: str, batch_id: int) -> dict | None:
    text = Folder(spark, f"{path}/turns").read_text(str(batch_id))
    return text and json.loads(text)


def _rows(
    spark: SparkSession,
    path: str,
    schema: str,
    bucket_slots: Iterable[tuple[int, int | None]],
) -> DataFrame:
    slot_paths = [
        f"{path}/rows/slot={2 * bucket + slot}"
        for bucket, slot in bucket_slots
        if slot is not None
    ]
    if not slot_paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*slot_paths).dropna("all")


def read_latest_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the full state as of the latest committed batch."""
    batch_ids = [int(name) for name in Folder(spark, f"{path}/turns").names("[0-9]*")]
    active_slots = (
        _read_batch_metadata(spark, path, max(batch_ids))["turns"] if batch_ids else []
    )
    return _rows(spark, path, schema, enumerate(active_slots))


class BatchState:
    """Holds the pre-batch state ``rows`` of the buckets that the batch's ``keys`` hash to.

    A batch that advances the ``clock`` loads all buckets so that it can expire rows in any of them.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        batch_id: int,
        path: str,
        schema: str,
        keys: Sequence[str],
        clock: int | None = None,
    ):
        spark = batch_df.sparkSession
        metadata = _read_batch_metadata(spark, path, batch_id - 1)
        if metadata is None:
            if batch_id > 0:
                raise ValueError(f"{path} lacks the state from before batch {batch_id}")
            num_buckets = spark.conf.get(
                BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)
            )
            metadata = {"turns": [None] * int(num_buckets), "clock": None}
            Folder(spark, f"{path}/turns").write_text("-1", json.dumps(metadata))
        self._path = path
        self._batch_id = batch_id
        self._turns = metadata["turns"]
        self._bucket = pmod(xxhash64(*keys), len(self._turns)).cast("int")
        self.clock = max({clock, metadata["clock"]} - {None}, default=None)
        if self.clock != metadata["clock"]:
            self._touched = list(range(len(self._turns)))
        else:
            self._touched = [
                row[0] for row in batch_df.select(self._bucket).distinct().collect()
            ]
        self.rows = _rows(
            spark,
            path,
            schema,
            ((bucket, self._turns[bucket]) for bucket in self._touched),
        )

    def save(self, df: DataFrame) -> None:
        """Replace the contents of the affected buckets with ``df``."""
        spark = df.sparkSession
        next_slots = list(self._turns)
        for bucket in self._touched:
            next_slots[bucket] = int(next_slots[bucket] == 0)
        if self._touched:
            slot_by_bucket = split(
                lit("".join(str(slot or 0) for slot in next_slots)), ""
            )
            partition_value = 2 * col("bucket") + slot_by_bucket[col("bucket")].cast(
                "int"
            )
            # An all-null placeholder row forces a partition overwrite even if the bucket is empty.
            placeholders_df = create_literal_df(
                spark, [(bucket,) for bucket in self._touched], "bucket int"
            )
            (
                df.withColumn("bucket", self._bucket)
                .unionByName(placeholders_df, allowMissingColumns=True)
                .select(*df.columns, partition_value.alias("slot"))
                .repartition("slot")
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(f"{self._path}/rows", mode="overwrite", partitionBy="slot")
            )
        if not _read_batch_metadata(spark, self._path, self._batch_id):
            metadata_json = json.dumps({"turns": next_slots, "clock": self.clock})
            Folder(spark, f"{self._path}/turns").write_text(
                str(self._batch_id), metadata_json
            )
