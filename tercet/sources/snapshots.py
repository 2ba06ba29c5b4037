"""Job state persisted between batches as a table in shared storage."""

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tercet.sources.folders import Folder
from tercet.sources.readers import create_empty_df

STEP_FILE = "_STEP"


@dataclass(frozen=True)
class Snapshot:
    """The rows and metadata saved at ``step``, which is -1 before the first save."""

    rows: DataFrame
    step: int = -1
    notes: dict = field(default_factory=dict)


class SnapshotStore:
    """A double-buffered store that saves each step's state to one of two alternating directories.

    Each step reads the previous snapshot and writes to the other directory, saving its step
    marker last. An interrupted or retried step therefore starts from the same state, and old
    snapshots do not accumulate.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._slots = [Folder(spark, f"{path}/{name}") for name in ("a", "b")]

    def before(self, step: float) -> Snapshot:
        saved_step, metadata, slot = self._newest_before(step)
        if slot is None:
            return Snapshot(create_empty_df(self._spark, self._schema))
        return Snapshot(
            self._spark.read.schema(self._schema).parquet(slot.path),
            saved_step,
            metadata,
        )

    def latest(self) -> Snapshot:
        return self.before(math.inf)

    def save(self, step: int, df: DataFrame, **metadata: object) -> None:
        *_, active_slot = self._newest_before(step)
        target_slot = next(slot for slot in self._slots if slot is not active_slot)
        df.write.mode("overwrite").parquet(target_slot.path)
        target_slot.write_text(STEP_FILE, json.dumps([step, metadata]))

    def _newest_before(self, step: float) -> tuple[int, dict, Folder | None]:
        markers = [(slot.read_text(STEP_FILE), slot) for slot in self._slots]
        snapshots = [
            (*json.loads(marker_json), slot)
            for marker_json, slot in markers
            if marker_json
        ]
        earlier_snapshots = [entry for entry in snapshots if entry[0] < step]
        return max(
            earlier_snapshots, key=lambda entry: entry[0], default=(-1, {}, None)
        )
