"""Running totals of a stream that need no state and are read in constant time.

Every micro-batch writes its own partial totals, and readers merge them. So that
reading doesn't slow down as batches pile up, the first batch of every ``block``
also merges all earlier ones into a snapshot. Readers take the newest complete snapshot
and the batches after it: ``block`` at most.

A batch that is run again overwrites its own folder. A snapshot counts once Spark has
marked it as written, so a stop halfway leaves the one before it in force.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contactflow.session import child_names, path_exists


@dataclass(frozen=True)
class PartialTotals:
    """Totals under ``path``. ``merge`` adds up rows of ``schema``, as a batch's or as partial totals."""

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    block: int = 100

    def _snapshot(self, upto: int) -> str:
        return f"{self.path}/snapshots/before={upto}"

    def _newest_snapshot(self, spark: SparkSession, before: int | None = None) -> int:
        """The first batch that the newest complete snapshot leaves out; 0 without any."""
        found = sorted((int(name.split("=")[1]) for name in child_names(spark, f"{self.path}/snapshots")), reverse=True)
        return next((upto for upto in found if (before is None or upto < before) and path_exists(spark, f"{self._snapshot(upto)}/_SUCCESS")), 0)

    def _parts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        start = self._newest_snapshot(spark, before)
        paths = [self._snapshot(start)] if start else []
        for name in child_names(spark, f"{self.path}/batches"):
            block = int(name.split("=")[1])
            if block >= start // self.block and (before is None or block < before // self.block):
                paths.append(f"{self.path}/batches/{name}")
        empty = spark.createDataFrame([], self.schema)
        # each folder is a table of its own: only those of batches have a partition column
        for path in paths:
            empty = empty.unionByName(spark.read.schema(self.schema).parquet(path).select(empty.columns))
        return empty

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in a micro-batch; for ``foreachBatch``."""
        spark = batch.sparkSession
        if batch_id and batch_id % self.block == 0 and self._newest_snapshot(spark) < batch_id:
            self.merge(self._parts(spark, batch_id)).write.mode("overwrite").parquet(self._snapshot(batch_id))
        self.merge(batch).write.mode("overwrite").parquet(f"{self.path}/batches/block={batch_id // self.block}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals of all batches so far; no rows before the first one."""
        return self.merge(self._parts(spark))
