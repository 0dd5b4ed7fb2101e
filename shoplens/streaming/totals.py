"""Totals kept current from a stream of fact rows.

A streaming aggregation keeps one running total per key in Spark's state
store; in ``update`` mode each micro-batch emits only the keys whose totals
changed. ``foreachBatch`` writes those rows as a slice of a stored table, with
dynamic partition overwrite, so a replayed batch (after a failure or a restart)
rewrites its own slice instead of adding rows twice.

Readers take, per key, the row of the greatest batch id: that is the current
total. The stored table is readable at any time, and a batch appears in it
whole once its write commits. Progress (source offsets and state) lives in the
query's checkpoint folder, so a restart resumes after the last committed
batch.

Slices are merged as in a binary counter: every second batch takes the one
before it into its slice, every fourth the three before it, and so on. Half of
all batches write only the keys they touched, and the number of slices grows
with the logarithm of the number of batches. A new slice takes the place of one
whose rows were merged into another long before, so nothing is deleted that
readers need, and a batch never writes the slices it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import current_rows

BATCH = "batch_id"
SLOT = "slot"
#: Slices of each size that stay; the smallest are replaced after twice as many batches.
KEPT = 4


def slot_of(number: int) -> int:
    """Where the slice of the ``number``-th batch is kept, counted from 1.

    It covers as many batches as the greatest power of two that divides ``number``.
    """
    size = (number & -number).bit_length() - 1
    return size * KEPT + (number >> size + 1) % KEPT


def merged_slots(number: int) -> list[int]:
    """The slots whose slices the ``number``-th batch merges with its own rows."""
    covered = number & -number
    return [slot_of(number - (1 << i)) for i in range(covered.bit_length() - 1)]


class CurrentTotals:
    """A stored table of per-key totals written by a streaming aggregation."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], ddl: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.ddl = ddl

    @property
    def table_path(self) -> str:
        return f"{self.root}/totals"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        number = int(batch_id) + 1
        rows = batch.withColumn(BATCH, F.lit(number - 1).cast("bigint"))
        earlier = merged_slots(number)
        if earlier:
            rows = self._latest(rows.unionByName(self._slices(batch.sparkSession).where(F.col(SLOT).isin(earlier)).drop(SLOT)))
        (rows.withColumn(SLOT, F.lit(slot_of(number))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(SLOT).parquet(self.table_path))

    def start(self, stream: DataFrame, measures: dict[str, Column], available_now: bool = True,
              query_name: str | None = None) -> StreamingQuery:
        """Start the aggregation of ``stream`` by the keys into this table."""
        totals = stream.groupBy(*self.keys).agg(*[e.alias(n) for n, e in measures.items()])
        writer = (totals.writeStream.outputMode("update").foreachBatch(self._write_batch)
                  .option("checkpointLocation", self.checkpoint_path))
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _slices(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{self.ddl}, {BATCH} BIGINT, {SLOT} INT").parquet(self.table_path)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The row of the greatest batch id for each key.

        An aggregation, not a window: ``max`` over a struct led by the batch id
        combines map-side, so a hot key costs one row per task.
        """
        return current_rows(rows, self.keys, order_col=BATCH, keep_order_col=True)

    def current(self) -> DataFrame:
        """One row per key: the totals of the latest batch that touched it."""
        return self._latest(self._slices(self.spark).drop(SLOT)).drop(BATCH)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process what is there, and stop it."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
