"""Incremental load of newly landed retail delivery files.

The landing area receives ``<root>/retail/<DAY>/<BATCH>/<kind>.csv`` files.
A file stream source (``binaryFile``) lists the area on every trigger and
hands each new path over exactly once; the paths already taken are kept in
the query's checkpoint, so a restart resumes after the last committed batch
and a file is never read twice.

Each micro-batch goes through the same load as the daily batch job: parse
every line against its kind's schema, reject a whole file on any bad line
(recorded in the quarantine and the load log, and not retried), append the
accepted rows, and rebuild the current dimensions. Rows are stored by file, so
a replayed batch replaces its own rows instead of adding them twice. The stream
itself carries only paths; files are read in splits, whatever their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.loading import load_area, rebuild_dimensions
from shoplens.plans.warehouse import Warehouse
from shoplens.sources.landing import lines_from_folder
from shoplens.streaming.totals import run_to_end

BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

# New files taken per micro-batch: a day brings four retail files per batch folder.
MAX_FILES_PER_TRIGGER = 64


class RetailFileLoader:
    """Loads new retail files under ``landing`` into the warehouse ``wh``."""

    def __init__(self, wh: Warehouse, landing: str, checkpoint: str | None = None):
        self.wh = wh
        self.landing = landing.rstrip("/")
        self.checkpoint = checkpoint or f"{wh.root}/incremental_checkpoint"

    def _load_batch(self, files: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in files.collect()]  # MAX_FILES_PER_TRIGGER at most
        load_area(self.wh, lines_from_folder(self.wh.spark, self.landing, paths), "retail")
        rebuild_dimensions(self.wh, "latest")

    def run(self, available_now: bool = True):
        """Start the stream; with ``available_now`` take what has landed and stop."""
        files = (self.wh.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                 .option("pathGlobFilter", "*.csv")
                 .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
                 .load(f"{self.landing}/retail/*/*").select("path"))
        writer = (files.writeStream.foreachBatch(self._load_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            query = writer.trigger(availableNow=True).start()
            run_to_end(query)
            return None
        return writer.start()


def load_new_retail_files(spark: SparkSession, wh: Warehouse, landing: str) -> DataFrame:
    """Take every retail file landed since the last run; the sales rows loaded so far."""
    RetailFileLoader(wh, landing).run(available_now=True)
    return wh.loaded("sales")
