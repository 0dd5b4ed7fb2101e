"""Batch loads of a landing folder, with a register of the files that were loaded.

Each load lists the folder and reads only files that are new or whose length or
time has changed since the register last saw them. A file whose content is still
the same is not loaded again. What a changed file loaded before is replaced, and
a file with a bad line loads nothing until it comes without it.

The register is written last, so a load that breaks off is simply done again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import current_rows
from shoplens.plans.loading import AREA_TARGETS, load_area
from shoplens.plans.versioned import VersionedTable
from shoplens.plans.warehouse import Warehouse
from shoplens.session import run_concurrently
from shoplens.sources.landing import files_in_folder, lines_from_folder

REGISTER = "file_name STRING, length BIGINT, modified TIMESTAMP, content STRING"
LOADS = "file_name STRING, action STRING, loaded_rows BIGINT, loaded_amount DECIMAL(22,2)"
SKIPPED = "skipped"
#: Tables with an amount, by which a load can be checked.
WITH_AMOUNT = ("sales", "food_orders")


def register_of(wh: Warehouse) -> VersionedTable:
    """What was known of each file after each load; a load adds only what it found changed."""
    return VersionedTable(wh.spark, wh.path("file_register"), REGISTER)


def loads_of(wh: Warehouse) -> VersionedTable:
    """What each load did with each file."""
    return VersionedTable(wh.spark, wh.path("folder_loads"), LOADS)


def known_files(register: VersionedTable) -> DataFrame:
    """The latest entry of each file."""
    return current_rows(register.all_versions(), "file_name", order_col="version")


def contents(lines: DataFrame) -> DataFrame:
    """A fingerprint of each file's lines and their order, added up over its splits."""
    own = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))
    return lines.groupBy("file_name").agg(F.concat_ws(":", F.count("*"), own).alias("content"))


def load_folder(wh: Warehouse, landing: str) -> DataFrame:
    """Load what is new or changed under ``landing``; one row per file: ``file_name, action, loaded_rows, loaded_amount``.

    ``action`` is ``loaded``, ``rejected`` (a bad line; these are in the
    quarantine tables) or ``skipped`` (nothing new). The amount is the sum of
    the file's amounts, where its kind has any.
    """
    register, loads = register_of(wh), loads_of(wh)
    number = (loads.latest_version() or 0) + 1 if loads.exists() else 1
    listed = files_in_folder(wh.spark, landing)
    known = (known_files(register) if register.exists() else wh.spark.createDataFrame([], REGISTER)).select(
        "file_name", F.col("length").alias("known_length"), F.col("modified").alias("known_time"), "content")
    touched = listed.join(known, "file_name", "left").where(
        "known_length is null or known_length != length or known_time != modified").persist(StorageLevel.MEMORY_AND_DISK)
    # One path for each file to read: no more than Spark itself keeps of them when it lists the folder.
    paths = [r.path for r in touched.select("path").collect()]
    done = wh.spark.createDataFrame([], LOADS)
    if paths:
        lines = lines_from_folder(wh.spark, landing, paths)
        found = contents(lines).withColumnRenamed("content", "own")
        seen = touched.join(found, "file_name", "left").withColumn("own", F.coalesce("own", F.lit("0"))).persist(StorageLevel.MEMORY_AND_DISK)
        changed = seen.where("content is null or content != own").select("file_name", "path").persist(StorageLevel.MEMORY_AND_DISK)
        new = changed.select("file_name", "path").collect()
        if new:
            # Each area has its own tables and reads only its own files.
            own = {area: [r.path for r in new if r.file_name.startswith(f"{area}/")] for area in AREA_TARGETS}
            run_concurrently([lambda area=area, paths=paths: load_area(wh, lines_from_folder(wh.spark, landing, paths), area)
                              for area, paths in own.items() if paths])
            done = outcomes(wh).join(changed.select("file_name"), "file_name", "left_semi")
    out = listed.select("file_name").join(done, "file_name", "left").select(
        "file_name", F.coalesce("action", F.lit(SKIPPED)).alias("action"),
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"), "loaded_amount")
    loads.write(out, number)
    if paths:
        register.write(seen.select("file_name", "length", "modified", F.col("own").alias("content")), number)
        for table in (seen, changed):
            table.unpersist()
    touched.unpersist()
    return loads.read(number)


def outcomes(wh: Warehouse) -> DataFrame:
    """The latest state of every file that was ever loaded or rejected."""
    amounts = [wh.loaded(table).groupBy("source_file").agg(F.sum("total_amount").cast("decimal(22,2)").alias("loaded_amount"))
               for table in WITH_AMOUNT]
    logs = [wh.loaded(f"{area}_load_log").select("file_name", F.col("status").alias("action"), "loaded_rows") for area in AREA_TARGETS]
    return logs[0].unionByName(logs[1]).join(
        amounts[0].unionByName(amounts[1]).withColumnRenamed("source_file", "file_name"), "file_name", "left")
