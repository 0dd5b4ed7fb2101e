"""The landing area: delivered files, their manifest, and their lines.

Deliveries land as ``<root>/<area>/<DAY>/<BATCH>/<kind>.csv``. The jobs read
them as rows of ``file_name`` (relative to the root), ``line_no`` (1-based)
and ``line`` (without its LF), the same shape as a stored table of landed
lines, so the parse and load logic is shared by both.

Files are read in splits, so one large file is shared by several tasks. A line's
number is its place within its split plus the lines of the splits before it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def relative_name(path: Column, root: str) -> Column:
    """The part of a file's path after ``root``, which may be written with or without its scheme."""
    below = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).strip("/")
    return F.regexp_extract(path, "/" + re.escape(below) + r"/(.*)$", 1)


def files_in_folder(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files under ``root``: ``file_name, path, length, modified``.

    Only the listing is read, not the files.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(root))
    return files.select(relative_name(F.col("path"), root).alias("file_name"), "path",
                        F.col("length").cast("bigint").alias("length"), F.col("modificationTime").alias("modified"))


def lines_from_folder(spark: SparkSession, root: str, paths: Sequence[str] | None = None) -> DataFrame:
    """The lines of the delivered CSV files under ``root``, or only of those at ``paths``.

    Lines end with LF alone; what follows the last LF is a line unless it is
    empty. Bytes that are no UTF-8 stay as they are, for the parser to find.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    # Places within a split are compared with each other only, so it doesn't matter where a task's ids begin.
    read = reader.text(list(paths) if paths else root).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    splits = read.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    name = relative_name(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), root)
    # One row for each split, so the lines need not move to get their numbers.
    return read.join(F.broadcast(shifts), ["path", "split"]).select(name.alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), "line")


def manifest_of_lines(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, size_bytes`` (UTF-8 bytes of each line plus its LF)."""
    return lines.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("size_bytes"))
