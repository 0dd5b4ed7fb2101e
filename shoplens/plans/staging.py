"""Looking at delivered files before (or instead of) loading them.

* the manifest lists each delivered file with its size;
* the quoted and plain scans read the food order files into typed rows,
  flagging lines that do not parse, under the two declared CSV formats;
* the positional query reads retail sales files as untyped fields ``c1..c7``;
* the quarantine lists every bad line of every file with its reason.

Delivered files are given as landed lines (``file_name, line_no, line``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.sources.csv_lines import bad_line_reasons, parse_kind, positional_fields
from shoplens.sources.landing import manifest_of_lines
from shoplens.sources.tables import landed_lines


def scan_orders(lines: DataFrame, quoted: bool) -> DataFrame:
    """Every data line of every food orders file as typed columns or a flagged bad line."""
    parsed = parse_kind(lines, "food", "orders", quoted=quoted)
    return parsed.select("file_name", "line_no", *schemas.field_names(schemas.FOOD_ORDER_FEED), "bad_line")


def manifest(lines: DataFrame) -> DataFrame:
    """One row per delivered file: ``file_name, size_bytes``."""
    return manifest_of_lines(lines)


def positional(lines: DataFrame) -> DataFrame:
    """Retail sales files by field position ``c1..c7``, all text, no line rejected."""
    return positional_fields(lines, "retail", "sales", 7)


def load_quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line of every delivered file with its reason."""
    return bad_line_reasons(lines)


def csv_scan_quoted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Food order files read with optional double-quote enclosure."""
    return scan_orders(landed_lines(spark, folder), quoted=True)


def csv_scan_plain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Food order files read splitting on every comma; quotes are ordinary characters."""
    return scan_orders(landed_lines(spark, folder), quoted=False)


def stage_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered file with its size in bytes."""
    return manifest(landed_lines(spark, folder))


def stage_positional_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retail sales files by field position, all fields text, nothing rejected."""
    return positional(landed_lines(spark, folder))


def load_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad line of every delivered file with its reason."""
    return load_quarantine_lines(landed_lines(spark, folder))
