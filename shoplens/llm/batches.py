"""Helpers that the text operators share: reading, storing and Python passes."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.session import new_run_root

#: UTF-8 bytes of text that a Python pass holds at once, one longer text aside.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    What was computed is then neither computed twice nor lost with an executor.
    """
    path = new_run_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        free.append(name)
    return free


def ship_package(spark: SparkSession) -> None:
    """Let Spark's Python workers import this package, wherever they run: once for each context."""
    context = spark.sparkContext
    if not getattr(context, "_shoplens_shipped", False):
        root = Path(__file__).resolve().parents[2]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/shoplens", "zip", root, "shoplens")
        context.addPyFile(archive)
        context._shoplens_shipped = True


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, columns_of: Callable[[pa.RecordBatch], dict], schema: str,
              text: str = "text") -> DataFrame:
    """Apply ``columns_of`` to slices of rows; it returns the output columns as lists or arrays."""
    ship_package(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_pydict(columns_of(part), schema=arrow)

    return df.mapInArrow(run, fields)
