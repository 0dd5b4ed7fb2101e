"""Document fingerprints from quartiles of bucket counts.

Triplets of bytes (a byte, the second and the fifth after it) are hashed into
buckets and counted. The fingerprint keeps for each bucket only the quartile of
its count among all buckets, and the text's length on a logarithmic scale. Small
edits move few buckets to another quartile, so two fingerprints are compared by
the squared differences of their quartiles, measured against what unrelated
texts would have, and by their lengths.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import read_table, ship_package, slices
from shoplens.llm.ranges import below

BUCKETS = 512
#: Documents in a block of neighbouring ids, and blocks, at most.
BLOCK_ROWS = 1000
MOST_BLOCKS = 10_000


def quartiles(text: str) -> np.ndarray:
    """The length step, then the quartile (0 to 3) of each bucket."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    # Eight steps to a doubling of the length, four quarters of a byte in four places.
    step = min(255, round(8 * math.log2(len(data) + 1)))
    length = [step >> 6, step >> 4 & 3, step >> 2 & 3, step & 3]
    triplets = data[:-5] << 16 | data[2:-3] << 8 | data[5:]
    counts = np.bincount(triplets * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    return np.concatenate((length, (counts[:, None] > cuts).sum(axis=1))).astype(np.uint8)


def as_hex(codes: np.ndarray) -> str:
    return (codes.reshape(-1, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 for fingerprints that differ as unrelated texts do, or more, to 1 for equal ones."""
    if (a == b).all():
        return 1.0
    steps = [int(c[:4] @ np.array([64, 16, 4, 1])) for c in (a, b)]
    x, y = a[4:].astype(float), b[4:].astype(float)
    # Quartiles drawn independently differ by the sum of both variances and the squared difference of means.
    chance = x.var() + y.var() + (x.mean() - y.mean()) ** 2
    alike = 1 - ((x - y) ** 2).mean() / chance if chance else 0.0
    return max(0.0, alike) * 2 ** (-abs(steps[0] - steps[1]) / 32)


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in blocks of neighbouring ids, sorted so that each is followed by the next lower id.

    Splitters between blocks are ids that occur, so the highest document of a
    block is the one at its splitter: it also goes, marked ``guard``, behind the
    block above. The highest of all goes behind the lowest block.
    """
    blocks = min(MOST_BLOCKS, max(1, docs.count() // BLOCK_ROWS))
    shares = [i / blocks for i in range(1, blocks)] or [1.0]
    near = docs.agg(F.percentile_approx("doc_id", shares, 20 * blocks)).first()[0]
    # Quantiles of large ids are rounded: the highest id of each block is the true splitter.
    rough = below(F.lit(sorted(set(near or [0]))), F.col("doc_id"), blocks)
    bounds = sorted(r.last for r in docs.where("doc_id is not null").groupBy(rough).agg(F.max("doc_id").alias("last")).collect())
    splitters = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    block = below(splitters, F.col("doc_id"), blocks + 1)
    own = F.struct(F.col("block"), F.lit(False).alias("guard"))
    above = F.struct(((F.col("block") + 1) % max(1, len(bounds))).alias("block"), F.lit(True).alias("guard"))
    at_splitter = F.col("doc_id") == F.get(splitters, F.col("block"))
    placed = docs.select("doc_id", "text", block.alias("block")).select(
        "doc_id", "text", F.inline(F.when(at_splitter, F.array(own, above)).otherwise(F.array(own))))
    return placed.repartition("block").sortWithinPartitions("block", "guard", F.desc("doc_id"), F.xxhash64("text"))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of the following one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def digests(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited version ends in the start of the next document by falling id
    (after the last one comes the first). Columns: ``doc_id``; ``n_chars``;
    ``edited_sha256``; ``fingerprint`` and ``edited_fingerprint``; and the
    likeness of the fingerprint to the edited version's and to the next
    document's, ``near_edited`` and ``near_next``. A null text counts as empty.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        before = None
        for batch in batches:
            for part in slices(batch, "text"):
                done = []
                columns = (part.column(c).to_pylist() for c in ("doc_id", "text", "block", "guard"))
                for doc_id, text, block, guard in zip(*columns):
                    text = text or ""
                    codes = quartiles(text)
                    if before and before[2] == block:
                        done.append(row(*before, text, codes))
                    before = None if guard else (doc_id, text, block, codes)
                if done:
                    yield pa.RecordBatch.from_pylist(done)
        if before:  # only where no document has an id
            yield pa.RecordBatch.from_pylist([row(*before, "", quartiles(""))])

    def row(doc_id, text, block, codes, following, following_codes) -> dict:
        changed = edited(text, following)
        changed_codes = quartiles(changed)
        return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
                "fingerprint": as_hex(codes), "edited_fingerprint": as_hex(changed_codes),
                "near_edited": likeness(codes, changed_codes), "near_next": likeness(codes, following_codes)}

    ship_package(docs.sparkSession)
    return with_next(docs).mapInArrow(rows, schema)


def digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents; see :func:`digests`."""
    return digests(read_table(spark, folder, "documents"))
