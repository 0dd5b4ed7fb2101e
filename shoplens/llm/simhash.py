"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

Every document gets a 64-bit fingerprint: bit i is set if it is set in more
than half of the hashes of the document's shingles. Documents are linked when
their fingerprints differ in few bits, and linked documents form components.

Comparison is exact. Different fingerprints are laid out in tiles by the number
of set bits in each of their four 16-bit quarters. Two fingerprints whose
counts differ by more than the radius in sum can't be within the radius, so
only tiles with close counts meet; there numpy compares all fingerprints of one
with all of the other by exclusive-or and bit counts. From each pair of tiles
come only as many links as hold its groups together, never all pairs.
"""

from __future__ import annotations

from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, read_table, stored
from shoplens.llm.components import connected

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Fingerprints in a tile at most, give or take the unevenness of a hash.
TILE = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 if it has no words.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *[e + 1 for e in ends]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])], dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)`` of every document."""
    def columns(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"),
                "print": [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]}

    return map_texts(docs.select("doc_id", "text"), columns, "doc_id bigint, print bigint")


def cell_of(print_: Column) -> Column:
    """The set bits of the four quarters as one number, 8 bits to a count."""
    counts = [F.bit_count(F.shiftrightunsigned(print_, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    return sum((F.shiftleft(c, 8 * i) for i, c in enumerate(counts[1:], 1)), counts[0]).cast("int")


def cell_steps(radius: int) -> list[int]:
    """What to add to a cell's number to reach the cells within the radius, each pair of cells once."""
    around = product(range(-radius, radius + 1), repeat=4)
    steps = {sum(d << (8 * i) for i, d in enumerate(ds)) for ds in around if sum(map(abs, ds)) <= radius}
    return sorted(s for s in steps if s >= 0)


def holding_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of ``a`` and ``b`` that pairs within the radius connect.

    At most one link for each fingerprint: to the first one of its group.
    """
    close = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius
    rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    close = close[np.ix_(rows, columns)]
    both = np.concatenate((a[rows], b[columns]))
    label = np.unique(both, return_inverse=True)[1] if len(both) else np.empty(0, dtype=np.int64)
    first = np.unique(both)
    while len(both):
        here, there = label[:len(rows)], label[len(rows):]
        low = np.concatenate((np.where(close, there, len(first)).min(axis=1),
                              np.where(close, here[:, None], len(first)).min(axis=0)))
        lower = np.minimum(label, low)
        if (lower == label).all():
            break
        label = lower
    return both, first[label]


def links_within(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect what pairs of different fingerprints within the radius connect.

    ``prints`` holds each fingerprint once, in the column ``print``.
    """
    cells = prints.select("print", cell_of(F.col("print")).alias("cell"))
    # At most 17 ** 4 rows: one for each combination of four counts from 0 to 16.
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / tile).alias("parts"))
    placed = cells.join(F.broadcast(parts), "cell").withColumn("part", F.expr("pmod(xxhash64(print), parts)"))
    tiles = stored(placed.groupBy("cell", "part").agg(F.collect_list("print").alias("prints")), "simhash_tiles")
    steps = F.array(*map(F.lit, cell_steps(radius)))
    left = tiles.select(F.col("cell").alias("own"), F.col("part").alias("own_part"), F.col("prints").alias("others"),
                        F.explode(F.transform(steps, lambda s: F.col("cell") + s)).alias("cell"))
    pairs = left.join(tiles, "cell").where("cell != own or own_part <= part").select("others", "prints")

    def compare(batches):
        for batch in batches:
            sides = []
            for column in (batch.column("others"), batch.column("prints")):
                ends = column.offsets.to_numpy()
                values = column.values.to_numpy()
                sides.append([values[x:y] for x, y in zip(ends, ends[1:])])
            found = [holding_links(a, b, radius) for a, b in zip(*sides)]
            a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
            kept = a != b
            yield pa.RecordBatch.from_pydict({"a": a[kept], "b": b[kept]})

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every document.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of a document that links reach, its own
    included. Documents without words, null texts among them, have fingerprint
    zero and are linked like any other.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash_prints")
    first = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash_different")
    roots = connected(links_within(first, radius)).toDF("print", "root")
    grouped = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(grouped.join(smallest, "root").select("print", "component_id"), "simhash_components")
    return marked.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents; see :func:`near_duplicates`."""
    return near_duplicates(read_table(spark, folder, "documents"))
