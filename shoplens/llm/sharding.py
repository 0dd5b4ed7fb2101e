"""Shards of nearly equal size, by sampled splitters.

Documents are keyed by a hash of their text, so that equal texts lie together.
A sample of keys, drawn by size, gives the boundaries of many small ranges of
about the same number of bytes. Exact sizes are then counted: a range that is
overfull is divided further, and a text with very many copies is taken out of its
range and placed alone, whole if a shard can hold it. The pieces are given to
shards, largest first, always to the lightest shard.

Only one row for each range is ever brought together. All choices follow from
hashes, so a task that runs again decides alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import read_table, stored
from shoplens.llm.ranges import below

SHARDS = 24
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 32
#: A range with more than this part of a shard, in bytes or rows, is divided; so is the numbering of a text's copies.
OVERFULL = 1 / 8
#: Bytes that a document takes besides its text.
OVERHEAD = 8
LAW = "bytes"


def key_of(text: Column) -> Column:
    """A hash of 53 bits: quantiles are computed as floating-point numbers, which hold no more exactly."""
    return F.shiftrightunsigned(F.xxhash64(text), 11)


def splitters_of(sized: DataFrame, ranges: int) -> list[int]:
    """Boundaries between ranges of about equal size, from keys drawn with a chance in proportion to size."""
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "key", F.lit("sample")), 11) / F.lit(float(1 << 53))
    total = sized.agg(F.sum("size")).first()[0] or 1
    drawn = sized.where(chance * total < F.col("size") * (ranges * SAMPLES_PER_RANGE))
    shares = [(i + 1) / ranges for i in range(ranges)]
    return sorted(set(drawn.agg(F.percentile_approx("key", shares, 10 * ranges)).first()[0] or []))


def spread(pieces: DataFrame, shards: int) -> DataFrame:
    """Give each piece (``group``, ``part``, ``bytes``, ``rows``) a ``shard`` and its first slot there.

    Largest first, each piece goes to the lightest shard. ``pieces`` has a few
    rows for each range, whatever the number of documents.
    """
    ordered = F.sort_array(F.collect_list(F.struct("bytes", "group", "part", "rows")), asc=False).alias("pieces")
    none = F.array_repeat(F.lit(0).cast("bigint"), shards)
    start = F.struct(none.alias("bytes"), none.alias("rows"),
                     F.array().cast("array<struct<group:bigint,part:int,shard:int,first:bigint>>").alias("placed"))

    def place(done, piece):
        shard = (F.array_position(done["bytes"], F.array_min(done["bytes"])) - 1).cast("int")
        added = lambda old, new: F.transform(old, lambda x, i: F.when(i == shard, x + new).otherwise(x))
        own = F.struct(piece["group"].alias("group"), piece["part"].alias("part"), shard.alias("shard"),
                       F.get(done["rows"], shard).alias("first"))
        return F.struct(added(done["bytes"], piece["bytes"]).alias("bytes"), added(done["rows"], piece["rows"]).alias("rows"),
                        F.concat(done["placed"], F.array(own)).alias("placed"))

    return pieces.agg(ordered).select(F.inline(F.aggregate("pieces", start, place)["placed"]))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards with nearly equal numbers of bytes.

    Columns: ``doc_id``; ``size``, the bytes of the text and 8 more;
    ``text_crc32``; ``law``, always ``bytes``; ``shard`` from 0; ``slot``, the
    place in the shard, gapless from 0; and ``grown_shard``, null, as another
    number of shards deals all documents anew. Equal texts share a shard, unless
    they don't fit into one. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), key_of(text).alias("key")), "sharding_sizes")
    bounds = splitters_of(sized, shards * RANGES_PER_SHARD)
    splitters = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    ranged = stored(sized.withColumn("range", below(splitters, F.col("key"), max(1, len(bounds)))), "sharding_ranges")

    total = ranged.agg(F.sum("size"), F.count("*")).first()
    shard_bytes, shard_rows = ((x or 1) / shards for x in total)
    most_bytes, most_rows = shard_bytes * OVERFULL, shard_rows * OVERFULL
    sizes = [F.sum("size").alias("bytes"), F.count("*").alias("rows")]
    # At most shards / OVERFULL texts have so many bytes, and as many have so many rows.
    common = stored(ranged.groupBy("key").agg(*sizes).where((F.col("bytes") > most_bytes) | (F.col("rows") > most_rows)).select(
        "key", F.when(F.col("bytes") > shard_bytes, F.ceil(F.col("bytes") / most_bytes)).otherwise(1).alias("copies_parts"),
        F.ceil(F.col("rows") / most_rows).alias("chunks")), "sharding_common")
    rest = ranged.join(F.broadcast(common), "key", "left_anti").groupBy("range").agg(*sizes).select(
        "range", F.ceil(F.greatest(F.col("bytes") / most_bytes, F.col("rows") / most_rows)).alias("parts"))

    alone = F.col("chunks").isNotNull()
    divided = ranged.join(F.broadcast(common), "key", "left").join(F.broadcast(rest), "range", "left").withColumns({
        "group": F.when(alone, F.col("key") + len(bounds) + 1).otherwise(F.col("range")).cast("bigint"),
        "part": F.when(alone, F.pmod(F.xxhash64("doc_id", "key"), "copies_parts")).otherwise(F.pmod(F.xxhash64("key"), "parts")).cast("int"),
        "chunk": F.when(alone, F.pmod(F.xxhash64("key", "doc_id"), "chunks")).otherwise(0).cast("int")})
    pieces = ["group", "part"]
    chunks = stored(divided.groupBy(*pieces, "chunk").agg(*sizes), "sharding_pieces")
    placed = spread(chunks.groupBy(*pieces).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")), shards)
    before = Window.partitionBy(*pieces).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    plan = chunks.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).join(F.broadcast(placed), pieces).select(
        *pieces, "chunk", "shard", (F.col("first") + F.col("before")).alias("first"))
    place = F.row_number().over(Window.partitionBy(*pieces, "chunk").orderBy("key", "doc_id"))
    return (divided.withColumn("place", place).join(F.broadcast(stored(plan, "sharding_plan")), [*pieces, "chunk"])
            .select("doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard",
                    (F.col("first") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards; see :func:`shard`."""
    return shard(read_table(spark, folder, "documents"))
