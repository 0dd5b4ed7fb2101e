"""Removal of passages that repeat across documents, by content-defined chunks of lines.

Texts are first wrapped into short lines, at line ends and behind marks and long
words, so that a passage is seen wherever in a paragraph it stands. A rolling
hash over the hashes of two lines stands for each gap between lines, and the
text is cut where it is lower than at both gaps beside it: every third gap or
so, never two in a row. So a passage is cut alike whatever is before it.

Chunks that an earlier document has count as known. Known chunks in a row form a
passage, and passages of some length are removed after their bytes have been
compared. A few words at either end of a passage share a chunk with the text
around it and stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import read_table, stored, unused

#: Where a text is wrapped: behind line ends, marks and words of eight and more characters. That white space comes
#: before is looked at first, which rules out most places soon.
WRAP = r"(?<=\s)(?:(?<=\n)|(?<=[.,;:!?]\s)|(?<=\S{8}\s))"
#: Characters of known chunks in a row from which they are a passage.
PASSAGE_CHARS = 150
KEYS = ["doc_id", "text_hash"]
#: Documents without an id come after all others.
LAST = 2**63 - 1


def lines_of(text: Column) -> Column:
    """The short lines of a text, each with its white space, so that joining them gives the text."""
    return F.split(text, WRAP, -1)


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` looks at it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def chunk_bounds(lines: Column) -> Column:
    """The first line of each chunk, from the lines' ``hashes`` and ``sizes``."""
    gaps = F.transform(lines["hashes"], lambda h, i: F.when(i > 0, F.xxhash64(F.get(lines["hashes"], i - 1), h)))
    long = lambda i: F.coalesce(F.get(lines["sizes"], i) >= PASSAGE_CHARS, F.lit(False))
    low = lambda g, gap, i: (gap < F.get(g, i - 1)) & (gap < F.get(g, i + 1))
    return given(gaps, lambda g: F.array_compact(F.transform(
        g, lambda gap, i: F.when((i == 0) | long(i) | long(i - 1) | low(g, gap, i), i))))


def chunks_of(docs: DataFrame) -> DataFrame:
    """The chunks of every text: first line, numbers of lines and characters, and hash."""
    def chunks(lines: Column, starts: Column) -> Column:
        def chunk(start: Column, i: Column) -> Column:
            size = F.coalesce(F.get(starts, i + 1), F.size(lines["hashes"])) - start
            own = lambda name: F.slice(lines[name], start + 1, size)
            return F.struct(start.alias("start"), size.alias("size"), F.xxhash64(own("hashes")).alias("chunk"),
                            F.aggregate(own("sizes"), F.lit(0), lambda a, b: a + b).alias("chars"))

        return F.transform(starts, chunk)

    hashed = lambda lines: F.struct(F.transform(lines, lambda l: F.xxhash64(l)).alias("hashes"),
                                    F.transform(lines, lambda l: F.length(l)).alias("sizes"))
    found = given(lines_of(F.col("text")), lambda lines: given(
        hashed(lines), lambda own: given(chunk_bounds(own), lambda starts: chunks(own, starts))))
    return docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(found))


def known_passages(chunks: DataFrame) -> DataFrame:
    """Chunks that occur more than once; ``gone`` marks those that lie in a passage known from before."""
    order = F.coalesce("doc_id", F.lit(LAST))
    often = stored(chunks.groupBy("chunk").agg(F.count("*").alias("n"), F.min(order).alias("first")).where("n > 1").drop("n"),
                   "line_repeats")
    # Rows that are equal in id and text have equal chunks, which are one chunk each.
    found = chunks.join(often, "chunk").repartition(*KEYS).distinct()
    in_order = Window.partitionBy(*KEYS, "known").orderBy("start")
    begins = F.coalesce(F.lag(F.col("start") + F.col("size")).over(in_order) != F.col("start"), F.lit(True)).cast("int")
    return (found.withColumn("known", order > F.col("first"))
            .withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
            .withColumn("length", F.sum("chars").over(Window.partitionBy(*KEYS, "known", "run")))
            .select(*KEYS, "start", "size", "chunk", (F.col("known") & (F.col("length") >= PASSAGE_CHARS)).alias("gone")))


def unequal_chunks(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The hashes that stand for chunks with different bytes: hardly ever any."""
    wanted = found.join(found.where("gone").select("chunk").distinct(), "chunk", "left_semi")
    places = wanted.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "size", "chunk")).alias("found")).toDF("_id", "_hash", "found")
    texts = docs.select("doc_id", "text").join(
        places, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    own = lambda lines, f: F.array_join(F.slice(lines, f["start"] + 1, f["size"]), "")
    bytes_of = texts.select(F.inline(given(lines_of(F.col("text")), lambda lines: F.transform(
        "found", lambda f: F.struct(f["chunk"].alias("chunk"), own(lines, f).alias("own"))))))
    return bytes_of.groupBy("chunk").agg(F.min("own").alias("least"), F.max("own").alias("most")).where("least != most").select("chunk")


def without_repeated_passages(docs: DataFrame, removed: str = "removed_chars") -> DataFrame:
    """All documents, without passages that an earlier document already has.

    The order is that of ``doc_id``, nulls last; documents that share an id take
    nothing from each other. All columns stay, whatever they are called;
    ``n_chars``, where there is one, counts the new text, and ``removed``, the
    number of characters taken away, is added or replaces a column of that name.
    Texts without such passages, null and empty ones among them, stay as they
    are, also where they repeat themselves.
    """
    texts = docs.select("doc_id", "text")
    found = stored(known_passages(stored(chunks_of(texts), "line_chunks")), "line_passages")
    gone = found.where("gone").join(stored(unequal_chunks(texts, found), "line_unequal"), "chunk", "left_anti")
    own_id, own_hash, own_cuts, own_text = unused(docs, "id", "hash", "cuts", "kept")
    cuts = gone.groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("start", "size")))).toDF(own_id, own_hash, own_cuts)
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_hash))

    def kept(lines: Column) -> Column:
        """What stands between the cuts, and behind the last one."""
        end = lambda i: F.when(i < 0, 0).otherwise(F.get(own_cuts, i)["start"] + F.get(own_cuts, i)["size"])
        between = F.transform(own_cuts, lambda c, i: F.slice(lines, end(i - 1) + 1, c["start"] - end(i - 1)))
        behind = F.slice(lines, end(F.size(own_cuts) - 1) + 1, F.size(lines))
        return F.array_join(F.concat(F.flatten(between), behind), "")

    changed = F.col(own_cuts).isNotNull()
    out = docs.join(cuts, same, "left").withColumn(
        own_text, F.when(changed, given(lines_of(F.col("text")), kept)).otherwise(F.col("text")))
    out = out.withColumn(removed, F.when(changed, F.length("text") - F.length(own_text)).otherwise(0)).withColumn("text", F.col(own_text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return out.select(*[c for c in docs.columns if c != removed], removed)


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated passages; see :func:`without_repeated_passages`."""
    return without_repeated_passages(read_table(spark, folder, "documents"))
