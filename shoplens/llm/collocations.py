"""Phrases whose words belong together, found by mining shards of the corpus.

A phrase that is frequent in a whole language is frequent in at least one of its
shards, if a shard asks for its share of the support. So every task mines the
texts it reads shard by shard, completely, at the lowered support; the phrases
that are frequent somewhere are united, and all of these are then counted
exactly over the whole corpus.

Each shard reports the phrases that are common everywhere, and asks for less the
more shards there are. So shards are few and large: a task reads as much as the
number of cores allows, and counts a shard block by block, keeping only hashes.

Two more things keep this small at any size. A shard also reports how often it has a
phrase; what the other shards can hold at most is known, so a phrase that can't
reach the support in sum is dropped at once, also where there are so many shards
that each asks for a single occurrence. And phrases of three and more words are
mined after words and pairs, where all pairs in them may be frequent.

Candidates reach the tasks as a filter of fixed size, which lets a few others
through; these are counted too and go for their counts, so they do no harm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import read_table, ship_package, slices, stored
from shoplens.llm.word_hashes import byte_kinds, phrase_hashes, words_in
from shoplens.operators import salted_join

SUPPORT = 100
MOST_WORDS = 5
MOST_ROWS = 2000
UNKNOWN = "und"
KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

#: Bytes of text in a task's shards, one for each language; tasks read less where cores would be idle.
SHARD_BYTES = 128 << 20
TASKS_PER_CORE = 2
#: Bytes of text in a block, one longer text aside; of blocks whose phrases are only counted; and of text that is hashed at once.
BLOCK_BYTES = 16 << 20
COUNTED_BYTES = 8 << 20
HASHED_BYTES = 1 << 20
#: Ranges of hashes whose counts are summed one after the other.
HASH_RANGES = 16
#: Languages that shards know the size of; others have shards that ask for one occurrence.
SIZED_LANGUAGES = 1000
#: The filter of candidates: bits, a multiple of 32768, and bits for each candidate.
FILTER_BITS = 1 << 27
PROBES = 3
#: Parts that a language's phrases are first ranked in.
RANKED_PARTS = 128


class Block:
    """Texts of one language: hashes of their words, and on request the words themselves."""

    def __init__(self, texts: list[bytes]):
        self.texts, self.offsets = [], [0]
        parts, pieces, held, size = [], 0, [], 0
        for text in [*texts, None]:
            if text is None or size + len(text) > HASHED_BYTES and held:
                joined = b".".join(held).translate(LOWER)
                words, starts, ends, own = words_in(joined, KINDS)
                parts.append((words, *((x + before).astype(np.int32) for x, before in (
                    (starts, self.offsets[-1]), (ends, self.offsets[-1]), (own, pieces)))))
                pieces += len(joined) + 1
                self.texts.append(joined)
                self.offsets.append(self.offsets[-1] + len(joined))
                held, size = [], 0
            if text is not None:
                held.append(text)
                size += len(text)
        self.words, self.starts, self.ends, self.pieces = (np.concatenate(p) for p in zip(*parts))

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        return phrase_hashes(self.words, self.pieces, length)

    def text_at(self, place: int, length: int) -> str:
        """The phrase at a place, its words joined by single spaces."""
        start, end = self.starts[place], self.ends[place + length - 1]
        part = int(np.searchsorted(self.offsets, start, side="right")) - 1
        return b" ".join(self.texts[part][start - self.offsets[part]:end - self.offsets[part]].split()).decode("utf-8", "replace")


def blocks(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[tuple[str, int, Block]]:
    """The language, bytes and content of each block of a task's rows."""
    held: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    for batch in (part for b in batches for part in slices(b, "text")):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            held[lang].append(text)
            sizes[lang] += len(text)
        for lang in [k for k, size in sizes.items() if size >= most]:
            yield lang, sizes.pop(lang), Block(held.pop(lang))
        # Many rare languages together count as one large one.
        if sum(sizes.values()) >= 2 * most:
            yield from ((lang, sizes.pop(lang), Block(held.pop(lang))) for lang in list(held))
    yield from ((lang, sizes[lang], Block(texts)) for lang, texts in held.items())


class PhraseFilter:
    """A set of hashes in a fixed number of bits: it holds all that were put in, and hardly any others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def of(hashes: DataFrame) -> PhraseFilter:
        """The filter of a column ``phrase``; only its bits reach the caller."""
        probes = F.explode(F.array(*(F.pmod(F.shiftrightunsigned("phrase", 20 * i), F.lit(FILTER_BITS)) + 1 for i in range(PROBES))))
        maps = hashes.select(probes.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()  # at most FILTER_BITS / 32768 rows
        bits = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
        for row in maps:
            bits[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
        return PhraseFilter(bits.reshape(-1))

    def __or__(self, other: PhraseFilter) -> PhraseFilter:
        return PhraseFilter(self.bits | other.bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for i in range(PROBES):
            bit = (hashes >> np.uint64(20 * i)) & np.uint64(FILTER_BITS - 1)
            found &= (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def places_with_known_pairs(block: Block, known: PhraseFilter, longest: int) -> list[np.ndarray]:
    """For each length from 2 on the places where all pairs of neighbouring words may be frequent."""
    hashes, whole = block.phrases(2)
    pairs = known.holds(hashes) & whole
    found = [pairs]
    while len(found) < longest - 1:
        found.append(found[-1][:-1] & pairs[len(found):])
    return found


def language_sizes(texts: DataFrame) -> dict[str, int]:
    """The bytes of text in each of the largest languages."""
    sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).where("size > 0")
    return dict(map(tuple, sizes.orderBy(F.desc("size")).limit(SIZED_LANGUAGES).collect()))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, and how often each occurs."""
    own = np.sort(hashes)
    first = np.flatnonzero(np.diff(own, prepend=own[:1] ^ np.uint64(1)))
    return own[first], np.diff(first, append=len(own)).astype(np.int32)


def shards(batches: Iterator[pa.RecordBatch], lengths: range, pairs: PhraseFilter | None = None, most: int = SHARD_BYTES,
           block_bytes: int = COUNTED_BYTES) -> Iterator[tuple[str, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """The language and bytes of each shard of a task's rows, and the phrases counted in each of its blocks, as from :func:`distinct`."""
    sizes: dict[str, int] = defaultdict(int)
    counted: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    for lang, size, block in blocks(batches, block_bytes):
        fitting = places_with_known_pairs(block, pairs, lengths[-1]) if pairs else None
        for length in lengths:
            hashes, whole = block.phrases(length)
            counted[lang].append(distinct(hashes[fitting[length - 2] & whole if fitting else whole]))
        sizes[lang] += size
        if sum(sizes.values()) >= most:
            yield from ((k, sizes.pop(k), counted.pop(k)) for k in list(counted))
    yield from ((k, sizes.pop(k), counted.pop(k)) for k in list(counted))


def summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all blocks with the sums of their counts, a range of hashes at a time."""
    bounds = np.arange(1, HASH_RANGES, dtype=np.uint64) * np.uint64(2**64 // HASH_RANGES)
    cuts = [[0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)] for hashes, _ in counted]
    for i in range(HASH_RANGES):
        hashes, counts = (np.concatenate([part[cut[i]:cut[i + 1]] for part, cut in zip(parts, cuts)]) for parts in zip(*counted))
        if len(hashes):
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1)))
            yield hashes[first], np.add.reduceat(counts[order], first, dtype=np.int64)


def in_large_parts(texts: DataFrame, size: int) -> DataFrame:
    """The texts, of ``size`` bytes in all, in no more partitions than cores or memory ask for."""
    return texts.coalesce(max(TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism, -(-size // SHARD_BYTES)))


def reports(texts: DataFrame, size_of: dict[str, int], lengths: range, support: int, pairs: PhraseFilter | None = None) -> DataFrame:
    """``lang, phrase, more``: phrases frequent in a shard, by how much more often they occur than other phrases may.

    The row with the phrase null has what these others may have.
    """
    known = texts.sparkSession.sparkContext.broadcast(pairs)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.int64()), ("more", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, size, counted in shards(batches, lengths, known.value):
            # Other shards have a phrase that they don't report less often than this in sum over all shards.
            least = max(1, -(-support * size // size_of[lang])) if lang in size_of else 1
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [None], "more": [least - 1]}, schema=schema)
            for hashes, counts in summed(counted):
                often = counts >= least
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * int(often.sum()), "phrase": hashes[often].view(np.int64), "more": counts[often] - least + 1}, schema=schema)

    return texts.mapInArrow(run, "lang string, phrase bigint, more bigint")


def mined(texts: DataFrame, size_of: dict[str, int], lengths: range, support: int, pairs: PhraseFilter | None = None) -> DataFrame:
    """Hashes of the phrases that may be frequent; with ``pairs`` given, only where all pairs in them may be."""
    found = stored(reports(texts, size_of, lengths, support, pairs).groupBy("lang", "phrase").agg(F.sum("more").alias("more")), "phrase_shards")
    unseen = F.broadcast(found.where("phrase is null and more > 0").select("lang", F.col("more").alias("unseen")))  # SIZED_LANGUAGES rows at most
    return found.where("phrase is not null").join(unseen, "lang", "left").where(
        F.col("more") + F.coalesce("unseen", F.lit(0)) >= support).select("phrase")


def exact_counts(texts: DataFrame, candidates: PhraseFilter, longest: int, support: int) -> DataFrame:
    """``lang, phrase, words, count`` of all frequent phrases of up to ``longest`` words.

    The row with the phrase null has the number of all words of the language.
    """
    known = texts.sparkSession.sparkContext.broadcast(candidates)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, block in blocks(batches):
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [None], "words": [0], "count": [len(block.words)]}, schema=schema)
            for length in range(1, longest + 1):
                hashes, whole = block.phrases(length)
                places = np.flatnonzero(known.value.holds(hashes) & whole)
                _, first, counts = np.unique(hashes[places], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(first), "phrase": [block.text_at(p, length) for p in places[first].tolist()],
                    "words": [length] * len(first), "count": counts}, schema=schema)

    counted = texts.mapInArrow(run, "lang string, phrase string, words int, count bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where((F.col("count") >= support) | F.col("phrase").isNull())


def part_of(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases of two and more words, cut where the score is lowest."""
    words = F.split("phrase", " ")
    numbers = counts.select(F.struct("lang", "phrase").alias("part"), F.col("count").alias("found"))
    cuts = counts.where("words > 1").select("lang", "phrase", F.col("count").alias("a"), words.alias("own"),
                                            F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), part_of(F.col("own"), 1, F.col("k")).alias("text")),
        F.struct(F.lit(False).alias("left"), part_of(F.col("own"), F.col("k") + 1, F.size("own")).alias("text")))).alias("side"))
    sides = sides.select("lang", "phrase", "a", "k", "side.left", F.struct("lang", F.col("side.text").alias("phrase")).alias("part"))
    found = salted_join(sides, numbers, "part").groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("left"), F.col("found"))).alias("l"), F.max(F.when(~F.col("left"), F.col("found"))).alias("r"))
    totals = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    score = F.expr("(1000BD * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = salted_join(found, totals, "lang").withColumn("score", score)
    return scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def not_inside_equals(counts: DataFrame) -> DataFrame:
    """Phrases that some longer phrase doesn't hold each time they occur.

    It is enough to look at phrases longer by one word: whatever lies between
    two phrases that occur equally often occurs as often.
    """
    words = F.split("phrase", " ")
    longer = counts.where("words > 2").select("lang", F.explode(F.array(
        part_of(words, 1, F.col("words") - 1), part_of(words, 2, F.col("words") - 1))).alias("phrase"), F.col("count").alias("around"))
    own = counts.where("words > 1").select("lang", "phrase", "count")
    both = own.unionByName(longer, allowMissingColumns=True).groupBy("lang", "phrase").agg(F.max("count").alias("count"), F.max("around").alias("around"))
    return both.where("around is null or around < count").select("lang", "phrase")


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = MOST_WORDS, most: int = MOST_ROWS) -> DataFrame:
    """The phrases of each language whose words go together most, ``most`` at most.

    Columns: ``lang`` (null: ``und``), ``rank`` from 1, ``phrase``; ``a``, how
    often it occurs, at least ``support``; ``l`` and ``r``, how often the parts do
    that it is cut into where that tells most against it; ``n``, the number of
    all words; and ``score``, 1000 times a n / (l r), rounded down. Phrases have
    2 to ``longest`` words and lie between marks and line ends; A-Z count as
    lower case. A phrase that only ever occurs in one longer phrase is left out.
    Null and empty texts have no words; copies of a text all count.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size_of = language_sizes(texts)
    texts = in_large_parts(texts, sum(size_of.values()))
    short = PhraseFilter.of(mined(texts, size_of, range(1, 3), support))
    long = PhraseFilter.of(mined(texts, size_of, range(3, longest + 1), support, short))
    counts = stored(exact_counts(texts, short | long, longest, support), "phrase_counts")
    found = weakest_cuts(counts).join(not_inside_equals(counts), ["lang", "phrase"], "left_semi")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
    ranked = first.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of all documents, by language; see :func:`collocations`."""
    return collocations(read_table(spark, folder, "documents"))
