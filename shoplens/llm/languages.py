"""Language identification by hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: the product of their vectors, each rotated by its place. The
sum over a text is its profile, the sum over a language's texts that language's
prototype; a text gets the language whose prototype has the largest cosine.

All sums are of whole numbers, so the same rows give the same model however
Spark deals them out.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, read_table

DIMENSIONS = 512
#: Kinds of letters with a vector of their own; 0 stands for all that is no letter.
SYMBOLS = 64
UNKNOWN = "und"
#: Share of pieces of labelled texts that may score less than is asked of a text in a language that was learned.
LOST_SHARE = 0.001
#: Scores from which the least score for a length is set, at least.
FEWEST_SCORES = 50
#: Steps from 0 to 1 in which scores are counted.
SCORE_STEPS = 10000


@cache
def symbols() -> np.ndarray:
    """The symbol of each code point: a to z their own, other letters share the rest by number."""
    table = np.zeros(0x110000, dtype=np.int32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = 27 + letters % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = range(1, 27)
    return table


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Vectors of pairs of letters (the first two places) and of single letters (the third)."""
    letters = np.random.default_rng(20).choice(np.array([-1, 1], dtype=np.int8), size=(SYMBOLS, DIMENSIONS))
    pairs = np.roll(letters, 2, axis=1)[:, None, :] * np.roll(letters, 1, axis=1)[None, :, :]
    return pairs.reshape(-1, DIMENSIONS), letters


def triples_of(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """A text's different letter triples and how often each occurs; None if it has no letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    found = np.concatenate(([0], symbols()[codes], [0]))
    found = found[np.concatenate(([True], (found[1:] > 0) | (found[:-1] > 0)))]
    if not found.any():
        return None
    return np.unique((found[:-2] * SYMBOLS + found[1:-1]) * SYMBOLS + found[2:], return_counts=True)


def profile(text: str | None) -> np.ndarray | None:
    """The sum of the vectors of a text's letter triples; None if it has no letters."""
    found = triples_of(text)
    if found is None:
        return None
    triples, counts = found
    pairs, letters = letter_vectors()
    return counts.astype(np.float32) @ (pairs[triples // SYMBOLS] * letters[triples % SYMBOLS])


def prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language of ``labelled`` (``text``, ``lang``, none null), from all its texts."""
    def columns(batch: pa.RecordBatch) -> dict:
        sums: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            own = profile(text)
            if own is not None:
                sums[lang] = sums.get(lang, 0) + own.astype(np.int64)
        return {"lang": list(sums), "sums": [s.tolist() for s in sums.values()]}

    parts = map_texts(labelled.select("lang", "text"), columns, "lang string, sums array<bigint>")
    totals = parts.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    found: dict[str, np.ndarray] = {}
    for row in totals.collect():  # DIMENSIONS rows for each language
        found.setdefault(row.lang, np.zeros(DIMENSIONS))[row.pos] = row.total
    return {lang: v / (np.linalg.norm(v) or 1) for lang, v in sorted(found.items())}


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def identify(docs: DataFrame, known: dict[str, np.ndarray], with_length: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text alone.

    The score is the cosine with the language's prototype, 0 at least. Texts
    that are null or have no letters get the language ``und`` and the score 0.
    ``with_length`` adds ``length``, the text's :func:`length_class`.
    """
    names = list(known)
    matrix = np.array(list(known.values())).reshape(len(names), DIMENSIONS)

    def columns(batch: pa.RecordBatch) -> dict:
        found, scores = [], []
        for text in batch.column("text").to_pylist():
            own = profile(text) if names else None
            if own is None:
                found.append(UNKNOWN)
                scores.append(0.0)
            else:
                cosines = matrix @ own / (np.linalg.norm(own) or 1)
                found.append(names[int(cosines.argmax())])
                scores.append(min(1.0, max(0.0, float(cosines.max()))))
        out = {"doc_id": batch.column("doc_id"), "lang_pred": found, "score": scores}
        return out | {"length": [length_class(t) for t in batch.column("text").to_pylist()]} if with_length else out

    schema = "doc_id bigint, lang_pred string, score double"
    return map_texts(docs.select("doc_id", "text"), columns, schema + ", length int" * with_length)


def length_class(text: str | None) -> int:
    """A text's length in half powers of two, as far as it tells the language; -1 without letters.

    Counted are letter triples, repeated ones less: a word said a hundred times
    tells no more than said once.
    """
    found = triples_of(text)
    if found is None:
        return -1
    counts = found[1].astype(np.float64)
    return int(2 * np.log2(counts.sum() ** 2 / (counts ** 2).sum()) + 1e-9)


def least_scores(docs: DataFrame, known: dict[str, np.ndarray]) -> dict[int, float]:
    """For each length class the score that nearly all texts in a known language reach.

    It is taken from all held-out documents with a known language and from their
    beginnings of 4, 8, 16 and more characters, so that short texts are measured
    by short ones. Scores are counted in steps, so it is a whole step.
    """
    labelled = docs.where(held_out(F.col("doc_id")) & F.col("lang").isin(*known) & F.col("text").isNotNull()).select("doc_id", "text")
    sizes = F.filter(F.transform(F.sequence(F.lit(2), F.lit(30)), lambda i: F.pow(F.lit(2), i).cast("int")),
                     lambda n: n < 2 * F.length("text"))
    pieces = labelled.select("doc_id", F.explode(sizes).alias("size"), "text").select("doc_id", F.expr("left(text, size)").alias("text"))
    scores = identify(pieces, known, with_length=True).where("length >= 0")
    steps = scores.groupBy("length", F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(F.count("*").alias("scores"))
    length = Window.partitionBy("length")
    reached = steps.select("length", "step", F.sum("scores").over(length).alias("all"), F.sum("scores").over(length.orderBy("step")).alias("so_far"))
    found = reached.where((F.col("all") >= FEWEST_SCORES) & (F.col("so_far") > LOST_SHARE * F.col("all"))).groupBy("length").agg(F.min("step").alias("least"))
    return {r.length: r.least / SCORE_STEPS for r in sorted(found.collect())}  # one row for each length class


def in_known_language(docs: DataFrame, known: dict[str, np.ndarray], least: dict[int, float]) -> DataFrame:
    """The ``doc_id`` of each document with letters whose score is that of a known language at its length.

    Lengths without a least score have that of the next shorter one, or else 0.
    """
    wanted = F.lit(0.0)
    for length, score in sorted(least.items()):
        wanted = F.when(F.col("length") >= length, F.lit(score)).otherwise(wanted)
    return identify(docs, known, with_length=True).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= wanted)).select("doc_id")


def learned_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes from the documents with a language and a text that aren't held out."""
    return prototypes(docs.select("doc_id", "text", "lang")
                      .where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull()))


def identify_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a mark on the fifth that wasn't learned from."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, learned_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
