"""Ranked search of many queries at once, with sums over shared terms computed once.

A document's score for a query is a sum over the query's terms, rare ones
counting more, saturating with repeats and falling with the document's length.
Queries that share terms share parts of these sums: sets of terms that occur
together in several queries are found first, each such partial sum is computed
once for a block of documents, and the queries' scores are combined from them.

Documents are read once and reduced to the terms that any query has. Each task
keeps the best documents of every query it has seen so far, so only a few rows
for each task and query are ranked in the end. Queries are taken in blocks of
bounded size, and every block goes through all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, read_table, stored
from shoplens.llm.term_sums import shared_sums
from shoplens.llm.terms import terms_of

TOP = 10
#: Bytes of query text that are looked up together, one longer query and the unevenness of a hash aside.
QUERY_BYTES = 4 << 20
#: Documents whose sums are held at once are as many as have this many sums in all.
SUMS_AT_ONCE = 4 << 20
LAST = 2**63 - 1


def query_blocks(items: DataFrame, most: int = QUERY_BYTES) -> Iterator[dict[int | None, Counter]]:
    """The terms of the items with their numbers, some items at a time."""
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    blocks = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // most)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    for number in range(blocks):
        found: dict[int | None, Counter] = {}
        for row in texts.where(block == number).collect():
            found.setdefault(row.item_id, Counter()).update(terms_of(row.text))
        yield found


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, the number of all terms ``n``, and which of ``terms`` a text has how often."""
    number = {t: i for i, t in enumerate(terms)}
    known = docs.sparkSession.sparkContext.broadcast(number)  # at most as large as a block of queries

    def columns(batch: pa.RecordBatch) -> dict:
        number = known.value
        out: dict[str, list] = {"n": [], "terms": [], "counts": []}
        for text in batch.column("text").to_pylist():
            words = terms_of(text)
            found = Counter([number[w] for w in words if w in number])
            for name, value in zip(out, (len(words), list(found), list(found.values()))):
                out[name].append(value)
        return {"doc_id": batch.column("doc_id")} | out

    return map_texts(docs.select("doc_id", F.col("text").cast("binary").alias("text")), columns,
                     "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def scores(terms: np.ndarray, counts: np.ndarray, owners: np.ndarray, lengths: np.ndarray, weights: np.ndarray,
           documents: int, length: int) -> np.ndarray:
    """What each term of each document adds to a score that asks for it once; whole numbers throughout."""
    damping = 100 - 75 + 75 * lengths * documents // length
    return weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[owners]))


class BestDocuments:
    """The best documents of each query so far, by falling score and then by id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.best = [np.empty((2, 0), dtype=np.int64)] * queries
        self.least = [1] * queries

    def add(self, query: int, ids: np.ndarray, values: np.ndarray) -> None:
        found = np.flatnonzero(values >= self.least[query])
        if len(found):
            both = np.concatenate((self.best[query], (ids[found], values[found])), axis=1)
            both = both[:, np.lexsort((both[0], -both[1]))[:self.top]]
            self.best[query] = both
            if both.shape[1] == self.top:
                self.least[query] = int(both[1, -1])


def best_documents(counted: DataFrame, queries: dict[int | None, Counter], weights: dict[bytes, int], terms: list[bytes],
                   documents: int, length: int, top: int) -> DataFrame:
    """``item_id, doc_id, score``: for each task and query the best documents, and so the best of all."""
    names = list(queries)
    parts, sums, rows = shared_sums([query.items() for query in queries.values()])
    number = {t: i for i, t in enumerate(terms)}
    part_terms = np.array([number[t] for t, _ in parts], dtype=np.int64)
    part_times = np.array([n for _, n in parts], dtype=np.int64)
    weight = np.array([weights.get(t, 0) for t in terms], dtype=np.int64)
    block = max(16, SUMS_AT_ONCE // (len(terms) + len(parts) + len(sums) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(names), top)
        for batch in (b.slice(at, block) for b in batches for at in range(0, b.num_rows, block)):
            found = batch.column("terms")
            ids = batch.column("doc_id").fill_null(LAST).to_numpy()
            sizes = np.diff(found.offsets.to_numpy())
            owners = np.repeat(np.arange(len(ids)), sizes)
            held = found.flatten().to_numpy()
            values = scores(held, batch.column("counts").flatten().to_numpy(), owners,
                            batch.column("n").to_numpy(), weight, documents, length)
            of_term = np.zeros((len(terms), len(ids)), dtype=np.int64)
            of_term[held, owners] = values
            nodes = np.empty((len(parts) + len(sums), len(ids)), dtype=np.int64)
            np.multiply(of_term[part_terms], part_times[:, None], out=nodes[:len(parts)])
            for node, (a, b) in enumerate(sums, len(parts)):
                np.add(nodes[a], nodes[b], out=nodes[node])
            for query, row in enumerate(rows):
                if row:
                    best.add(query, ids, nodes[row].sum(axis=0) if len(row) > 1 else nodes[row[0]])
        for name, (ids, values) in zip(names, best.best):
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array([name] * len(ids), pa.int64()),
                "doc_id": pa.array([None if i == LAST else i for i in ids.tolist()], pa.int64()), "score": values})

    return counted.select("doc_id", "n", "terms", "counts").mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: ``item_id, rank, doc_id, score``, ranks from 1.

    Only documents that share a term with an item can be its results, so an item
    may have fewer, and one without terms has none. Equal scores are ranked by
    ascending id, documents without an id last. Null texts have no terms. Rows
    of items that share an id, or have none, are one item with the terms of all
    their texts; a repeated text counts once there. Repeated documents all count.
    """
    found = None
    for queries in query_blocks(items):
        terms = sorted(set().union(*queries.values()))
        counted = stored(term_counts(docs, terms), "search_terms")
        documents, length = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        spread = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row for each query term
        weights = {terms[r.term]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1))) for r in spread}
        best = best_documents(counted, queries, weights, terms, documents, length or 1, top)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def search_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item; see :func:`search`."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
