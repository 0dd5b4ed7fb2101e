"""Exact search for the vectors with the largest inner products, by distances to pivots.

A few vectors serve as pivots. Every vector is keyed by its nearest pivot and
its distance from it; the vectors of a pivot are cut by distance into rings.
For a ring, the triangle inequality gives the least distance that any of its
vectors can have from a query, and so, with the largest norm in the ring, the
largest inner product. A query first looks into its most promising rings. Its
k-th best score then rules out all rings whose bound is lower, and only the
others are searched. Results are exact: bounds only skip rings that can't help.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import read_table, ship_package, stored

PIVOTS = 16
RINGS = 4
#: Vectors in a block of a ring, and queries compared with it at once, at most, give or take a hash's unevenness.
BLOCK = 2048
QUERIES = 512
FIRST_RINGS = 2
NO_SCORE = -2**62


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def keyed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot, the distance from it and the squared norm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("vector"))
            away = distances(own, pivots)
            pivot = away.argmin(axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "pivot": pivot.astype(np.int32),
                "away": away[np.arange(len(own)), pivot], "norm2": (own ** 2).sum(axis=1)})

    return vectors.mapInArrow(run, "vec_id bigint, vector array<bigint>, pivot int, away double, norm2 double")


def ring_bounds(queries: np.ndarray, pivots: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """The largest inner product that each query can have with a vector of each ring.

    ``rings`` has a row for each ring: pivot, least and largest distance from
    it, and largest squared norm.
    """
    away = distances(queries, pivots)[:, rings[:, 0].astype(int)]
    gap = np.maximum(0, np.maximum(rings[:, 1] - away, away - rings[:, 2]))
    own = (queries ** 2).sum(axis=1)[:, None]
    bound = np.minimum((own + rings[:, 3] - gap ** 2) / 2, np.sqrt(own * rings[:, 3]))
    return bound + 1e-6 * (1 + np.abs(bound))  # more than rounding can take away


def visits(queries: DataFrame, pivots: np.ndarray, rings: np.ndarray, first: bool) -> DataFrame:
    """The rings that each query looks into: the most promising ones, or later those that can still help."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = ring_bounds(matrix(batch.column("vector")), pivots, rings)
            order = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
            early = order < FIRST_RINGS
            wanted = early if first else ~early & (bounds >= batch.column("least").to_numpy()[:, None])
            row, ring = np.nonzero(wanted)
            yield pa.RecordBatch.from_pydict({"query_id": batch.column("query_id").take(pa.array(row)),
                                              "query": batch.column("vector").take(pa.array(row)), "ring": ring.astype(np.int32)})

    return queries.mapInArrow(run, "query_id bigint, query array<bigint>, ring int")


def different(vec_ids: np.ndarray, vectors: pa.Array) -> np.ndarray:
    """The places of the rows by id, with each repeated row once."""
    order = np.argsort(vec_ids, kind="stable")
    if (np.diff(vec_ids[order]) != 0).all():
        return order
    whole = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vec_ids), -1)
    return np.unique(np.column_stack((vec_ids, whole)), axis=0, return_index=True)[1]


def best_in_rings(visited: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each block for each query that visits its ring."""
    share = F.ceil(F.count("*").over(Window.partitionBy("ring")) / QUERIES)
    together = (visited.withColumn("share", F.pmod(F.xxhash64("query_id"), share)).groupBy("ring", "share")
                .agg(F.collect_list("query_id").alias("query_ids"), F.collect_list("query").alias("queries")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, vec_ids, vectors in zip(*(batch.column(c) for c in (
                    "query_ids", "queries", "vec_ids", "vectors"))):
                query_ids, vec_ids = (np.array(x.values) for x in (query_ids, vec_ids))
                order = different(vec_ids, vectors.values)  # by id, so that a stable sort puts smaller ids first among ties
                a, b = matrix(queries.values), matrix(vectors.values)[order]
                if max(np.abs(a).max(), np.abs(b).max()) ** 2 * a.shape[1] >= 2**53:  # beyond exact floats
                    a, b = a.astype(np.int64), b.astype(np.int64)
                scores = a @ b.T
                scores[query_ids[:, None] == vec_ids[order]] = NO_SCORE
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                rows = np.repeat(np.arange(len(query_ids)), top.shape[1])
                found = vec_ids[order][top.ravel()]
                kept = found != query_ids[rows]
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[rows][kept], "vec_id": found[kept],
                                                  "score": scores[rows, top.ravel()][kept].astype(np.int64)})

    return together.join(blocks, "ring").select("query_ids", "queries", "vec_ids", "vectors").mapInArrow(
        run, "query_id bigint, vec_id bigint, score bigint")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner products for each query, itself left out.

    Both tables hold ``vec_id`` and ``vector``, whole numbers, all equally long.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; among equal
    scores smaller ids come first. With fewer than k other vectors all are returned.
    Repeated rows count once, as queries and as results; of different vectors with
    one id the smallest is the query, and none is among its results.
    """
    ship_package(vectors.sparkSession)
    chosen = vectors.select("vector").orderBy(F.xxhash64("vec_id")).limit(8 * PIVOTS).distinct().limit(PIVOTS).collect()
    if not chosen:
        return vectors.selectExpr("vec_id query_id", "0 rank", "vec_id", "0L score")
    pivots = np.array([r.vector for r in chosen], dtype=np.float64)
    index = stored(keyed(vectors, pivots), "vectors_keyed")
    cuts = index.groupBy("pivot").agg(F.percentile_approx("away", [i / RINGS for i in range(1, RINGS)], 1000).alias("cuts"))
    # One row for each pivot.
    ringed = index.join(F.broadcast(cuts), "pivot").withColumn(
        "ring", F.col("pivot") * RINGS + F.size(F.filter("cuts", lambda c: c < F.col("away"))))
    # PIVOTS * RINGS rows at most.
    directory = ringed.groupBy("ring").agg(F.first("pivot"), F.min("away"), F.max("away"), F.max("norm2"), F.count("*")).collect()
    number = {r[0]: i for i, r in enumerate(directory)}
    rings = np.array([r[1:5] for r in directory], dtype=np.float64)
    parts = F.array(*[F.lit(-(-r[5] // BLOCK)) for r in directory])
    numbers = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    blocks = stored(
        ringed.withColumn("ring", numbers[F.col("ring")]).groupBy("ring", F.pmod(F.xxhash64("vec_id"), F.get(parts, F.col("ring"))))
        .agg(F.collect_list("vec_id").alias("vec_ids"), F.collect_list("vector").alias("vectors"))
        .select("ring", "vec_ids", "vectors"), "vectors_blocks")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    early = stored(best_in_rings(visits(asked, pivots, rings, first=True), blocks, k)
                   .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "vectors_early")
    least = early.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    waiting = asked.join(least, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(NO_SCORE)))
    late = best_in_rings(visits(waiting, pivots, rings, first=False), blocks, k)
    return (early.drop("rank").union(late).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every embedding whose id is divisible by 50, among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
