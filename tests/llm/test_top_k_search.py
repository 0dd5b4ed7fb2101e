"""Exact search against the scores of all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shoplens.llm import top_k_search as module
from shoplens.llm.top_k_search import top_k, whole_vectors


def all_pairs(vectors, queries, k):
    want = set()
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return want


def test_equals_all_pairs_with_odd_vectors_and_ties(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 20)
    monkeypatch.setattr(module, "QUERIES", 7)
    draw = random.Random(3)
    vector = lambda: [draw.gauss(0, 0.2) for _ in range(8)]
    common = vector()
    rows = [(i * 7, common if i % 3 == 0 else vector(), 1) for i in range(400)]
    rows += [(1, None, 1), (50, [None] * 8, 1), (100, [math.nan] * 8, 1), (150, [math.inf] + [0.0] * 7, 1), (200, [0.0] * 8, 1)]
    frame = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int"))
    vectors = {r.vec_id: r.vector for r in frame.collect()}
    assert set(vectors) == {i for i, *_ in rows} - {1, 50, 100, 150}
    found = top_k(frame, frame.where(F.col("vec_id") % 50 == 0), 5).collect()
    assert {tuple(r) for r in found} == all_pairs(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_repeated_rows_count_once(spark):
    draw = random.Random(8)
    vectors = {i: [draw.randrange(-50, 50) for _ in range(4)] for i in range(60)}
    vectors[0] = [90, 90, 90, 90]  # its own best match, so that its copies would come first
    rows = [(i, v) for i, v in vectors.items() for _ in range(9 if i % 20 == 0 else 1 + i % 3)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = [tuple(r) for r in top_k(frame, frame.where("vec_id % 20 = 0"), 5).collect()]
    assert len(found) == 15
    assert set(found) == all_pairs(vectors, [0, 20, 40], 5)


def test_fewer_vectors_than_asked_for_and_none(spark):
    schema = "vec_id long, vector array<long>"
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [3, 4])], schema)
    assert {tuple(r) for r in top_k(few, few.where("vec_id = 0"), 5).collect()} == {(0, 1, 1, 11), (0, 2, 2, 11)}
    assert top_k(spark.createDataFrame([], schema), few, 5).collect() == []
