"""Operators against plain single-partition windows or brute force, on rows built here."""

from __future__ import annotations

import random
from decimal import Decimal
from pyspark.sql import functions as F

from shoplens.operators import ( current_rows, one_row_per_id
                                )


def _amounts(n, seed, nulls=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        amount = None if nulls and rnd.random() < 0.05 else Decimal(rnd.randint(-500, 5000)) / 100
        rows.append((rnd.randint(1, 60) if rnd.random() > 0.02 else None, amount))
    return rows


def test_current_rows_picks_latest_and_collapses_repeats(spark):
    rows = [(1, "Ann", "2029-01-01"), (1, "Ann B", "2029-03-01"), (1, "Ann B", "2029-03-01"),
            (2, None, "2029-02-01"), (2, "Bo", "2029-01-01"), (3, " Cy ", "2029-01-01")]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, feed STRING").withColumn("feed", F.col("feed").cast("date"))
    got = {r.id: r.name for r in current_rows(df, "id", order_col="feed").collect()}
    assert got == {1: "Ann B", 2: None, 3: " Cy "}


def test_one_row_per_id_is_deterministic(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", "z"), (2, None, None)], "id BIGINT, f STRING, l STRING")
    assert sorted(one_row_per_id(df, "id", ["f", "l"]).collect()) == [(1, "a", "z"), (2, None, None)]
