"""Spans of text as columns: arrays of ``(start, kind, end)`` in code points, end exclusive.

``kind`` is a place in the operator's list of kinds, so that sorting an array
orders spans by start and then by kind as listed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int>>"


def outside(found: Sequence[tuple[int, int, int]], taken: Sequence[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of ``taken``."""
    taken = sorted(taken)
    starts = [s for s, _, _ in taken]
    furthest = [0, *accumulate((e for _, _, e in taken), max)]
    return [s for s in found if furthest[bisect_left(starts, s[2])] <= s[0]]


def as_text(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span, in order, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def with_added(scanned: DataFrame, added: DataFrame) -> DataFrame:
    """Append to each row's ``base`` spans those of ``added``, all different ones, as ``spans``.

    ``added`` has one span a row, beside ``doc_id`` and ``text_hash``. Rows that
    share both hold the same text, so repeated rows all get the same spans.
    """
    keys = ["doc_id", "text_hash"]
    grouped = added.groupBy(*keys).agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    other = grouped.toDF("other_id", "other_hash", "added")
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash"))
    spans = F.concat("base", F.coalesce("added", F.array().cast(SPANS)))
    return scanned.join(other, same, "left").withColumn("spans", spans).drop("other_id", "other_hash", "added")


def base_columns(kinds: Sequence[str], base_kinds: int) -> list[Column]:
    """The counts of base spans by kind, their digest, and all spans as text."""
    counts = [count_of(F.col("base"), k).alias(f"n_{kinds[k]}") for k in range(base_kinds)]
    return [*counts, F.sha2(as_text(F.col("base"), kinds), 256).alias("base_sha256"),
            as_text(F.col("spans"), kinds).alias("spans")]
