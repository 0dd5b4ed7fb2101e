"""Ranges of a key between splitters, found by binary search in plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def below(splitters: Column, value: Column, most: int) -> Column:
    """How many of the ascending ``splitters`` (at most ``most``) are below ``value``; 0 for a null."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    size = F.coalesce(F.size(splitters), F.lit(0))
    further = lambda at, step: F.when((at + step <= size) & (F.get(splitters, at + step - 1) < value), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), further)
