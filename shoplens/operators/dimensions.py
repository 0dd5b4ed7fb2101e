"""Current rows of a delivered feed.

Feeds re-send a key (a customer, a product, a sale) whenever something about it
changes; the row with the latest ``feed_date`` is the current one. Picking it is
an aggregation, not a window: ``max`` over a struct led by the order column
aggregates partially on the map side, so exact repeats and a key that holds a
large share of the rows collapse before the shuffle.

Ties on the order column are broken by the remaining columns, greatest first,
with NULL as the smallest value. This makes the choice deterministic; any of
the tied rows is an acceptable current row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_rows(feed: DataFrame, key: str | Sequence[str], order_col: str = "feed_date",
                 payload: Sequence[str] | None = None, keep_order_col: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Output columns: the key columns, then ``order_col`` when ``keep_order_col``,
    then ``payload`` (default: every other column), in the order given.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if payload is None:
        payload = [c for c in feed.columns if c not in keys and c != order_col]
    payload = list(payload)
    picked = F.max(F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in payload])).alias("_row")
    out_cols = [F.col(k) for k in keys]
    if keep_order_col:
        out_cols.append(F.col("_row._order").alias(order_col))
    out_cols += [F.col(f"_row.{c}").alias(c) for c in payload]
    return feed.groupBy(*keys).agg(picked).select(*out_cols)


def one_row_per_id(df: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """One row per ``key`` when the rows of a key may disagree and any one will do.

    The greatest row (NULL smallest) is kept, so the choice is deterministic.
    """
    picked = F.max(F.struct(*[F.col(c) for c in payload])).alias("_row")
    return df.groupBy(key).agg(picked).select(F.col(key), *[F.col(f"_row.{c}").alias(c) for c in payload])
