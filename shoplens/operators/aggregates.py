"""Totals.

Reports that total a fact by a dimension attribute first total by the fact's
foreign key (a partial, map-side-combined aggregation), then join the current
dimension, which has one row per id, and finally regroup by the attribute.
Because the dimension side is unique per id, this equals joining first and
grouping afterwards, but the join sees one row per id instead of one per sale,
and a hot id (the walk-in account) cannot skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_through_dimension(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                             measures: dict[str, Column], dim_columns: Sequence[str]) -> DataFrame:
    """Per-id totals of ``fact`` joined (inner) to one-row-per-id ``dim``.

    Output: ``dim_key``, ``dim_columns``, then the measure columns. Facts whose
    key is NULL or unknown drop out, as in an inner join.
    """
    per_id = fact.groupBy(F.col(fact_key).alias(dim_key)).agg(
        *[expr.alias(name) for name, expr in measures.items()])
    joined = per_id.join(dim.select(dim_key, *dim_columns), on=dim_key, how="inner")
    return joined.select(dim_key, *dim_columns, *measures.keys())


def salted_join(facts: DataFrame, dimension: DataFrame, key: str, salts: int = 16) -> DataFrame:
    """Join facts to a dimension with one row per ``key``, each key's facts dealt over ``salts`` tasks.

    For results with a row per fact, which can't be totalled first: an account
    with a tenth of all rows then doesn't land in one task. Each dimension row
    is repeated ``salts`` times.
    """
    salt = F.pmod(F.xxhash64(*[c for c in facts.columns if c != key]), F.lit(salts))
    copies = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    return facts.withColumn("_salt", salt).join(copies, [key, "_salt"]).drop("_salt")
