"""Approximate statistics with stated error bounds.

Both operators aggregate with mergeable sketches, so they combine map-side and
a hot group costs one sketch, not one task's worth of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketches keep up to 2 ** 14 hashes: exact below that, about 1% off above.
SKETCH_SIZE_LOG2 = 14
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out_col: str,
                              size_log2: int = SKETCH_SIZE_LOG2) -> DataFrame:
    """Per group: number of distinct non-NULL ``value`` and the row count, in one scan.

    A group with fewer values than the sketch holds is counted exactly; larger
    ones carry the sketch's relative error. NULL ``group`` is a group of its own.
    """
    counted = df.groupBy(group).agg(F.theta_sketch_agg(value, size_log2).alias("_sketch"), F.count(F.lit(1)).alias("sale_rows"))
    estimate = F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast("double")
    return counted.select(group, estimate.alias(out_col), "sale_rows")


def approx_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                       names: Sequence[str], count_col: str,
                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per group: approximate percentiles of the non-NULL ``value`` and their exact count."""
    agg = df.groupBy(group).agg(F.percentile_approx(value, list(probs), accuracy).alias("_p"),
                                F.count(value).alias(count_col))
    return agg.select(group, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)], count_col)
