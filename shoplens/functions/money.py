"""Exact decimal money arithmetic.

Sums of ``DECIMAL(p,2)`` are ``DECIMAL(p+10,2)``. When a total is re-summed
(totals per id rolled up to a name or a category), the result is cast back to
the single-sum type so reports keep one stable type whatever the plan shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types of one SUM over the stored amount columns.
FOOD_TOTAL = "decimal(20,2)"    # sum of DECIMAL(10,2)
RETAIL_TOTAL = "decimal(22,2)"  # sum of DECIMAL(12,2)


def exact_sum(col: str | Column, dtype: str) -> Column:
    """SUM skipping NULLs (NULL when every value is NULL), typed as ``dtype``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(dtype)
