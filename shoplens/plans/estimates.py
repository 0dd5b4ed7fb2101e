"""Approximate retail statistics with stated error bounds.

* Distinct customers per branch: a theta sketch per branch, exact for the
  thousands of customers it holds and about 1% off beyond.
* Median and 90th-percentile sale amount per category: Greenwald-Khanna
  quantile sketches (``percentile_approx``) with accuracy 10,000, so the rank
  error is at most n / 10,000, well inside 1% of n.

Both sketches merge map-side: a category or branch holding a third of all
sales costs one sketch per task, never its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import approx_distinct_per_group, approx_percentiles, join_dimensions
from shoplens.plans.retail import current_products
from shoplens.sources.tables import RetailTables


def distinct_customers_per_branch(t: RetailTables) -> DataFrame:
    """Per stored branch id (NULL a group): estimated distinct customers and exact row count."""
    sales = t.sales.select("branch_id", "customer_id")
    return approx_distinct_per_group(sales, "branch_id", "customer_id", "approx_customers").select(
        "branch_id", "approx_customers", F.col("sale_rows").cast("bigint"))


def sale_amount_quantiles(t: RetailTables) -> DataFrame:
    """Per current product category: approximate median and p90 sale amount, exact count."""
    categories = current_products(t).select("product_id", "category")
    sales = join_dimensions(t.sales.select("sale_id", "product_id", "total_amount"), {"product_id": categories}, spread="sale_id")
    out = approx_percentiles(sales, "category", "total_amount", [0.5, 0.9],
                             ["median_amount", "p90_amount"], "n_amounts")
    return out.select("category", F.col("median_amount").cast("decimal(12,2)"),
                      F.col("p90_amount").cast("decimal(12,2)"), F.col("n_amounts").cast("bigint"))


def distinct_customers_per_branch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the retail tables in ``folder`` and estimate distinct customers per branch."""
    return distinct_customers_per_branch(RetailTables.load(spark, folder))


def sale_amount_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the retail tables in ``folder`` and estimate sale-amount quantiles per category."""
    return sale_amount_quantiles(RetailTables.load(spark, folder))
