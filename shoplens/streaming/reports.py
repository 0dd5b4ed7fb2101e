"""Reports kept current while fact rows arrive as a stream.

Each job reads a folder of arriving Parquet files (new files are new rows),
aggregates them into a :class:`CurrentTotals` table under ``root``, and
returns that table. Running the job again with the same ``root`` resumes from
its checkpoint: files already taken are not read again and no batch counts
twice. Late rows need no special handling: the totals are over all rows ever
seen, so no watermark drops anything.

* revenue by food order status (status exactly as stored, NULL a group);
* revenue by retail branch id, joined to the current branch dimension when
  read, so renames and moves show without restating the totals;
* spend per retail customer id, with no join (unknown ids and NULL stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.money import FOOD_TOTAL, RETAIL_TOTAL, exact_sum
from shoplens.streaming.totals import CurrentTotals, run_to_end

# Files taken per micro-batch: bounds the size of one batch whatever the backlog.
MAX_FILES_PER_TRIGGER = 16


def arriving(spark: SparkSession, source: str, ddl: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The Parquet files arriving under ``source`` as a stream, with the declared schema."""
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", max_files).parquet(source)


def status_revenue_totals(spark: SparkSession, root: str) -> CurrentTotals:
    return CurrentTotals(spark, root, ["order_status"], f"order_status STRING, total_revenue {FOOD_TOTAL}")


def run_status_revenue(spark: SparkSession, source: str, root: str) -> CurrentTotals:
    """Take every new food order file under ``source`` into the revenue-by-status totals."""
    totals = status_revenue_totals(spark, root)
    orders = arriving(spark, source, schemas.FOOD_ORDER_FEED).select(
        F.col("status").alias("order_status"), "total_amount")
    run_to_end(totals.start(orders, {"total_revenue": exact_sum("total_amount", FOOD_TOTAL)}))
    return totals


def branch_revenue_totals(spark: SparkSession, root: str) -> CurrentTotals:
    return CurrentTotals(spark, root, ["branch_id"], f"branch_id BIGINT, total_revenue {RETAIL_TOTAL}")


def run_branch_revenue(spark: SparkSession, source: str, root: str) -> CurrentTotals:
    """Take every new sales file under ``source`` into the revenue-by-branch totals."""
    totals = branch_revenue_totals(spark, root)
    sales = arriving(spark, source, schemas.SHOP_TRANSACTIONS).select("branch_id", "total_amount")
    run_to_end(totals.start(sales, {"total_revenue": exact_sum("total_amount", RETAIL_TOTAL)}))
    return totals


def branch_sales(totals: CurrentTotals, branches: DataFrame) -> DataFrame:
    """Current totals of branches that match the current dimension (one row per id)."""
    return totals.current().join(branches.select("branch_id", "branch_name", "city"), "branch_id").select(
        "branch_id", "branch_name", "city", "total_revenue")


def customer_spend_totals(spark: SparkSession, root: str) -> CurrentTotals:
    return CurrentTotals(spark, root, ["customer_id"], f"customer_id BIGINT, total_spending {RETAIL_TOTAL}")


def run_customer_spend(spark: SparkSession, source: str, root: str) -> CurrentTotals:
    """Take every new sales file under ``source`` into the spend-per-customer totals."""
    totals = customer_spend_totals(spark, root)
    sales = arriving(spark, source, schemas.SHOP_TRANSACTIONS).select("customer_id", "total_amount")
    run_to_end(totals.start(sales, {"total_spending": exact_sum("total_amount", RETAIL_TOTAL)}))
    return totals
