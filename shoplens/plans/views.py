"""Report views: named queries over the stored tables.

A view stores no rows and no file lists. It is defined by SQL text over the
folders of the tables, so each read sees what is stored by then, later loads
included. Catalog views outlive the session that defines them; temporary ones
serve a single session.

One account may hold a tenth of all sales. Customers are therefore counted in 4096
groups by a hash of their id, and where a group has more than a hundredth of all
sales, its sales are dealt over 16 parts and its customers repeated for each. All
others join as they are. Customers are merged, not broadcast: a stored table can be
small while its rows are not.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans.loading import load_area
from shoplens.plans.warehouse import Warehouse
from shoplens.session import new_run_root
from shoplens.sources.tables import landed_lines, relation

SALES_REPORT = "sales_report"
CUSTOMER_SALES_REPORT = "customer_sales_report"

#: Each sale with its current customer, product and branch in one wide row.
SALES_REPORT_SQL = """
WITH customers AS (
  SELECT customer_id, max(struct(feed_date, customer_name, city, membership)) AS c FROM {customers} GROUP BY customer_id
), products AS (
  SELECT product_id, max(struct(feed_date, product_name, category, price)) AS p FROM {products} GROUP BY product_id
), branches AS (
  SELECT branch_id, max(struct(feed_date, branch_name, city)) AS b FROM {branches} GROUP BY branch_id
), counted AS (
  SELECT pmod(xxhash64(customer_id), 4096) AS own, count(*) AS sales FROM {sales} WHERE customer_id IS NOT NULL GROUP BY 1
), crowded AS (
  SELECT transform(filter(counts, g -> 100 * g.sales > total), g -> g.own) AS groups
  FROM (SELECT collect_list(struct(own, sales)) AS counts, sum(sales) AS total FROM counted)
)
SELECT /*+ MERGE(c) */ sale_id, sale_date, s.customer_id, c.customer_name, c.membership,
       s.product_id, p.product_name, p.category, p.price,
       s.branch_id, b.branch_name, b.city AS branch_city, quantity, total_amount
FROM (
  SELECT *, if(array_contains((SELECT groups FROM crowded), pmod(xxhash64(customer_id), 4096)), pmod(xxhash64(sale_id), 16), 0L) AS part
  FROM {sales}
) s JOIN (
  SELECT customer_id, c, explode(parts) AS part FROM (
    SELECT *, if(array_contains((SELECT groups FROM crowded), pmod(xxhash64(customer_id), 4096)), sequence(0L, 15L), array(0L)) AS parts
    FROM customers)
) c ON s.customer_id = c.customer_id AND s.part = c.part
JOIN products p ON s.product_id = p.product_id
JOIN branches b ON s.branch_id = b.branch_id
"""

#: Spend per food customer with a row in the customers table; sales are totalled before the join.
CUSTOMER_SALES_SQL = """
WITH customers AS (
  SELECT customer_id, max(struct(first_name, last_name)) AS c FROM {customers} GROUP BY customer_id
), spent AS (
  SELECT customer_id, sum(total_amount) AS total FROM {orders} GROUP BY customer_id
)
SELECT /*+ MERGE(c) */ s.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(total AS DECIMAL(20,2)) AS total_amount_spent
FROM spent s JOIN customers c ON s.customer_id = c.customer_id
"""

RETAIL_SOURCES = {"customers": "shop_customer_feed", "products": "shop_product_feed", "branches": "shop_branch_feed",
                  "sales": "shop_transactions"}
FOOD_SOURCES = {"customers": "food_customer_feed", "orders": "food_order_feed"}


def define(spark: SparkSession, name: str, query: str, sources: Mapping[str, str], temporary: bool = False) -> DataFrame:
    """Create or replace the view ``name`` of ``query`` over ``sources`` (texts for FROM); return it."""
    spark.sql(f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW {name} AS {query.format(**sources)}")
    return spark.table(name)


def stored_sources(folder: str, names: Mapping[str, str]) -> dict[str, str]:
    return {key: relation(folder, name) for key, name in names.items()}


def read_customer_sales_report_sorted(spark: SparkSession, name: str = CUSTOMER_SALES_REPORT) -> DataFrame:
    """The customer sales view by total spent, highest first (NULL last), ties by id."""
    return spark.table(name).orderBy(F.desc_nulls_last("total_amount_spent"), F.asc_nulls_last("customer_id"))


def view_figures(spark: SparkSession, when: str) -> DataFrame:
    """Row count and exact amount of both catalog views, as ``rows_<when>`` and ``amount_<when>``."""
    amounts = {SALES_REPORT: "total_amount", CUSTOMER_SALES_REPORT: "total_amount_spent"}
    return reduce(DataFrame.union, [spark.table(name).agg(
        F.count(F.lit(1)).alias(f"rows_{when}"), F.sum(amount).cast("decimal(22,2)").alias(f"amount_{when}"))
        .select(F.lit(name).alias("view_name"), f"rows_{when}", f"amount_{when}")
        for name, amount in amounts.items()])


# --- folder jobs: (spark, folder) -> DataFrame -----------------------------


def sales_report_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Define the sales report view over the retail tables in ``folder`` and read it."""
    return define(spark, SALES_REPORT, SALES_REPORT_SQL, stored_sources(folder, RETAIL_SOURCES), temporary=True)


def customer_sales_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Define the food customer sales view over the tables in ``folder`` and read it."""
    return define(spark, CUSTOMER_SALES_REPORT, CUSTOMER_SALES_SQL, stored_sources(folder, FOOD_SOURCES), temporary=True)


def customer_sales_view_sorted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Define the food customer sales view, then read it by total spent, highest first."""
    customer_sales_view_job(spark, folder)
    return read_customer_sales_report_sorted(spark)


def report_views_after_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Define both views in the catalog, load the landed files, and read them again from another session.

    One row per view: its row count and amount before and after the load.
    """
    wh = Warehouse.create(spark, folder, job="report_views")
    first = spark.newSession()
    define(first, SALES_REPORT, SALES_REPORT_SQL, {
        "customers": wh.relation("customer_feed"), "products": wh.relation("product_feed"),
        "branches": wh.relation("branch_feed"), "sales": wh.relation("sales")})
    define(first, CUSTOMER_SALES_REPORT, CUSTOMER_SALES_SQL, {
        "customers": relation(folder, "food_customer_feed"), "orders": wh.relation("food_orders")})
    path = f"{new_run_root(spark, 'report_views')}/before"
    view_figures(first, "before").write.parquet(path)
    for area in ("retail", "food"):
        load_area(wh, landed_lines(spark, folder), area)
    after = view_figures(spark.newSession(), "after").collect()  # one row per view
    names = "view_name STRING, rows_after BIGINT, amount_after DECIMAL(22,2)"
    before = spark.read.schema("view_name STRING, rows_before BIGINT, amount_before DECIMAL(22,2)").parquet(path)
    both = F.broadcast(spark.createDataFrame(after, names))
    return both.join(before, "view_name", "left").select(
        "view_name", F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"), "amount_before",
        "rows_after", "amount_after")
