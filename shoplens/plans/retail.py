"""Retail reports over the star schema: customers, products, branches, sales.

Every report takes a :class:`RetailTables` and returns a DataFrame. Dimension
feeds are first reduced to their current row per id (latest ``feed_date``).
Revenue is always the stored ``total_amount``, never price times quantity.

Ordered reports sort descending with NULL totals last and break ties by the
grouping key ascending (NULL last), so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.money import RETAIL_TOTAL, exact_sum
from shoplens.operators import (best_per_group, competition_rank, current_rows, join_dimensions, running_total,
                                running_total_small, top_k, totals_through_dimension, with_overall_average)
from shoplens.schemas import SALES_COLUMNS
from shoplens.sources.tables import RetailTables

TOTALS_BY_ID = f"id BIGINT, quantity BIGINT, total_amount {RETAIL_TOTAL}, totalled_by STRING"

# --- current dimensions -----------------------------------------------------


def current_customers(t: RetailTables) -> DataFrame:
    """One row per customer id: customer_id, customer_name, city, membership."""
    return current_rows(t.customers, "customer_id", payload=["customer_name", "city", "membership"])


def current_products(t: RetailTables) -> DataFrame:
    """One row per product id: product_id, product_name, category, price."""
    return current_rows(t.products, "product_id", payload=["product_name", "category", "price"])


def current_branches(t: RetailTables) -> DataFrame:
    """One row per branch id: branch_id, branch_name, city."""
    return current_rows(t.branches, "branch_id", payload=["branch_name", "city"])


def latest_sales(t: RetailTables) -> DataFrame:
    """One row per sale id: its latest delivered version (all eight columns).

    Corrections sent on a later day replace earlier versions and exact repeats
    collapse, so each sale counts once.
    """
    picked = current_rows(t.sales, "sale_id", payload=SALES_COLUMNS[1:], keep_order_col=True)
    return picked.select(*SALES_COLUMNS, "feed_date")


def _revenue(alias: str = "total_revenue"):
    return {alias: exact_sum("total_amount", RETAIL_TOTAL)}


def _desc_total(total: str, key: str):
    return [F.desc_nulls_last(total), F.asc_nulls_last(key)]


# --- table reads ------------------------------------------------------------


def all_customers(t: RetailTables) -> DataFrame:
    return current_customers(t)


def all_products(t: RetailTables) -> DataFrame:
    return current_products(t)


def all_branches(t: RetailTables) -> DataFrame:
    return current_branches(t)


def all_sales(t: RetailTables) -> DataFrame:
    """Every loaded sales row with the seven delivered columns, repeats included."""
    return t.sales.select(*SALES_COLUMNS)


# --- totals -----------------------------------------------------------------


def total_revenue(t: RetailTables) -> DataFrame:
    """One row: the exact sum of every loaded sale amount."""
    return t.sales.agg(exact_sum("total_amount", RETAIL_TOTAL).alias("total_revenue"))


def customer_totals(t: RetailTables, sales: DataFrame | None = None, total: str = "total_spending",
                    columns=("customer_name", "membership")) -> DataFrame:
    sales = t.sales_by("customer_id") if sales is None else sales
    return totals_through_dimension(sales, "customer_id", current_customers(t), "customer_id",
                                    _revenue(total), list(columns))


def customer_sales(t: RetailTables) -> DataFrame:
    """Spend per customer with name and membership, highest first."""
    return customer_totals(t).orderBy(*_desc_total("total_spending", "customer_id"))


def customer_sales_latest(t: RetailTables) -> DataFrame:
    """Spend per customer counting each sale once, in its latest version."""
    return (customer_totals(t, sales=latest_sales(t))
            .orderBy(*_desc_total("total_spending", "customer_id")))


def branch_totals(t: RetailTables, total: str = "total_revenue", columns=("branch_name", "city")) -> DataFrame:
    return totals_through_dimension(t.sales_by("branch_id"), "branch_id", current_branches(t), "branch_id",
                                    _revenue(total), list(columns))


def branch_sales(t: RetailTables) -> DataFrame:
    """Revenue per branch with name and city, highest first."""
    return branch_totals(t).orderBy(*_desc_total("total_revenue", "branch_id"))


def product_totals(t: RetailTables) -> DataFrame:
    measures = {
        "total_quantity_sold": F.sum("quantity").cast("bigint"),
        "total_revenue": exact_sum("total_amount", RETAIL_TOTAL),
    }
    return totals_through_dimension(t.sales_by("product_id"), "product_id", current_products(t), "product_id",
                                    measures, ["product_name", "category"])


def product_sales(t: RetailTables) -> DataFrame:
    """Units and revenue per product, by revenue highest first."""
    return product_totals(t).orderBy(*_desc_total("total_revenue", "product_id"))


def _regroup(per_id: DataFrame, key: str, total: str) -> DataFrame:
    """Roll per-id totals up to a dimension attribute (namesakes merge)."""
    return per_id.groupBy(key).agg(exact_sum(total, RETAIL_TOTAL).alias(total))


def category_sales(t: RetailTables) -> DataFrame:
    """Revenue per product category, compared exactly, highest first."""
    per_product = product_totals(t).select("category", "total_revenue")
    return _regroup(per_product, "category", "total_revenue").orderBy(
        *_desc_total("total_revenue", "category"))


def top_branch(t: RetailTables) -> DataFrame:
    """The branch name with the greatest revenue (branches sharing a name merge)."""
    per_name = _regroup(branch_totals(t).select("branch_name", "total_revenue"), "branch_name", "total_revenue")
    return top_k(per_name, 1, _desc_total("total_revenue", "branch_name"))


def _customer_name_totals(t: RetailTables) -> DataFrame:
    per_id = customer_totals(t, columns=("customer_name",)).select("customer_name", "total_spending")
    return _regroup(per_id, "customer_name", "total_spending")


def top_customer(t: RetailTables) -> DataFrame:
    """The customer name with the greatest spend (namesakes merge)."""
    return top_k(_customer_name_totals(t), 1, _desc_total("total_spending", "customer_name"))


def top3_customers(t: RetailTables) -> DataFrame:
    """The three customer names with the greatest spend; a tie at third place is cut."""
    return top_k(_customer_name_totals(t), 3, _desc_total("total_spending", "customer_name"))


def top3_products(t: RetailTables) -> DataFrame:
    """The three product names with the greatest revenue (products sharing a name merge)."""
    per_name = _regroup(product_totals(t).select("product_name", "total_revenue"), "product_name",
                        "total_revenue")
    return top_k(per_name, 3, _desc_total("total_revenue", "product_name"))


# --- ranks, windows, composed reports --------------------------------------


def customer_rank(t: RetailTables) -> DataFrame:
    """Customers ranked by spend over the whole set; ties share a rank and leave a gap."""
    totals = customer_totals(t, columns=("customer_name",))
    ranked = competition_rank(totals, "total_spending", "customer_rank")
    return ranked.select("customer_id", "customer_name", "total_spending", "customer_rank").orderBy(
        "customer_rank", "customer_id")


def branch_rank(t: RetailTables) -> DataFrame:
    """Branches ranked by sales; ties share a rank and leave a gap."""
    totals = branch_totals(t, total="total_sales", columns=("branch_name",))
    ranked = competition_rank(totals, "total_sales", "branch_rank")
    return ranked.select("branch_id", "branch_name", "total_sales", "branch_rank").orderBy(
        "branch_rank", "branch_id")


def top_product_per_category(t: RetailTables) -> DataFrame:
    """One product per category: greatest revenue (NULL last), ties to the smallest id."""
    per_product = product_totals(t)
    order = [F.col("total_revenue").isNull(), -F.col("total_revenue"), F.col("product_id")]
    best = best_per_group(per_product, "category", order,
                          ["product_id", "product_name", "total_revenue"])
    return best.select("product_id", "product_name", "category", "total_revenue")


def cumulative_sales(t: RetailTables) -> DataFrame:
    """Every sale with the running total by (sale_date NULLS LAST, sale_id), in that order."""
    rows = t.sales.select("sale_id", "sale_date", "total_amount")
    out = running_total(rows, "sale_date", "sale_id", "total_amount", "cumulative_sales", RETAIL_TOTAL)
    return out.select("sale_id", "sale_date", "total_amount", "cumulative_sales").orderBy(
        F.asc_nulls_last("sale_date"), F.asc("sale_id"))


def average_sale(t: RetailTables) -> DataFrame:
    """Every sale with the overall average amount (six places), by sale date."""
    rows = t.sales.select("sale_id", "sale_date", "total_amount")
    out = with_overall_average(rows, "total_amount", "average_sale_amount", "decimal(16,6)")
    return out.orderBy(F.asc_nulls_last("sale_date"))


def customer_revenue(t: RetailTables) -> DataFrame:
    """Revenue per customer, built from a named intermediate result, highest first."""
    customer_totals_cte = customer_totals(t, total="total_revenue", columns=("customer_name",))
    return customer_totals_cte.orderBy(*_desc_total("total_revenue", "customer_id"))


def above_average_customers(t: RetailTables) -> DataFrame:
    """Customers whose total is strictly above the mean customer total.

    Compared exactly, without dividing: total * count(totals) > sum(totals).
    The two statistics are scalar subqueries over the same totals.
    """
    totals = customer_totals(t, columns=("customer_name",))
    total_sum = totals.select(F.sum("total_spending")).scalar()
    total_count = totals.select(F.count("total_spending").cast("decimal(20,0)")).scalar()
    above = totals.where(F.col("total_spending") * total_count > total_sum)
    return above.select("customer_id", "customer_name", "total_spending").orderBy(
        *_desc_total("total_spending", "customer_id"))


def sales_report_rows(t: RetailTables) -> DataFrame:
    """Each sale with its current customer, product and branch in one wide row.

    Sales missing any of the three drop out. The branch city is renamed so it
    cannot be confused with the customer's.
    """
    customers = current_customers(t).select("customer_id", "customer_name", "membership")
    products = current_products(t)
    branches = current_branches(t).withColumnRenamed("city", "branch_city")
    s = t.sales.select(*SALES_COLUMNS)
    joined = join_dimensions(s, {"customer_id": customers, "product_id": products, "branch_id": branches}, spread="sale_id")
    return joined.select("sale_id", "sale_date", "customer_id", "customer_name", "membership",
                         "product_id", "product_name", "category", "price",
                         "branch_id", "branch_name", "branch_city", "quantity", "total_amount")


def customer_id_totals(sales: DataFrame) -> DataFrame:
    """Spend per customer id with no join: unknown ids stay and NULL is one row."""
    return sales.groupBy("customer_id").agg(exact_sum("total_amount", RETAIL_TOTAL).alias("total_spending"))


def totals_by_id(sales: DataFrame) -> DataFrame:
    """Units and revenue for each customer, product and branch id, from one reading of the sales.

    See :class:`RetailTables` for the columns. A NULL id is a group of its own.
    """
    keys = ["customer_id", "product_id", "branch_id"]
    which = F.coalesce(*(F.when(F.grouping(key) == 0, F.lit(key)) for key in keys))
    return sales.groupingSets([[key] for key in keys], *keys).agg(
        which.alias("totalled_by"), F.sum("quantity").alias("quantity"),
        exact_sum("total_amount", RETAIL_TOTAL).alias("total_amount")).select(
        "totalled_by", F.coalesce(*keys).alias("id"), "quantity", "total_amount")


def sales_dedup(t: RetailTables) -> DataFrame:
    return latest_sales(t)


def revenue_latest_versions(t: RetailTables) -> DataFrame:
    """As-loaded row count and revenue beside the counts over latest versions.

    One aggregation by sale id carries everything: the per-id row count and
    sum give the loaded figures, the per-id latest row gives the deduplicated
    ones; then a one-row aggregate.
    """
    latest = F.max(F.struct("feed_date", *SALES_COLUMNS[1:]))
    per_sale = t.sales.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_amount").alias("_sum"), latest.alias("_latest"))
    return per_sale.agg(
        F.sum("_rows").cast("bigint").alias("loaded_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_sales"),
        exact_sum("_sum", RETAIL_TOTAL).alias("loaded_revenue"),
        exact_sum("_latest.total_amount", RETAIL_TOTAL).alias("latest_revenue"))


def daily_branch_revenue(t: RetailTables) -> DataFrame:
    """Revenue and row count per (branch_id, sale_date) as stored, late rows included."""
    return t.sales.groupBy("branch_id", "sale_date").agg(
        exact_sum("total_amount", RETAIL_TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("sale_rows"))


def daily_cumulative_revenue(t: RetailTables) -> DataFrame:
    """Revenue per sale date with the running total up to and including it.

    The day table has one row per calendar day, so its running sum is a small
    ordered window.
    """
    per_day = t.sales.groupBy("sale_date").agg(exact_sum("total_amount", RETAIL_TOTAL).alias("day_revenue"))
    out = running_total_small(per_day, "sale_date", "day_revenue", "cumulative_revenue", RETAIL_TOTAL)
    return out.orderBy(F.asc_nulls_last("sale_date"))


def customer_retention(t: RetailTables) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later one, and for how much.

    Sales are first totalled per customer and month, so even the walk-in account
    is a few rows before anything is joined or counted.
    """
    dated = t.sales.where("customer_id is not null and sale_date is not null")
    monthly = dated.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("total_amount").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("spent", "decimal(22,2)").alias("revenue"))
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers", "revenue"))


def discount_by_product(t: RetailTables) -> DataFrame:
    """Revenue of each product beside what the same sales would bring at the list prices of their days.

    A sale's list price is the latest one delivered by its date, the highest if
    a day brought several. Sales are first totalled per product and day, with
    prices as rows between them, so that one window finds the price for each day.
    """
    priced = t.products.groupBy("product_id", F.col("feed_date").alias("day")).agg(F.max("price").alias("price")).select(
        "product_id", "day", F.struct("price").alias("list"), *[F.lit(None).alias(c) for c in ("rows", "revenue", "quantity")])
    sold = (t.sales.where("sale_date is not null and quantity is not null and total_amount is not null")
            .groupBy("product_id", F.col("sale_date").alias("day")).agg(
                F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("quantity")))
    until = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    listed = sold.unionByName(priced, allowMissingColumns=True).withColumn("price", F.last("list", ignorenulls=True).over(until)["price"])
    return listed.where("rows is not null and price is not null").groupBy("product_id").agg(
        F.sum("rows").alias("sale_rows"), exact_sum("revenue", "decimal(22,2)").alias("revenue"),
        F.sum((F.col("price") * F.col("quantity").cast("decimal(20,0)")).cast("decimal(38,2)")).cast("decimal(38,2)").alias("list_revenue"))


def category_daily_trend(t: RetailTables, days: int = 7) -> DataFrame:
    """Revenue per (current category, sale_date) with its moving sum over ``days`` calendar days.

    The moving sum for a day covers that day and the ``days - 1`` calendar days
    before it in the same category; days without sales add nothing. Sales are
    first summed per (product_id, sale_date), so the join with the current
    products and the regrouping by category see one row per product and day,
    not one per sale. The window then runs over at most one row per category
    and day, so even a category holding most of the sales stays a small group.
    Sales whose product has no current row drop out, as in the category totals.
    A NULL sale date is its own group and its moving sum is its own revenue.
    """
    per_product_day = t.sales.groupBy("product_id", "sale_date").agg(
        F.sum("total_amount").alias("_revenue"))
    categories = current_products(t).select("product_id", "category")
    per_day = per_product_day.join(categories, "product_id").groupBy("category", "sale_date").agg(
        exact_sum("_revenue", RETAIL_TOTAL).alias("day_revenue"))
    trailing = (Window.partitionBy("category").orderBy(F.unix_date("sale_date"))
                .rangeBetween(-(days - 1), Window.currentRow))
    out = per_day.withColumn(f"moving_{days}day_revenue",
                             F.sum("day_revenue").over(trailing).cast(RETAIL_TOTAL))
    return out.orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("sale_date"))


# --- folder jobs: (spark, folder) -> DataFrame -----------------------------


def _job(report):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(RetailTables.load(spark, folder))
    run.__name__ = f"{report.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Load the retail tables in ``folder`` and run :func:`{report.__name__}`."
    return run


all_customers_job = _job(all_customers)
all_products_job = _job(all_products)
all_branches_job = _job(all_branches)
all_sales_job = _job(all_sales)
total_revenue_job = _job(total_revenue)
customer_sales_job = _job(customer_sales)
customer_sales_latest_job = _job(customer_sales_latest)
branch_sales_job = _job(branch_sales)
product_sales_job = _job(product_sales)
category_sales_job = _job(category_sales)
top_branch_job = _job(top_branch)
top_customer_job = _job(top_customer)
top3_customers_job = _job(top3_customers)
top3_products_job = _job(top3_products)
customer_rank_job = _job(customer_rank)
branch_rank_job = _job(branch_rank)
top_product_per_category_job = _job(top_product_per_category)
cumulative_sales_job = _job(cumulative_sales)
average_sale_job = _job(average_sale)
customer_revenue_job = _job(customer_revenue)
above_average_customers_job = _job(above_average_customers)
sales_dedup_job = _job(sales_dedup)
revenue_latest_versions_job = _job(revenue_latest_versions)
daily_branch_revenue_job = _job(daily_branch_revenue)
daily_cumulative_revenue_job = _job(daily_cumulative_revenue)
category_daily_trend_job = _job(category_daily_trend)
customer_retention_job = _job(customer_retention)
discount_by_product_job = _job(discount_by_product)
