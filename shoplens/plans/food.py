"""Food-order reports over customers, menu items and orders.

Every report takes a :class:`FoodTables` and returns a DataFrame. Revenue is
the stored ``total_amount`` of every order whatever its status; status text is
compared exactly (case and spaces matter). A customer's name is first name,
space, last name, NULL when either part is NULL. When the customer feed holds
several rows for one id, one of them (deterministically the greatest) names it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import full_name
from shoplens.functions.money import FOOD_TOTAL, exact_sum
from shoplens.operators import join_dimensions, one_row_per_id, top_k, totals_through_dimension
from shoplens.sources.tables import FoodTables

ORDER_COLUMNS = ["order_id", "customer_id", "food_id", "quantity", "order_date", "status", "total_amount"]
DEFAULT_STATUS = "Delivered"
# Unless the caller names another day.
DEFAULT_CUTOFF = dt.date(2030, 7, 12)


def named_customers(t: FoodTables) -> DataFrame:
    """One row per customer id: customer_id, customer_name."""
    one = one_row_per_id(t.customers, "customer_id", ["first_name", "last_name"])
    return one.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))


def _desc(total: str, key: str):
    return [F.desc_nulls_last(total), F.asc_nulls_last(key)]


def all_customers(t: FoodTables) -> DataFrame:
    return t.customers


def all_items(t: FoodTables) -> DataFrame:
    return t.items


def all_orders(t: FoodTables) -> DataFrame:
    return t.orders.select(*ORDER_COLUMNS)


def total_revenue(t: FoodTables) -> DataFrame:
    """One row: revenue over every order, cancelled ones included."""
    return t.orders.agg(exact_sum("total_amount", FOOD_TOTAL).alias("total_revenue"))


def customer_spend(t: FoodTables) -> DataFrame:
    """Spend per matched customer id: customer_id, customer_name, total_amount_spent."""
    return totals_through_dimension(t.orders, "customer_id", named_customers(t), "customer_id",
                                    {"total_amount_spent": exact_sum("total_amount", FOOD_TOTAL)},
                                    ["customer_name"])


def top_customer(t: FoodTables) -> DataFrame:
    return top_k(customer_spend(t), 1, _desc("total_amount_spent", "customer_id"))


def top3_customers(t: FoodTables) -> DataFrame:
    return top_k(customer_spend(t), 3, _desc("total_amount_spent", "customer_id"))


def category_revenue(t: FoodTables) -> DataFrame:
    """Revenue per menu category, each order in the category of its own item.

    Orders are totalled per food id first; each menu row with that id then
    carries the total into its category (several menu rows with one id each
    count, as in the join).
    """
    per_food = t.orders.where(F.col("food_id").isNotNull()).groupBy("food_id").agg(
        F.sum("total_amount").alias("_food_total"))
    menu = t.items.select("food_id", "category")
    joined = per_food.join(menu, "food_id")
    return (joined.groupBy("category").agg(exact_sum("_food_total", FOOD_TOTAL).alias("total_cat_revenue"))
            .orderBy(*_desc("total_cat_revenue", "category")))


def category_revenue_as_written(t: FoodTables) -> DataFrame:
    """The category report by a join that pairs every order with every menu item.

    The join compares the item's id with itself, so every order pairs with
    every menu row whose id is not NULL: a category's value is the grand total
    times its number of such menu rows. Computed from those two numbers, never
    from the pairs.
    """
    grand = t.orders.select(F.sum("total_amount")).scalar()
    orders = t.orders.select(F.count(F.lit(1))).scalar()
    items = t.items.where(F.col("food_id").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("_items"))
    out = items.where(orders > 0).select(
        "category", (grand * F.col("_items").cast("decimal(20,0)")).cast(FOOD_TOTAL).alias("total_cat_revenue"))
    return out.orderBy(*_desc("total_cat_revenue", "category"))


def status_revenue(t: FoodTables) -> DataFrame:
    """Revenue per status exactly as stored, highest first."""
    return (t.orders.groupBy(F.col("status").alias("order_status"))
            .agg(exact_sum("total_amount", FOOD_TOTAL).alias("total_revenue"))
            .orderBy(*_desc("total_revenue", "order_status")))


def orders_per_customer(t: FoodTables) -> DataFrame:
    """Order rows with a non-NULL id per matched customer, most first."""
    counted = totals_through_dimension(t.orders, "customer_id", named_customers(t), "customer_id",
                                       {"orders_placed": F.count("order_id")}, ["customer_name"])
    return counted.orderBy(F.desc("orders_placed"), F.asc("customer_id"))


def orders_with_status(t: FoodTables, status: str = DEFAULT_STATUS) -> DataFrame:
    """Orders whose status equals ``status`` exactly (case-sensitive, untrimmed)."""
    return t.orders.where(F.col("status") == F.lit(status)).select(*ORDER_COLUMNS)


def orders_after(t: FoodTables, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Orders strictly after midnight starting ``cutoff``, with the customer's name, oldest first.

    The cutoff is a literal of the column's type, so the filter reaches the scan.
    It is cast from text, which no time zone can shift.
    """
    recent = t.orders.where(F.col("order_date") > F.lit(cutoff.isoformat()).cast("timestamp_ntz"))
    joined = join_dimensions(recent, {"customer_id": named_customers(t)}, spread="order_id")
    return joined.select("order_id", "customer_name", "order_date", "status", "total_amount").orderBy(
        F.asc("order_date"))


def _job(report):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(FoodTables.load(spark, folder))
    run.__name__ = f"{report.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Load the food tables in ``folder`` and run :func:`{report.__name__}`."
    return run


all_customers_job = _job(all_customers)
all_items_job = _job(all_items)
all_orders_job = _job(all_orders)
total_revenue_job = _job(total_revenue)
top_customer_job = _job(top_customer)
top3_customers_job = _job(top3_customers)
category_revenue_job = _job(category_revenue)
category_revenue_as_written_job = _job(category_revenue_as_written)
status_revenue_job = _job(status_revenue)
orders_per_customer_job = _job(orders_per_customer)
orders_with_status_job = _job(orders_with_status)
orders_after_job = _job(orders_after)
