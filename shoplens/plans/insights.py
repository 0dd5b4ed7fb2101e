"""Reports for decisions: who buys, what sells together, where revenue comes from, and what will be needed.

Facts are totalled before anything is joined or compared, so that an account
with a tenth of all sales is a few rows from then on. Catalogs and calendars are
small however many sales there are; tables of one row for each pair of months or
weeks therefore are too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import RETAIL_TOTAL, exact_sum
from shoplens.operators import competition_rank
from shoplens.plans.loading import LOADED, accepted_rows, file_report, lines_of_days
from shoplens.plans.retail import sales_report_rows
from shoplens.session import new_run_root, run_concurrently
from shoplens.sources.csv_lines import classify_lines
from shoplens.sources.tables import RetailTables, landed_lines, read_table

CUBE = ["sale_month", "branch_city", "category", "membership"]
#: Test days of a forecast, and days before them from which it is learned.
FORECAST_DAYS = 28
LEARNED_DAYS = 84


def month_of(day: str) -> Column:
    return F.trunc(day, "month").cast("date")


def revenue_revisions(sales: DataFrame) -> DataFrame:
    """Revenue of each sale month as known at the end of each delivery month.

    Columns: ``sale_month, known_month, sales, revenue``. A sale counts in its
    latest version delivered by then. Each version adds to its sale month when it
    comes and is taken away when the next one does; these changes are few once
    totalled, and their running sums are the figures.
    """
    versions = sales.groupBy("sale_id", month_of("feed_date").alias("known_month")).agg(
        F.max(F.struct("feed_date", "sale_date", "total_amount")).alias("v"))
    following = F.lead("known_month").over(Window.partitionBy("sale_id").orderBy("known_month"))
    change = lambda month, sign: F.struct(month.alias("since"), F.lit(sign).alias("sign"))
    changes = versions.withColumn("following", following).select(
        month_of("v.sale_date").alias("sale_month"), "v.total_amount",
        F.explode(F.array(change(F.col("known_month"), 1), change(F.col("following"), -1))).alias("c")).where("c.since is not null")
    signed = F.col("total_amount") * F.col("c.sign")
    monthly = changes.groupBy("sale_month", "c.since").agg(
        F.sum("c.sign").alias("sales"), F.sum(signed).alias("revenue"),
        F.sum(F.when(F.col("total_amount").isNotNull(), F.col("c.sign"))).alias("amounts"))
    months = sales.select(month_of("feed_date").alias("known_month")).distinct()
    last = months.select(F.max("known_month")).scalar()
    known = monthly.select("*", F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("known_month")).join(months, "known_month")
    return known.groupBy("sale_month", "known_month").agg(
        F.sum("sales").alias("sales"), F.when(F.sum("amounts") > 0, exact_sum("revenue", RETAIL_TOTAL)).alias("revenue")).where("sales > 0")


def sales_cube(t: RetailTables) -> DataFrame:
    """Revenue, units, rows and customers for every combination of month, branch city, category and membership.

    ``grouped_by`` names the columns of a subtotal, which tells it from a group
    without a value. Different customers are counted without repeating rows for
    each subtotal: of a customer's rows with the same values in some columns one
    is marked, and marks add up like revenue does. A customer has one membership,
    so it needs no marks of its own.
    """
    rows = sales_report_rows(t).withColumn("sale_month", month_of("sale_date"))
    per_customer = rows.groupBy("customer_id", *CUBE).agg(
        F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"), F.count("*").alias("sale_rows")).repartition("customer_id")
    # The subtotals by bits like those of grouping_id: 1 for a column that is left out. Rows are sorted once for each turn of the columns.
    marks = {}
    for first in range(3):
        turned = [CUBE[(first + i) % 3] for i in range(3)]
        for size in range(4):
            left_out = sum(1 << (2 - i) for i in range(3) if CUBE[i] not in turned[:size])
            if left_out not in marks:
                marks[left_out] = F.row_number().over(Window.partitionBy("customer_id", *turned[:size]).orderBy(*turned[size:], "membership")) == 1
    marked = per_customer.select("*", *(mark.alias(f"first_{bits}") for bits, mark in marks.items()))
    cells = marked.groupBy(*CUBE).agg(
        *(F.sum(c).alias(c) for c in ("revenue", "units", "sale_rows")), *(F.count_if(f"first_{bits}").alias(f"customers_{bits}") for bits in marks))
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE))
    customers = F.array(*(F.sum(f"customers_{bits}") for bits in sorted(marks)))
    return cells.cube(*CUBE).agg(
        names.alias("grouped_by"), exact_sum("revenue", RETAIL_TOTAL).alias("revenue"), F.sum("units").cast("bigint").alias("units"),
        F.sum("sale_rows").cast("bigint").alias("sale_rows"),
        F.element_at(customers, (F.shiftright(F.grouping_id(), 1) + 1).cast("int")).alias("customers")).select(
        "grouped_by", *CUBE, "revenue", "units", "sale_rows", "customers")


def scores_of(customers: DataFrame, value: Column, name: str) -> DataFrame:
    """``customer_id`` and a score from 1 to 5: by the share of customers with a lower ``value``, NULL being lowest."""
    given = customers.select("customer_id", (-value).alias("falling"))
    nulls = given.select(F.count_if(F.col("falling").isNull())).scalar()
    lower = F.when(F.col("falling").isNull(), F.lit(0)).otherwise(F.col("place") - 1 + nulls)
    return competition_rank(given, "falling", "place").select(
        "customer_id", (1 + F.floor(5 * lower / given.select(F.count("*")).scalar())).cast("int").alias(name))


def customer_scores(sales: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer bought, each with a score from 1 to 5."""
    customers = sales.where("customer_id is not null").groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"), F.count_distinct("sale_id").alias("purchases"),
        exact_sum("total_amount", RETAIL_TOTAL).alias("total_spending"))
    scored = customers
    for value, name in ((F.unix_date("last_sale_date"), "recency_score"), (F.col("purchases"), "frequency_score"),
                        (F.col("total_spending"), "spending_score")):
        scored = scored.join(scores_of(customers, value, name), "customer_id")
    return scored


def products_bought_together(sales: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``least_percent`` of the customers bought both of, with their lift.

    Only products that so many customers bought can be in such a pair, and there
    are few of them, whatever the number of sales or the size of one customer's
    basket.
    """
    bought = sales.where("customer_id is not null and product_id is not null and quantity > 0").select("customer_id", "product_id").distinct()
    customers = bought.select(F.count_distinct("customer_id")).scalar()
    common = bought.groupBy("product_id").agg(F.count("*").alias("customers")).where(100 * F.col("customers") >= least_percent * customers)
    baskets = bought.join(common.select("product_id"), "product_id").groupBy("customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("held"))
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(
        F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    both = baskets.select(F.inline(pairs)).groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both"))
    found = both.where(100 * F.col("customers_both") >= least_percent * customers)
    for side in "ab":
        found = found.join(common.toDF(f"product_{side}", f"customers_{side}"), f"product_{side}")
    lift = F.col("customers_both") * customers / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return found.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


def customer_history(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """The successive names, cities and memberships of each customer, and what was bought in each period.

    Sales are totalled by customer and day and put between the versions, so that
    one window finds the period of each day.
    """
    held = ["customer_name", "city", "membership"]
    by_day = Window.partitionBy("customer_id").orderBy("day")
    versions = feed.groupBy("customer_id", F.col("feed_date").alias("day")).agg(F.max(F.struct(*held)).alias("v"))
    before = F.lag("v").over(by_day)
    starts = versions.withColumn("starts", before.isNull() | ~F.col("v").eqNullSafe(before)).where("starts").select("customer_id", "day", "v")
    starts = starts.withColumn("valid_to", F.date_sub(F.lead("day").over(by_day), 1)).select(
        "customer_id", "day", F.struct(F.col("day").alias("valid_from"), "valid_to", "v").alias("period"))
    sold = sales.where("customer_id is not null and sale_date is not null").groupBy("customer_id", F.col("sale_date").alias("day")).agg(
        F.count("*").alias("sale_rows"), F.sum("total_amount").alias("revenue"))
    until = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = starts.unionByName(sold, allowMissingColumns=True).withColumn("period", F.last("period", ignorenulls=True).over(until))
    return both.where("period is not null").groupBy("customer_id", "period").agg(
        F.coalesce(F.sum("sale_rows"), F.lit(0)).alias("sale_rows"), exact_sum("revenue", RETAIL_TOTAL).alias("revenue")).select(
        "customer_id", *[f"period.v.{c}" for c in held], "period.valid_from", "period.valid_to", "sale_rows", "revenue")


def daily_units(sales: DataFrame) -> DataFrame:
    """Units of each product on each day with sales, and how many days the day is before the last one."""
    last = sales.select(F.max("sale_date")).scalar()
    return sales.where("product_id is not null and sale_date is not null").groupBy("product_id", F.date_diff(last, "sale_date").alias("age")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def demand(daily: DataFrame, first_age: int, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast of each product's daily units: ``product_id, age, forecast_units, plain_units``.

    It is learned from days of at least ``first_age``, for the ``days`` before
    that age: the mean of the last twelve weeks, where a day without sales counts
    as none. ``plain_units`` are those of the same weekday in the last week.
    """
    past = daily.where(F.col("age") >= first_age).withColumn("back", F.col("age") - first_age)
    recent = past.groupBy("product_id").agg(
        (F.coalesce(F.sum(F.when(F.col("back") < LEARNED_DAYS, F.col("units"))), F.lit(0)) / LEARNED_DAYS).alias("forecast_units"),
        F.map_from_entries(F.collect_list(F.when(F.col("back") < 7, F.struct("back", "units")))).alias("week"))
    ages = F.explode(F.sequence(F.lit(first_age - days), F.lit(first_age - 1))).alias("age")
    same_day = F.pmod(F.col("age") - first_age, F.lit(7))
    return recent.select("product_id", "forecast_units", "week", ages).select(
        "product_id", "age", F.col("forecast_units").cast("double").alias("forecast_units"),
        F.coalesce(F.try_element_at("week", same_day), F.lit(0)).alias("plain_units"))


def demand_forecast(sales: DataFrame, root: str) -> DataFrame:
    """Forecasts for the last four weeks beside what was sold; those for the next four are written under ``root``.

    ``root`` gets the tables ``forecast`` (``product_id, sale_date, forecast_units``)
    and ``error`` (the squared error of this forecast and of the plain one over
    the last four weeks).
    """
    last = sales.select(F.max("sale_date")).scalar()
    daily = daily_units(sales)
    day = F.date_sub(last, F.col("age")).alias("sale_date")
    tested = demand(daily, FORECAST_DAYS).join(daily, ["product_id", "age"], "left").withColumn("actual_units", F.coalesce("units", F.lit(0)))
    squared = lambda c: F.sum(F.pow(F.col(c) - F.col("actual_units"), 2))
    run_concurrently([
        lambda: demand(daily, 0).select("product_id", day, "forecast_units").write.parquet(f"{root}/forecast"),
        lambda: tested.agg(squared("forecast_units").alias("error"), squared("plain_units").alias("plain_error")).write.parquet(f"{root}/error")])
    return tested.select("product_id", day, "actual_units", "forecast_units")


# --- folder jobs: (spark, folder) -> DataFrame -----------------------------


def _sales_job(report: Callable[[DataFrame], DataFrame]):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(read_table(spark, folder, "shop_transactions"))
    run.__name__ = run.__qualname__ = f"{report.__name__}_job"
    run.__doc__ = f"Run :func:`{report.__name__}` over the sales in ``folder``."
    return run


revenue_revisions_job = _sales_job(revenue_revisions)
customer_scores_job = _sales_job(customer_scores)
products_bought_together_job = _sales_job(products_bought_together)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a table of its own and read it back."""
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sales_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cube of all sales and read it; see :func:`sales_cube`."""
    return stored_table(sales_cube(RetailTables.load(spark, folder)), "retail_sales_cube")


def customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history of all customers, landed deliveries included, and read it; see :func:`customer_history`."""
    classified = classify_lines(lines_of_days(landed_lines(spark, folder), "retail"))
    landed = accepted_rows(classified, file_report(classified).where(F.col("status") == LOADED), "retail", "customers", True)
    feed = read_table(spark, folder, "shop_customer_feed")
    return stored_table(customer_history(feed.unionByName(landed.select(*feed.columns)), read_table(spark, folder, "shop_transactions")),
                        "retail_customer_history")


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the demand for every product; see :func:`demand_forecast`."""
    return demand_forecast(read_table(spark, folder, "shop_transactions"), new_run_root(spark, "retail_demand_forecast"))
