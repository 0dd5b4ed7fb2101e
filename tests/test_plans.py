"""Physical plans stay distributed: no Python UDF, no pair products, no whole-table single partition.

Plans are read from ``explain`` text of the executed (adaptive) plan.
"""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from shoplens.plans import estimates, food, insights, retail, views
from shoplens.sources.tables import RetailTables


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [retail.customer_sales_job, retail.customer_rank_job, retail.branch_rank_job,
           retail.cumulative_sales_job, retail.average_sale_job, retail.above_average_customers_job,
           retail.top_product_per_category_job, retail.top3_products_job, retail.category_sales_job,
           views.sales_report_view_job,
           food.category_revenue_as_written_job, food.top3_customers_job,
           estimates.distinct_customers_per_branch_job, estimates.sale_amount_quantiles_job]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_udf_no_pair_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


@pytest.mark.parametrize("job", [retail.customer_rank_job, retail.branch_rank_job, retail.cumulative_sales_job,
                                 retail.average_sale_job], ids=lambda j: j.__name__)
def test_whole_table_windows_run_over_blocks(spark, sf001, job):
    """Every window of a whole-table rank or running total works on value blocks, never on all rows."""
    text = plan_text(job(spark, sf001))
    nodes = [n for n in text.split("\n\n") if n.lstrip().startswith("(") and ") Window" in n.splitlines()[0]]
    for node in nodes:
        assert "_blk" in node.splitlines()[1], node


def test_cutoff_filter_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(food.orders_after_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date," in text
    total = plan_text(retail.total_revenue_job(spark, sf001))
    assert "ReadSchema: struct<total_amount:decimal(12,2)>" in total


@pytest.mark.parametrize("job, amount", [(views.sales_report_view_job, "total_amount"), (views.customer_sales_view_job, "total_amount_spent")])
def test_views_do_not_broadcast_customers(spark, sf001, job, amount):
    joins = [line for line in job(spark, sf001).agg({amount: "sum"})._jdf.queryExecution().toString().split("\n") if "Join [customer_id" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_the_sales_view_repeats_only_customers_with_many_sales(spark, tmp_path):
    # One customer has half of all sales.
    tables = {"shop_transactions": "id AS sale_id, if(id % 2 = 0, 7, id) AS customer_id, id % 3 AS product_id, 1 AS branch_id, 1 AS quantity, "
                                   "date'2031-01-01' AS sale_date, id AS total_amount, date'2031-01-01' AS feed_date",
              "shop_customer_feed": "id AS customer_id, 'a' AS customer_name, 'b' AS city, 'c' AS membership, date'2031-01-01' AS feed_date",
              "shop_product_feed": "id AS product_id, 'a' AS product_name, 'b' AS category, 1 AS price, date'2031-01-01' AS feed_date",
              "shop_branch_feed": "id AS branch_id, 'a' AS branch_name, 'b' AS city, date'2031-01-01' AS feed_date"}
    for name, columns in tables.items():
        spark.sql(f"SELECT {columns} FROM range(1000)").write.parquet(f"{tmp_path}/{name}.parquet")
    view = views.sales_report_view_job(spark, str(tmp_path))
    assert sorted(r.sale_id for r in view.collect()) == list(range(1000))
    assert "explode([0,1,2" not in plan_text(view)


def test_subtotals_are_made_from_cells_not_from_customers(spark, sf001):
    text = plan_text(insights.sales_cube(RetailTables.load(spark, sf001)))
    nodes = [n for n in text.split("\n\n") if n.lstrip().startswith("(") and ") Expand" in n.splitlines()[0]]
    assert nodes and not any("customer_id" in n for n in nodes)
