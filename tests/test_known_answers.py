"""Reports over a few rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens import schemas
from shoplens.plans import food, retail
from shoplens.sources.csv_lines import parse_kind
from shoplens.sources.tables import FoodTables, RetailTables

# Made up for the test, as delivered files without their header.
RETAIL = {
    "customers": ["1,Ada,Northam,Gold", "2,Bo,Southam,Silver", "3,Bo,Eastam,Gold", "4,Cy,Westam,Silver",
                  "5,Di,Northam,Gold", "6,Ed,Southam,Platinum"],
    "products": ["10,Kettle,Kitchen,50", "11,Pan,Kitchen,25", "12,Lamp,Lighting,10", "13,Lamp,Garden,10"],
    "branches": ["1,North,Northam", "2,South,Southam", "3,Idle,Westam"],
    "sales": ["1,1,10,1,2,2030-03-01,100", "2,2,11,1,3,2030-03-01,75", "3,3,11,2,1,2030-03-02,25",
              "4,3,12,2,5,2030-03-02,50", "5,4,13,2,1,2030-03-03,10", "5,4,13,2,2,2030-03-03,20",
              "6,6,12,1,1,2030-03-04,", "7,99,13,1,4,2030-03-05,40"],
}
FOOD = {
    "customers": ['1,Ada,Stone,ada@example.com,0000000001,"1 Elm St, Northam"', "2,Bo,,bo@example.com,0000000002,Southam",
                  "3,Cy,Reed,cy@example.com,0000000003,Westam"],
    "fooditems": ['1,Soup,"Hot, ""house"" style",5.00,Starter,1', "2,Salad,Green,7.50,Starter,0", "3,Tart,Plum,4.00,Dessert,1",
                  ",Ghost,No id,1.00,Other,1"],
    "orders": ["1,1,1,2,2030-03-10 00:00:00,Delivered,10.00", "2,1,2,1,2030-03-10 00:00:01,delivered,7.50",
               ",2,1,1,2030-03-09 23:59:59,Cancelled,5.00"],
}


def loaded(spark, area, files, kind):
    rows = [(f"{area}/2030-03-06/b/{kind}.csv", n, line) for n, line in enumerate(["header", *files[kind]], 1)]
    parsed = parse_kind(spark.createDataFrame(rows, schemas.LANDED_LINES), area, kind)
    assert parsed.where("reason is not null").isEmpty()
    names = schemas.field_names(schemas.FILE_KINDS[(area, kind)])
    return parsed.select(*names, parsed["day"].alias("feed_date")) if area == "retail" else parsed.select(*names)


@pytest.fixture(scope="module")
def shop(spark):
    return RetailTables(*[loaded(spark, "retail", RETAIL, k) for k in ("customers", "products", "branches", "sales")])


@pytest.fixture(scope="module")
def kitchen(spark):
    return FoodTables(*[loaded(spark, "food", FOOD, k) for k in ("customers", "fooditems", "orders")])


def values(df, *columns):
    return [tuple(r) if len(columns) > 1 else r[0] for r in df.select(*columns).collect()]


def test_retail_reports(shop):
    assert values(retail.total_revenue(shop), "total_revenue") == [320]
    spent = [(1, 100), (2, 75), (3, 75), (4, 30), (6, None)]
    assert values(retail.customer_sales(shop), "customer_id", "total_spending") == spent
    assert values(retail.top_customer(shop), "customer_name", "total_spending") == [("Bo", 150)]
    assert values(retail.top3_products(shop), "product_name", "total_revenue") == [("Lamp", 120), ("Kettle", 100), ("Pan", 100)]
    assert values(retail.customer_rank(shop), "customer_rank") == [1, 2, 2, 4, 5]
    assert sorted(values(retail.top_product_per_category(shop), "product_id")) == [10, 12, 13]
    assert values(retail.cumulative_sales(shop), "cumulative_sales") == [100, 175, 200, 250, 280, 280, 280, 320]
    assert set(values(retail.average_sale(shop), "average_sale_amount")) == {Decimal("45.714286")}
    assert values(retail.above_average_customers(shop), "customer_id") == [1, 2, 3]
    assert retail.sales_report_rows(shop).count() == 7
    assert dict(values(retail.customer_id_totals(shop.sales), "customer_id", "total_spending")) == dict(spent) | {99: 40}


def test_food_reports(kitchen):
    assert values(food.total_revenue(kitchen), "total_revenue") == [Decimal("22.50")]
    assert values(food.category_revenue(kitchen), "category", "total_cat_revenue") == [("Starter", Decimal("22.50"))]
    assert values(food.category_revenue_as_written(kitchen), "category", "total_cat_revenue") == [
        ("Starter", Decimal("45.00")), ("Dessert", Decimal("22.50"))]
    assert values(food.orders_per_customer(kitchen), "customer_id", "customer_name", "orders_placed") == [(1, "Ada Stone", 2), (2, None, 0)]
    assert values(food.orders_with_status(kitchen), "order_id") == [1]
    assert values(food.orders_after(kitchen, dt.date(2030, 3, 10)), "order_id") == [2]


def test_the_cutoff_is_midnight_in_any_zone(kitchen, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert values(food.orders_after(kitchen, dt.date(2030, 3, 10)), "order_id") == [2]
    finally:
        monkeypatch.undo()
        time.tzset()
