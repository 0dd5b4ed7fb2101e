"""Declared schemas of the stored tables and of the delivered CSV files.

Nothing is inferred: every read applies one of these schemas. Ids and
quantities are 64-bit integers, money is exact decimal, the sale day is a DATE
and the order time a TIMESTAMP_NTZ (the files carry no zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables, as delivered and typed (one row per delivered row).
SHOP_CUSTOMER_FEED = "customer_id BIGINT, customer_name STRING, city STRING, membership STRING, feed_date DATE"
SHOP_PRODUCT_FEED = "product_id BIGINT, product_name STRING, category STRING, price DECIMAL(10,2), feed_date DATE"
SHOP_BRANCH_FEED = "branch_id BIGINT, branch_name STRING, city STRING, feed_date DATE"
SHOP_TRANSACTIONS = ("sale_id BIGINT, customer_id BIGINT, product_id BIGINT, branch_id BIGINT, "
                     "quantity BIGINT, sale_date DATE, total_amount DECIMAL(12,2), feed_date DATE")
FOOD_CUSTOMER_FEED = ("customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
                      "phone STRING, address STRING")
FOOD_MENU_FEED = ("food_id BIGINT, name STRING, description STRING, price DECIMAL(10,2), "
                  "category STRING, availability STRING")
FOOD_ORDER_FEED = ("order_id BIGINT, customer_id BIGINT, food_id BIGINT, quantity BIGINT, "
                   "order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(10,2)")
LANDED_LINES = "file_name STRING, line_no BIGINT, line STRING"

TABLES = {
    "shop_customer_feed": SHOP_CUSTOMER_FEED,
    "shop_product_feed": SHOP_PRODUCT_FEED,
    "shop_branch_feed": SHOP_BRANCH_FEED,
    "shop_transactions": SHOP_TRANSACTIONS,
    "food_customer_feed": FOOD_CUSTOMER_FEED,
    "food_menu_feed": FOOD_MENU_FEED,
    "food_order_feed": FOOD_ORDER_FEED,
    "landed_lines": LANDED_LINES,
    "food_signup_lines": LANDED_LINES,
}

# Delivered CSV files: the columns of each file kind, in file order. The file
# kind is the file's base name; the area is the first folder of its path.
FILE_KINDS = {
    ("retail", "customers"): "customer_id BIGINT, customer_name STRING, city STRING, membership STRING",
    ("retail", "products"): "product_id BIGINT, product_name STRING, category STRING, price DECIMAL(10,2)",
    ("retail", "branches"): "branch_id BIGINT, branch_name STRING, city STRING",
    ("retail", "sales"): ("sale_id BIGINT, customer_id BIGINT, product_id BIGINT, branch_id BIGINT, "
                          "quantity BIGINT, sale_date DATE, total_amount DECIMAL(12,2)"),
    ("food", "customers"): FOOD_CUSTOMER_FEED,
    ("food", "orders"): FOOD_ORDER_FEED,
    ("food", "fooditems"): FOOD_MENU_FEED,
}

SALES_COLUMNS = ["sale_id", "customer_id", "product_id", "branch_id", "quantity", "sale_date", "total_amount"]


def struct_of(ddl: str) -> T.StructType:
    """The StructType of a DDL column list, parsed by Spark (needs an active session)."""
    return T.DataType.fromDDL(ddl)


def field_names(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]
