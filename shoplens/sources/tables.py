"""Readers for the stored tables.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Every read applies the declared schema, so a file written with a wider type is
cast, never reinterpreted, and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared column types."""
    ddl = schemas.TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.struct_of(ddl).fields])


def relation(folder: str, name: str) -> str:
    """The stored table as text for a FROM clause, with its declared column types.

    A query defined by such text lists the table's files anew on each read.
    """
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in schemas.struct_of(schemas.TABLES[name]).fields)
    return f"(SELECT {columns} FROM parquet.`{table_path(folder, name)}`)"


@dataclass
class RetailTables:
    """The four retail tables: three dimension feeds and the sales fact.

    ``totals`` may hold stored sums of the same sales for each id, in the columns
    ``totalled_by, id, quantity, total_amount``; reports that sum by id then read
    these instead of the sales.
    """

    customers: DataFrame
    products: DataFrame
    branches: DataFrame
    sales: DataFrame
    totals: DataFrame | None = None

    def sales_by(self, key: str) -> DataFrame:
        """Rows whose sums of quantity and amount by ``key`` are those of the sales."""
        if self.totals is None:
            return self.sales
        return self.totals.where(F.col("totalled_by") == key).select(F.col("id").alias(key), "quantity", "total_amount")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RetailTables":
        return cls(
            customers=read_table(spark, folder, "shop_customer_feed"),
            products=read_table(spark, folder, "shop_product_feed"),
            branches=read_table(spark, folder, "shop_branch_feed"),
            sales=read_table(spark, folder, "shop_transactions"),
        )


@dataclass
class FoodTables:
    """The three food-service tables: customers, menu items and orders."""

    customers: DataFrame
    items: DataFrame
    orders: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FoodTables":
        return cls(
            customers=read_table(spark, folder, "food_customer_feed"),
            items=read_table(spark, folder, "food_menu_feed"),
            orders=read_table(spark, folder, "food_order_feed"),
        )


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files held as text lines: ``file_name, line_no, line``."""
    return read_table(spark, folder, "landed_lines")
