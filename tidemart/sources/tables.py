"""Raw tables of the warehouse and how to read them.

A raw table holds every exported column as text plus ``load_date``, the landing date of the export
that delivered the row. Tables are stored as Parquet under one folder, ``<root>/<name>.parquet``;
Spark prunes columns and pushes filters into those scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_ORDERS = "raw_orders"
RAW_ORDER_ITEMS = "raw_order_items"
RAW_PAYMENTS = "raw_order_payments"
RAW_REVIEWS = "raw_order_reviews"
RAW_CUSTOMERS = "raw_customers"
RAW_PRODUCTS = "raw_products"
RAW_SELLERS = "raw_sellers"
CATEGORY_LOOKUP = "category_translation"

RAW_TABLES = [RAW_ORDERS, RAW_ORDER_ITEMS, RAW_PAYMENTS, RAW_REVIEWS, RAW_CUSTOMERS,
              RAW_PRODUCTS, RAW_SELLERS]
SOURCE_TABLES = RAW_TABLES + [CATEGORY_LOOKUP]

# Export dataset name -> raw table it loads.
DATASET_TABLES = {
    "orders": RAW_ORDERS,
    "order_items": RAW_ORDER_ITEMS,
    "customers": RAW_CUSTOMERS,
    "products": RAW_PRODUCTS,
    "sellers": RAW_SELLERS,
    "order_payments": RAW_PAYMENTS,
    "order_reviews": RAW_REVIEWS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class RawTables:
    """Lazy handles on the raw tables of one folder; nothing is read until a plan runs.

    With ``until``, they hold only what had landed by the end of that date. The lookup is undated.
    """

    spark: SparkSession
    root: str
    until: str | None = None

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.root, name)
        if self.until is None or name == CATEGORY_LOOKUP:
            return rows
        return rows.where(F.col("load_date") <= self.until)

    @property
    def orders(self) -> DataFrame:
        return self.table(RAW_ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.table(RAW_ORDER_ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.table(RAW_PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(RAW_REVIEWS)

    @property
    def customers(self) -> DataFrame:
        return self.table(RAW_CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(RAW_PRODUCTS)

    @property
    def sellers(self) -> DataFrame:
        return self.table(RAW_SELLERS)

    @property
    def category_lookup(self) -> DataFrame:
        return self.table(CATEGORY_LOOKUP)
