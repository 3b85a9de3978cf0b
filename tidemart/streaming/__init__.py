"""Structured Streaming jobs over the dated landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.session import work_dir
from tidemart.sources.snapshots import land_snapshot, landed_schema
from tidemart.sources.tables import RawTables
from tidemart.streaming.daily_orders import run_daily_orders
from tidemart.streaming.seller_sales import run_seller_sales


def streaming_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land the orders export by load date, then count orders per purchase day as a stream."""
    orders = RawTables(spark, root).orders
    landing = work_dir(spark, "landing")
    land_snapshot(orders, landing, "orders")
    return run_daily_orders(spark, f"{landing}/orders", landed_schema(orders),
                            work_dir(spark, "streaming_daily_orders"))


def streaming_seller_sales(spark: SparkSession, root: str) -> DataFrame:
    """Land the order-lines export by load date, then total lines and revenue per seller."""
    items = RawTables(spark, root).order_items
    landing = work_dir(spark, "landing")
    land_snapshot(items, landing, "order_items")
    return run_seller_sales(spark, f"{landing}/order_items", landed_schema(items),
                            work_dir(spark, "streaming_seller_sales"))
