"""Streaming running totals of lines and product revenue per seller.

A row equal in every column to a row seen before, in the same or an earlier micro-batch, is a
rerun repeat and ignored. Each batch adds the totals of its new rows; the running total of a
seller is their sum. Partial aggregation pre-sums the hot seller's rows in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.streaming.seen import read_batches, remember, run_batches, write_batch


def run_seller_sales(spark: SparkSession, landing: str, schema: StructType, work: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed order-lines file not processed yet; return the totals per seller.

    ``landing`` holds ``load_date=<D>`` folders of the order-lines export; ``work`` holds the
    checkpoint, the seen rows and the totals.
    """
    price = F.when(F.col("price").rlike("[^ \\t\\r\\n]"), F.col("price")).cast("decimal(18,2)")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = remember(batch, "load_date", f"{work}/seen", batch_id)
        write_batch(new.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"),
                                                 F.sum(price).alias("product_revenue")),
                    f"{work}/totals", batch_id)

    run_batches(spark, landing, schema, f"{work}/checkpoint", add, max_files_per_trigger)
    totals = read_batches(spark, f"{work}/totals", "seller_id string, lines bigint, product_revenue decimal(28,2)")
    return totals.groupBy("seller_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("product_revenue").cast("decimal(38,2)").alias("product_revenue"))
