"""Streaming count of orders per purchase day, with late rows sent to a side output.

A row is late when it lands more than ``late_after_days`` days after its purchase date; late rows,
and rows without a purchase time, do not count and are stored in a side output instead. Of the
others, each order counts once a day, however many versions and repeats of it arrive and when.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.streaming.seen import read_batches, remember, run_batches, write_batch

LATE_AFTER_DAYS = 7


def _purchase_date() -> Column:
    text = F.when(F.col("order_purchase_timestamp").rlike("[^ \\t\\r\\n]"),
                  F.col("order_purchase_timestamp"))
    return F.to_date(text.cast("timestamp_ntz"))


def run_daily_orders(spark: SparkSession, landing: str, schema: StructType, work: str,
                     late_after_days: int = LATE_AFTER_DAYS,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed orders file not processed yet and return the per-day counts.

    ``landing`` holds ``load_date=<D>`` folders; ``work`` holds the checkpoint, the counted orders,
    the counts and the late rows.
    """
    lag = F.datediff(F.to_date("load_date"), "order_date")
    on_time = F.coalesce(lag <= late_after_days, F.lit(False))

    def add(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select("order_id", "load_date", _purchase_date().alias("order_date"))
        write_batch(dated.where(~on_time), f"{work}/late_rows", batch_id)
        new = remember(dated.where(on_time).select("order_id", "order_date"), "order_date",
                       f"{work}/counted", batch_id)
        write_batch(new.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders")),
                    f"{work}/counts", batch_id)

    run_batches(spark, landing, schema, f"{work}/checkpoint", add, max_files_per_trigger)
    return (read_batches(spark, f"{work}/counts", "order_date date, orders bigint").groupBy("order_date")
            .agg(F.sum("orders").alias("orders")))
