"""Streams count exactly, whatever the order of the files, the batches and the restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidemart.sources.snapshots import land_snapshot, landed_schema
from tidemart.sources.tables import RawTables
from tidemart.streaming.daily_orders import run_daily_orders
from tidemart.streaming.seller_sales import run_seller_sales


def _land(df, path, parts):
    """Rows dealt over files out of date order; about a third of each date in a later file."""
    for part in range(parts):
        (df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == parts - 1 - part).coalesce(1)
         .write.mode("append").partitionBy("load_date").parquet(path))


def _months(df, *months):
    return df.where(F.substring("load_date", 1, 7).isin(*months))


def test_seller_totals(spark, small_dir, tmp_path):
    lines = _months(RawTables(spark, small_dir).order_items, "2022-11", "2022-12")
    lines = lines.unionByName(lines.limit(20))
    landing, work = f"{tmp_path}/lines", f"{tmp_path}/work"
    _land(lines, landing, 2)
    run_seller_sales(spark, landing, landed_schema(lines), work, max_files_per_trigger=40)
    lines.limit(15).write.mode("append").partitionBy("load_date").parquet(landing)
    got = run_seller_sales(spark, landing, landed_schema(lines), work)
    expected = lines.distinct().groupBy("seller_id").agg(
        F.count("*"), F.sum(F.col("price").cast("decimal(18,2)")).cast("decimal(38,2)"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_daily_orders(spark, small_dir, tmp_path):
    orders = _months(RawTables(spark, small_dir).orders, "2022-11", "2022-12")
    landing, work = f"{tmp_path}/orders", f"{tmp_path}/work"
    _land(orders, landing, 2)
    run_daily_orders(spark, landing, landed_schema(orders), work, max_files_per_trigger=40)
    orders.limit(15).write.mode("append").partitionBy("load_date").parquet(landing)
    got = run_daily_orders(spark, landing, landed_schema(orders), work)
    day = F.to_date(F.col("order_purchase_timestamp").cast("timestamp_ntz"))
    dated = orders.withColumn("order_date", day)
    on_time = F.datediff(F.to_date("load_date"), "order_date") <= 7
    expected = dated.where(on_time).groupBy("order_date").agg(F.countDistinct("order_id"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    late = spark.read.parquet(f"{work}/late_rows").count()
    assert late == dated.where(~F.coalesce(on_time, F.lit(False))).count() + (
        dated.limit(15).where(~F.coalesce(on_time, F.lit(False))).count())


def test_tables_without_rows(spark, small_dir, tmp_path):
    raw = RawTables(spark, small_dir)
    for name, rows, run in (("orders", raw.orders, run_daily_orders), ("lines", raw.order_items, run_seller_sales)):
        land_snapshot(rows.limit(0), str(tmp_path), name)
        assert run(spark, f"{tmp_path}/{name}", landed_schema(rows), f"{tmp_path}/{name}_work").count() == 0
