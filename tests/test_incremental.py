"""Incremental jobs: reruns change nothing, and batching does not change the result."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidemart.operators.history import apply_upserts, refresh_fact_incrementally
from tidemart.sources.increments import IncrementalTable
from tidemart.sources.tables import RawTables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_rerun_and_batches(spark, small_dir, tmp_path):
    orders = RawTables(spark, small_dir).orders
    cut = sorted(r[0] for r in orders.select("load_date").distinct().collect())[200]
    stepwise = str(tmp_path / "steps")
    apply_upserts(orders.where(F.col("load_date") <= cut), ["order_id"], stepwise)
    first = apply_upserts(orders, ["order_id"], stepwise)
    again = apply_upserts(orders, ["order_id"], stepwise)
    once = apply_upserts(orders, ["order_id"], str(tmp_path / "once"))
    assert _bag(first) == _bag(again) == _bag(once)
    assert first.count() == orders.select("order_id").distinct().count()


def test_fact_when_one_source_lags(spark, small_dir, tmp_path):
    raw = RawTables(spark, small_dir)
    orders, lines = raw.orders, raw.order_items
    once = _bag(refresh_fact_incrementally(orders, lines, str(tmp_path / "once")))
    for name, steps in {"orders_first": [(orders, lines.limit(0)), (orders, lines)],
                        "lines_first": [(orders.limit(0), lines), (orders, lines)]}.items():
        for first, second in steps:
            fact = refresh_fact_incrementally(first, second, str(tmp_path / name))
        assert _bag(fact) == once, name


def test_incremental_fact_equals_one_batch(spark, small_dir, tmp_path):
    raw = RawTables(spark, small_dir)
    dates = sorted(r[0] for r in raw.orders.select("load_date").distinct().collect())
    cut = dates[len(dates) // 2]
    steps = str(tmp_path / "steps")
    refresh_fact_incrementally(raw.orders.where(F.col("load_date") <= cut),
                               raw.order_items.where(F.col("load_date") <= cut), steps)
    stepped = refresh_fact_incrementally(raw.orders, raw.order_items, steps)
    rerun = refresh_fact_incrementally(raw.orders, raw.order_items, steps)
    once = refresh_fact_incrementally(raw.orders, raw.order_items, str(tmp_path / "once"))
    assert _bag(stepped) == _bag(once) == _bag(rerun)


def test_batch_rewrites_only_the_months_it_touches(spark, tmp_path):
    schema = "order_id string, order_status string, load_date string"
    first = [("a", "new", "2022-01-05"), ("b", "new", "2022-02-05"), ("c", "new", "2022-03-05"), ("d", None, "odd/1:2")]
    later = [("b", "sent", "2022-04-01"), ("e", "new", "2022-04-01"), ("e", "new", "2022-04-01")]
    late = [("b", "paid", "2022-03-31")]
    place = str(tmp_path / "orders")
    table = IncrementalTable(spark, place, ["order_id"], F.lit("unused"))
    apply_upserts(spark.createDataFrame(first, schema), ["order_id"], place)
    before = table.parts()
    now = apply_upserts(spark.createDataFrame(first + later, schema), ["order_id"], place)
    after = table.parts()
    assert {p for p in after if after[p] != before.get(p)} == {"2022-02", "2022-04"}
    assert _bag(now) == Counter([first[0], first[2], first[3], later[0], later[1]])
    # An export that arrives after a newer one doesn't bring back the older row.
    assert _bag(apply_upserts(spark.createDataFrame(first + later + late, schema), ["order_id"], place)) == _bag(now)
