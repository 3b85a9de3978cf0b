"""Distinct buyers from stored daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duck_over
from tidemart.operators.buyers import EXACT_BUYERS_SQL, buyers_in_periods, buyers_of, calendar_periods, update_daily_buyers
from tidemart.sources.tables import RawTables


def check(found, exact):
    assert found.keys() == exact.keys()
    errors = [abs(found[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.1
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items() if n <= 100)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {(a, z): n for a, z, n in duck_over(root).sql(EXACT_BUYERS_SQL).fetchall()}
    check({(r[0], r[1]): r[2] for r in buyers_in_periods(spark, root).collect()}, exact)


def test_late_orders_reach_their_days(spark, small_dir, tmp_path):
    raw = RawTables(spark, small_dir)
    tables = raw.orders, raw.order_items, raw.customers
    place = str(tmp_path / "buyers")
    # Lines land later than orders, customers last.
    for cuts in (("2022-06-30", "2022-03-31", "2021-12-31"), ("9", "2022-12-31", "2022-12-31"), ("9", "9", "9")):
        daily = update_daily_buyers(*(t.where(F.col("load_date") <= c) for t, c in zip(tables, cuts, strict=True)), place)
    exact = {(a, z): n for a, z, n in duck_over(small_dir).sql(EXACT_BUYERS_SQL).fetchall()}
    check({(r[0], r[1]): r[2] for r in buyers_of(calendar_periods(daily), daily).collect()}, exact)
    day = dt.date(1999, 1, 1)
    odd = spark.createDataFrame([(day, day), (day, day), (day, None), (day, dt.date(1998, 1, 1))],
                                "period_from date, period_to date")
    assert [tuple(r) for r in buyers_of(odd, daily).collect()] == [(day, day, 0)]
