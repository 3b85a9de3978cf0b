"""Weekly demand: better than repeating the last week, and defined on thin data."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemart.operators.forecast import CATEGORY, forecast_categories, latest_weeks_forecast
from tidemart.sources.tables import RawTables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_is_well_below_that_of_the_last_week(spark, data_dir, scale):
    found = latest_weeks_forecast(RawTables(spark, f"{data_dir}/{scale}"))
    assert found.error <= 0.9 * found.error_of_last_week
    rows = found.weeks.collect()
    weeks = {r.week_start for r in rows}
    assert len(weeks) == 4 and all(w.weekday() == 0 for w in weeks)
    assert len(rows) == 4 * len({r[CATEGORY] for r in rows}) and all(r.forecast_lines >= 0 for r in rows)


def test_thin_history(spark, tmp_path):
    monday = dt.date(2023, 7, 31)
    rows = [("a", monday - dt.timedelta(days=7), 6), (None, monday - dt.timedelta(days=14), 4), ("new", monday, 3)]
    weekly = spark.createDataFrame(rows, f"{CATEGORY} string, week_start date, lines long")
    got = forecast_categories(weekly, monday, f"{tmp_path}/m")
    assert {r[CATEGORY] for r in got.weeks.collect()} == {"a", None} and got.weeks.count() == 8
    assert forecast_categories(weekly.limit(0), monday, f"{tmp_path}/n").weeks.count() == 0
