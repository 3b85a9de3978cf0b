"""Unusual load volumes: reference SQL, and exports that are known to be faulty."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff_rows, duck_over, rows_of_duckdb, rows_of_spark
from tidemart.operators.volumes import UNUSUAL_LOADS_SQL, build_unusual_loads, unusual_load_volumes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    ours, reference = rows_of_spark(unusual_load_volumes(spark, root)), rows_of_duckdb(duck_over(root), UNUSUAL_LOADS_SQL)
    assert diff_rows(ours, reference) == ([], [])
    assert len(ours) == len(reference) > 0


def test_faulty_exports_stand_out_and_weekends_do_not(spark):
    start = dt.date(2024, 1, 1)
    rows = {}
    for i in range(100):
        day = start + dt.timedelta(i)
        rows[str(day)] = (20 if day.weekday() > 4 else 100) + i % 3
    half, missing, twice = "2024-03-12", "2024-03-20", "2024-04-02"
    rows[half], rows[twice] = 50, 2 * rows[twice]
    del rows[missing]
    loads = spark.createDataFrame([(d,) for d, n in rows.items() for _ in range(n)], "load_date string")
    found = build_unusual_loads({"orders": loads, "sellers": loads.limit(0)}).collect()
    assert {r.load_date for r in found if r.unusual} == {half, missing, twice}
    assert len(found) == 100 and {r.dataset for r in found} == {"orders"}
    assert all((r.unusual is None) == (r.load_date < "2024-02-26") for r in found)
