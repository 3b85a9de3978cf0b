"""Dated landing: the rows of each date, reruns of one date, and tables without rows."""

from __future__ import annotations

from collections import Counter

from tidemart.sources.snapshots import land_snapshot, landed_schema, read_snapshot

SCHEMA = "id string, load_date string"


def test_a_rerun_replaces_its_date_alone(spark, tmp_path):
    rows = [("a", "2023-01-01"), ("a", "2023-01-01"), ("b", "2023-01-02"), (None, "2023-01-02"), ("c", "2023-01-02")]
    report = land_snapshot(spark.createDataFrame(rows, SCHEMA), str(tmp_path), "t")
    assert {tuple(r) for r in report.collect()} == {("t", "2023-01-01", 2), ("t", "2023-01-02", 3)}
    changed = spark.createDataFrame([("x", "2023-01-01"), ("y", "2023-01-02")], SCHEMA)
    assert [tuple(r) for r in land_snapshot(changed, str(tmp_path), "t", "2023-01-02").collect()] == [("t", "2023-01-02", 1)]
    got = {day: Counter(r.id for r in read_snapshot(spark, str(tmp_path), "t", day).collect()) for day in ("2023-01-01", "2023-01-02")}
    assert got == {"2023-01-01": Counter({"a": 2}), "2023-01-02": Counter({"y": 1})}


def test_table_without_rows(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert land_snapshot(empty, str(tmp_path), "t").collect() == []
    assert read_snapshot(spark, str(tmp_path), "t", "2023-01-01", landed_schema(empty)).collect() == []
