"""Stored tables: contents are replaced safely and tables of others are left alone."""

from __future__ import annotations

import pytest

from tidemart.sources import warehouse as store


def test_foreign_table_survives(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS foreign_raw")
    spark.createDataFrame([(1,), (2,)], "a int").write.saveAsTable("foreign_raw.raw_orders")
    files = f"{tmp_path}/files"
    spark.createDataFrame([(3,)], "a int").write.parquet(files)
    with pytest.raises(store.ForeignTable):
        store.register_external(spark, "foreign_raw", "raw_orders", files)
    with pytest.raises(store.ForeignTable):
        store.replace_table(spark, spark.range(1), "foreign_raw", "raw_orders", str(tmp_path))
    assert spark.table("foreign_raw.raw_orders").count() == 2


def test_own_table_is_replaced(spark, tmp_path):
    for rows, schema in (([(1,)], "a int"), ([(2,), (3,)], "a int"), ([("x",)], "b string")):
        got = store.replace_table(spark, spark.createDataFrame(rows, schema), "own_raw", "t", str(tmp_path))
        assert [tuple(r) for r in got.orderBy(got.columns[0]).collect()] == rows


def test_tables_are_stored_compactly(spark, tmp_path):
    got = store.replace_table(spark, spark.range(5), "own_raw", "compact", str(tmp_path))
    assert {path.endswith(".zstd.parquet") for path in got.inputFiles()} == {True}
