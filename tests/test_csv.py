"""CSV scanning and export checks on small files made up for the test (including a ragged
record and an invalid byte)."""

from __future__ import annotations

import os

import pytest

from tidemart.sources import csv as csv_source


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_quoted_multiline_values_round_trip(spark, tmp_path):
    path = _write(tmp_path, "a.csv",
                  b'id,msg,t\n"1","line1\r\nline2 ""q""",""\n"2",," pad "\n')
    rows = [tuple(r) for r in csv_source.scan_csv(spark, path).collect()]
    assert rows == [("1", 'line1\r\nline2 "q"', ""), ("2", None, " pad ")]


def test_other_delimiter(spark, tmp_path):
    path = _write(tmp_path, "b.csv", b'id;v\n"1";"a,b"\n')
    assert [tuple(r) for r in csv_source.scan_csv(spark, path, sep=";").collect()] == [
        ("1", "a,b")]


def test_ragged_record_fails(spark, tmp_path):
    path = _write(tmp_path, "c.csv", b"a,b,c\n1,2\n")
    with pytest.raises(Exception):
        csv_source.scan_csv(spark, path).collect()


def test_invalid_byte_becomes_replacement_char(spark, tmp_path):
    path = _write(tmp_path, "d.csv", b'a,b\n"x\xffy","\xc3\xa9\xff"\n')
    assert [tuple(r) for r in csv_source.scan_csv(spark, path).collect()] == [
        ("x�y", "é�")]


def test_byte_order_mark_is_dropped(spark, tmp_path):
    path = _write(tmp_path, "e.csv", b"\xef\xbb\xbfname,eng\nlivros,books\n")
    assert csv_source.scan_csv(spark, path).columns == ["name", "eng"]


@pytest.mark.parametrize("content,status", [
    (None, "missing_file"),
    (b"", "no_header"),
    (b"order_id,!!!\n1,2\n", "empty_column_name"),
    (b"Order ID,order-id\n1,2\n", "duplicate_columns"),
    (b"order_id\n1\n", "missing_required_columns"),
    (b"order_id,customer_id,order_status,order_purchase_timestamp\n", "no_records"),
    (b"order_id,customer_id,order_status,order_purchase_timestamp\n1,2,3,4\n", "pass"),
])
def test_export_contract(spark, tmp_path, content, status):
    path = os.path.join(tmp_path, "orders.csv")
    if content is not None:
        _write(tmp_path, "orders.csv", content)
    assert csv_source.check_export(spark, path,
                                   csv_source.REQUIRED_COLUMNS["orders"]) == status


def test_records_ending_in_cr_lf(spark, tmp_path):
    path = _write(tmp_path, "f.csv", b'id,msg,v\r\n"1","in\r\nside",x\r\n2,,"y\r"\r\n')
    got = csv_source.scan_csv(spark, path)
    assert got.columns == ["id", "msg", "v"]
    assert [tuple(r) for r in got.collect()] == [("1", "in\r\nside", "x"), ("2", None, "y\r")]


def test_files_match_columns_by_name(spark, tmp_path):
    folder = tmp_path / "g.csv"
    folder.mkdir()
    _write(folder, "1.csv", b"id,city\n1,Recife\n")
    _write(folder, "2.csv", b"city,id\r\nNatal,2\r\n")
    _write(folder, "3.csv", b"")
    got = csv_source.scan_csv(spark, str(folder))
    assert sorted(map(tuple, got.select("id", "city").collect())) == [("1", "Recife"), ("2", "Natal")]
    _write(folder, "4.csv", b"id,state\n3,SP\n")
    with pytest.raises(csv_source.MixedColumns):
        csv_source.scan_csv(spark, str(folder))
