"""Catching up: exports in several forms, a stop midway, and runs that find nothing new."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tidemart.plans import catch_up as job
from tidemart.sources.csv import REQUIRED_COLUMNS
from tidemart.sources.tables import DATASET_TABLES

DAYS = ["2023-01-01", "2023-01-02", "2023-01-03"]


def write(folder, dataset, day, text):
    os.makedirs(f"{folder}/{dataset}/load_date={day}", exist_ok=True)
    with open(f"{folder}/{dataset}/load_date={day}/part.csv", "w", newline="") as file:
        file.write(text)


def orders(first, n, **named):
    """Made-up rows with every column that staging reads."""
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    rows = [[f"o{i}", f"c{i}", '"ship\nped"', "2023-01-01 10:00:00", "", "", "", " "] for i in range(first, first + n)]
    if named.get("reverse"):
        columns, rows = columns[::-1], [r[::-1] for r in rows]
    return named.get("end", "\n").join(map(",".join, [columns, *rows])) + named.get("end", "\n")


OTHERS = {
    "order_items": "shipping_limit_date", "customers": "customer_zip_code_prefix", "sellers": "seller_zip_code_prefix",
    "products": "product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,"
                "product_height_cm,product_width_cm",
    "order_payments": "payment_sequential,payment_installments",
    "order_reviews": "review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"}


@pytest.fixture
def inbox(tmp_path):
    folder = f"{tmp_path}/inbox"
    write(folder, "orders", DAYS[0], orders(0, 3))
    write(folder, "orders", DAYS[1], orders(3, 2, reverse=True))
    write(folder, "orders", DAYS[2], orders(5, 4, end="\r\n"))
    write(folder, "orders", "2023-01-04", "order_id,order_status\no9,x\no9,y\n")
    write(folder, "orders", "2023-01-05", orders(0, 0))
    write(folder, "orders", "2023-01-06", "")
    for dataset, more in OTHERS.items():
        names = [*REQUIRED_COLUMNS[dataset], *more.split(",")]
        write(folder, dataset, DAYS[0], ",".join(names) + "\n" + ",".join("1" for _ in names[:3]) + "," * (len(names) - 3) + "\n")
    write(folder, "order_reviews", DAYS[0], "review_id,order_id,review_score," + OTHERS["order_reviews"] + "\nr,o1,5,,,,\n")
    with open(f"{folder}/category_translation.csv", "w") as file:
        file.write("product_category_name,product_category_name_english\na,b\n")
    return folder


def raw_orders(spark, prefix):
    rows = spark.table(f"{prefix}raw.raw_orders").select("order_id", "order_status", "order_approved_at", "load_date").collect()
    return Counter(map(tuple, rows))


def test_loads_each_export_once_across_a_stop(spark, inbox, tmp_path, monkeypatch):
    calls, load = [], job.load_exports

    def stops(*args):
        calls.append(args[1])
        if len(calls) == 3:
            load(*args)  # the rows are stored, but not yet entered
            raise KeyboardInterrupt
        return load(*args)

    monkeypatch.setattr(job, "load_exports", stops)
    with pytest.raises(KeyboardInterrupt):
        job.catch_up(spark, inbox, f"{tmp_path}/w", prefix="late_", batch=2)
    report, result = job.catch_up(spark, inbox, f"{tmp_path}/w", prefix="late_", batch=2)
    got = {(r.dataset, r.load_date): (r.file_records, r.rows_loaded, r.status) for r in report.collect()}
    assert got == {**{(d, DAYS[0]): (1, 1, "loaded") for d in DATASET_TABLES}, ("orders", DAYS[0]): (3, 3, "loaded"),
                   ("orders", DAYS[1]): (2, 2, "loaded"), ("orders", DAYS[2]): (4, 4, "loaded"),
                   ("orders", "2023-01-04"): (2, 0, "missing_required_columns"),
                   ("orders", "2023-01-05"): (0, 0, "no_records"), ("orders", "2023-01-06"): (0, 0, "no_header")}
    expected = Counter({(f"o{i}", "ship\nped", None, DAYS[(i > 2) + (i > 4)]): 1 for i in range(9)})
    assert raw_orders(spark, "late_") == expected
    assert {r.name: r.row_count for r in result.built.collect()}["stg_orders"] == 9
    assert spark.table("late_quality.report").count() == 107
    lines = spark.read.parquet(f"{tmp_path}/w/rejected/orders").where("reason = 'missing_required_columns'").collect()
    assert [r.line for r in lines] == ["order_id,order_status", "o9,x", "o9,y"]

    again, result = job.catch_up(spark, inbox, f"{tmp_path}/w", prefix="late_")
    assert result is None and again.count() == len(got)
    write(inbox, "orders", "2023-01-05", orders(9, 1))
    report, result = job.catch_up(spark, inbox, f"{tmp_path}/w", prefix="late_", retry=True)
    assert result and raw_orders(spark, "late_") == expected + Counter({("o9", "ship\nped", None, "2023-01-05"): 1})
