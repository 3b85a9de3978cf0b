"""A small, deliberately dirty warehouse (all rows made up for this test) with hand-computed
marts: canceled orders count, NULL freight nulls the gross, unknown products and sellers merge
into one row, repeated review exports keep the latest answer, and scores round at both levels."""

from __future__ import annotations

import csv
import io
from decimal import Decimal as D

import pytest

from tidemart.operators import core, marts, quality
from tidemart.plans import warehouse

INPUTS = {
    "raw_orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1," Delivered ",2017-01-01 10:00:00,2017-01-01 11:00:00,2017-01-02 09:00:00,2017-01-05 12:00:00,2017-01-10 00:00:00
o2,c3,canceled,2017-01-01 23:59:59,,,,2017-01-12 00:00:00
o3,c2,delivered,2018-12-31 08:00:00,,,2018-12-30 08:00:00,2019-01-10 00:00:00
o4,c4,shipped,2018-12-31 09:00:00,,,,2019-01-10 00:00:00
o5,c3,lost,2018-02-01 00:30:00,,,,2018-02-01 00:00:00
""",
    "raw_order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,2017-01-03 00:00:00,10.00,1.00
o1,2,p1,s1,2017-01-03 00:00:00,10.00,1.00
o1,3,p2,s2,2017-01-03 00:00:00,20.00,2.00
o2,1,p1,s1,2017-01-04 00:00:00,5.00,0.01
o3,1,p3,s1,2019-01-02 00:00:00,30.00,
o4,1,p8,s8,2019-01-02 00:00:00,3.00,0.50
o4,2,p9,s9,2019-01-02 00:00:00,4.00,0.50
o9,1,p1,s1,2019-01-02 00:00:00,-1.00,0.00
""",
    "raw_customers": """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01000," São Paulo ",sp
c2,u1,13000,CAMPINAS,SP
c3,u2,50000,recife,pe
c4,"  ",59000,natal,RN
""",
    "raw_products": """product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,livros,12,200,1,500,20,3,14
p2,sem_traducao,9,80,2,-5,10,10,10
p3,,,,,,,,
""",
    "category_translation": """product_category_name,product_category_name_english
livros,books
""",
    "raw_sellers": """seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,80000," Curitiba",pr
s2,11000,santos,SP
s3,69000,manaus,AM
""",
    "raw_order_payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,CREDIT_CARD,3,40.00
o1,2,voucher,1,4.00
o2,,boleto,-1,5.01
,1,boleto,1,9.00
""",
    "raw_order_reviews": """review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r1,o1,1,,,2017-01-06 00:00:00,2017-01-07 00:00:00
r1,o1,5,ótimo,"first line, ""quoted""
second line",2017-01-06 00:00:00,2017-01-08 00:00:00
r1,o1,2,,,2017-01-09 00:00:00,
r2,o1,5,,,2017-01-06 00:00:00,2017-01-07 00:00:00
r3,o1,4,,,2017-01-06 00:00:00,2017-01-07 00:00:00
r1,o2,2,,,2017-01-06 00:00:00,2017-01-07 00:00:00
r4,o3,,,,2019-01-05 00:00:00,
r5,o4,3,,,2019-01-05 00:00:00,2019-01-06 00:00:00
""",
}


def write_example(spark, inputs, root):
    """Store CSV texts as raw tables in ``root``."""
    for name, text in inputs.items():
        rows = list(csv.reader(io.StringIO(text)))
        header, body = rows[0], [[v if v != "" else None for v in r] for r in rows[1:]]
        columns = header if name == "category_translation" else header + ["load_date"]
        data = body if name == "category_translation" else [r + ["2019-02-01"] for r in body]
        schema = ", ".join(f"`{c}` string" for c in columns)
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def example_root(spark, tmp_path_factory):
    return write_example(spark, INPUTS, str(tmp_path_factory.mktemp("example")))


def _rows(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def test_daily_sales(spark, example_root):
    got = _rows(marts.mart_daily_sales(spark, example_root),
                ["order_date_key", "order_count", "line_item_count", "product_revenue",
                 "freight_revenue", "gross_revenue", "avg_order_value"])
    assert got == sorted([(20170101, 2, 4, D("45.00"), D("4.01"), D("49.01"), D("24.51")),
                          (20181231, 2, 3, D("37.00"), D("1.00"), D("8.00"), D("4.00"))],
                         key=repr)


def test_product_performance(spark, example_root):
    got = _rows(marts.mart_product_performance(spark, example_root),
                ["product_id", "product_category_name_en", "order_count", "line_item_count",
                 "product_revenue", "freight_revenue", "gross_revenue"])
    assert got == sorted([
        ("p1", "books", 2, 3, D("25.00"), D("2.01"), D("27.01")),
        ("p2", "unknown", 1, 1, D("20.00"), D("2.00"), D("22.00")),
        ("p3", "unknown", 1, 1, D("30.00"), None, None),
        (None, None, 1, 2, D("7.00"), D("1.00"), D("8.00"))], key=repr)


def test_customer_360(spark, example_root):
    got = _rows(marts.mart_customer_360(spark, example_root),
                ["customer_unique_id", "total_orders", "total_items", "lifetime_value",
                 "avg_order_value"])
    assert got == sorted([("u1", 2, 4, D("44.00"), D("22.00")),
                          ("u2", 1, 1, D("5.01"), D("5.01"))], key=repr)


def test_seller_performance(spark, example_root):
    got = _rows(marts.mart_seller_performance(spark, example_root),
                ["seller_id", "order_count", "line_item_count", "gross_revenue",
                 "avg_review_score"])
    assert got == sorted([("s1", 3, 4, D("27.01"), D("3.34")),
                          ("s2", 1, 1, D("22.00"), D("4.67")),
                          (None, 1, 2, D("8.00"), None)], key=repr)


def test_core_counts_and_review_dedup(spark, example_root):
    c = core.core(spark, example_root)
    assert c.fact_order_items.count() == 7
    assert c.dim_date.count() == 3
    assert c.dim_payment.count() == 3
    reviews = c.dim_review
    assert reviews.count() == 6
    kept = reviews.where("review_id = 'r1' AND order_id = 'o1'").first()
    assert kept.review_score == 5
    assert kept.review_comment_message == 'first line, "quoted"\nsecond line'


def test_quality_suite_catches_planted_faults(spark, example_root, tmp_path):
    result = warehouse.refresh(spark, example_root, str(tmp_path / "wh"), prefix="example_")
    report = {r.rule_name: r.failures for r in result.quality.collect()}
    assert len(report) == len(quality.ALL_RULES) == 107
    assert report["accepted_values_stg_orders_order_status"] == 1          # lost
    assert report["relationships_stg_order_items_order_id__stg_orders"] == 1  # o9
    assert report["too_early_stg_orders_order_delivered_customer_ts"] == 1               # o3
    assert report["too_early_stg_orders_order_estimated_delivery_ts"] == 1              # o5
    assert report["negative_stg_order_items_amounts"] == 1             # o9 price
    assert report["negative_stg_products_sizes"] == 1             # p2 weight
    assert report["unnamed_stg_customers_customer_unique_id"] == 1       # c4
    assert report["negative_stg_payments_payments"] == 1  # o2 instalments
    assert report["not_null_dim_payment_payment_key"] == 1                 # NULL sequence
    assert report["unique_dim_review_review_key"] == 0
    built = {r.name: r.row_count for r in result.built.collect()}
    assert built["fact_order_items"] == 7 and built["dim_review"] == 6
    with pytest.raises(quality.QualityError):
        quality.raise_on_failure(result.quality)
