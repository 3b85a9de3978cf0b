"""Orders of products and sellers that no dimension lists."""

from __future__ import annotations

from decimal import Decimal

from tidemart.operators import marts

FACT = "order_id string, product_key string, seller_key string, price decimal(18,2), freight_value decimal(18,2), gross_item_amount decimal(38,2)"


def test_an_order_counts_once_among_unlisted_keys(spark):
    one = Decimal(1)
    fact = spark.createDataFrame([(order, key, key, one, one, one + one) for order, key in [
        ("a", "known"), ("a", "known"), ("b", "known"), ("a", "lost"), ("a", "gone"), ("a", None), ("b", None)]], FACT)
    products = spark.createDataFrame([("known", "p", "toys")] * 2, "product_key string, product_id string, product_category_name_en string")
    sellers = spark.createDataFrame([("known", "s", "x", "Y"), ("known", "s", "z", "Y")],
                                    "seller_key string, seller_id string, seller_city string, seller_state string")
    scores = spark.createDataFrame([("a", Decimal(5)), ("b", Decimal(2))], "order_id string, order_avg_review_score decimal(38,2)")
    found = marts.build_mart_product_performance(fact, products)
    assert {(r.product_key, r.order_count, r.line_item_count, r.gross_revenue) for r in found.collect()} == {("known", 2, 6, 12), (None, 2, 4, 8)}
    found = marts.build_mart_seller_performance(fact, sellers, scores)
    assert {(r.seller_city, r.order_count, r.line_item_count, r.avg_review_score) for r in found.collect()} == {
        ("x", 2, 3, Decimal("3.5")), ("z", 2, 3, Decimal("3.5")), (None, 2, 4, None)}
