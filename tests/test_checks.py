"""Checks and audits over the worked example with more planted faults (all made up for the test):
a repeated order and line, an order without a purchase time, and a score of 6."""

from __future__ import annotations

import pytest
from test_worked_example import INPUTS, write_example

from tidemart.operators import checks

FAULTS = {
    "raw_orders": ('o1,c1," Delivered ",2017-01-01 10:00:00,2017-01-01 11:00:00,2017-01-02 09:00:00,'
                   "2017-01-05 12:00:00,2017-01-10 00:00:00\no6,c1,delivered,,,,,\n"),
    "raw_order_items": "o9,1,p1,s1,2019-01-02 00:00:00,-1.00,0.00\n",
    "raw_order_reviews": "r6,o5,6,,,2019-01-05 00:00:00,2019-01-06 00:00:00\n",
}

EXPECTED = {
    "check_not_null": (["order_id"], [("o6",)]),
    "check_unique": (["order_id", "n"], [("o1", 2)]),
    "check_unique_combination": (["order_id", "order_item_id", "n"], [("o1", 1, 2), ("o1", 2, 2), ("o1", 3, 2)]),
    "check_accepted_values": (["order_status", "n"], [("lost", 1)]),
    "check_relationships": (["order_id", "product_id"], [("o4", "p8"), ("o4", "p9")]),
    "check_not_blank": (["customer_id"], [("c4",)]),
    "check_non_negative": (["order_id"], [("o9",), ("o9",)]),
    "check_range": (["review_id", "order_id", "review_score"], [("r6", "o5", 6)]),
    "check_chronology": (["order_id", "rule"], [("o3", "delivered_before_purchase"), ("o5", "estimated_before_purchase")]),
    "check_date_key": (["order_item_key"], []),
    "check_derived_columns": (["check_name", "failures"], [
        ("is_repeat_customer", 0), ("order_month", 0), ("order_month_text", 0), ("order_year", 0), ("order_year_text", 0)]),
    "check_revenue_identity": (["mart_name", "failures"], [("mart_daily_sales", 1), ("mart_product_performance", 1)]),
    "check_required_metrics": (["metric", "failures"], [
        ("avg_order_value", 0), ("line_item_count", 0), ("order_count", 0), ("total_revenue", 0)]),
    "audit_null_counts": (["table_name", "null_count"], [("bi_product_performance", 1), ("bi_seller_performance", 1)]),
    "audit_duplicate_keys": (["order_id", "order_item_id", "n"], [("o9", 1, 2)]),
    "audit_orphans": (["relationship", "orphan_rows"], [
        ("items_orders", 2), ("items_products", 2), ("items_sellers", 2), ("orders_customers", 0),
        ("payments_orders", 1), ("reviews_orders", 0)]),
    "audit_count_parity": (["view_name", "status"], [
        ("bi_customer_360", "PASS"), ("bi_daily_sales_overview", "PASS"), ("bi_product_performance", "PASS"),
        ("bi_seller_performance", "PASS")]),
    "audit_value_counts": (["order_status", "n", "rank"], [
        ("canceled", 1, 2), ("delivered", 4, 1), ("lost", 1, 3), ("shipped", 1, 4)]),
    "audit_sample_rows": (["order_id"], [("o3",)]),
}


@pytest.fixture(scope="module")
def faulty_root(spark, tmp_path_factory):
    return write_example(spark, {name: text + FAULTS.get(name, "") for name, text in INPUTS.items()},
                         str(tmp_path_factory.mktemp("faulty")))


@pytest.mark.parametrize("name", EXPECTED)
def test_finds_planted_faults(spark, faulty_root, name):
    columns, expected = EXPECTED[name]
    got = getattr(checks, name)(spark, faulty_root).select(*columns).collect()
    assert sorted(map(tuple, got)) == expected
