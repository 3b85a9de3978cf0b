"""Standard instances of the quality checks and the audit reports.

Each function takes the folder of raw tables, builds the models it inspects lazily and returns
the offending rows or a small report. The generic building blocks live in
:mod:`tidemart.operators.quality`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.operators import quality as Q
from tidemart.operators.bi import Dashboards, dashboards, repeat_flag, top_rows
from tidemart.operators.core import core
from tidemart.operators.marts import marts, marts_over_stored_fact
from tidemart.operators.staging import ORDER_STATUSES, staging


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders without a purchase time."""
    return Q.find_nulls(staging(spark, root).orders, ["order_purchase_ts"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by more than one staged order row, with their row counts."""
    return Q.find_duplicate_values(staging(spark, root).orders, "order_id")


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, order_item_id) pairs repeated in the fact, with their row counts."""
    fact = core(spark, root).fact_order_items
    return Q.find_duplicate_combinations(fact, ["order_id", "order_item_id"])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses outside the accepted list, with their row counts."""
    return Q.find_unaccepted_values(staging(spark, root).orders, "order_status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines whose product id matches no staged product."""
    stg = staging(spark, root)
    return Q.find_orphans(stg.order_items, "product_id", stg.products, "product_id")


def check_not_blank(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers whose person id is NULL or blank."""
    return Q.find_blank(staging(spark, root).customers, "customer_unique_id").select(
        "customer_id", "customer_unique_id")


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines with a negative price or freight."""
    return Q.find_negative(staging(spark, root).order_items, ["price", "freight_value"])


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews whose score lies outside 1 to 5."""
    return Q.find_out_of_range(staging(spark, root).reviews, "review_score", 1, 5).select(
        "review_id", "order_id", "review_score")


CHRONOLOGY_PAIRS = [
    ("delivered_before_purchase", "order_purchase_ts", "order_delivered_customer_ts"),
    ("estimated_before_purchase", "order_purchase_ts", "order_estimated_delivery_ts"),
]


def check_chronology(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders delivered, or estimated, before their purchase."""
    return Q.find_reversed_events(staging(spark, root).orders, "order_id", CHRONOLOGY_PAIRS)


def check_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose order date key disagrees with their order date."""
    fact = core(spark, root).fact_order_items
    return Q.find_date_key_mismatch(fact, "order_date_key", "order_date").select(
        "order_item_key", "order_date_key", "order_date")


def _differs(stored: str, recomputed) -> F.Column:
    return ~F.col(stored).eqNullSafe(recomputed)


def check_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose derived dashboard columns differ from a recomputation, per check."""
    views = dashboards(spark, root)
    d = F.col("order_date")
    daily = Q.count_failures(views.daily_sales_overview, {
        "order_year": _differs("order_year", F.year(d)),
        "order_month": _differs("order_month", F.month(d)),
        "order_year_text": _differs("order_year_text", F.lpad(F.year(d).cast("string"), 4, "0")),
        "order_month_text": _differs("order_month_text",
                                     F.lpad(F.month(d).cast("string"), 2, "0")),
    }, "check_name")
    customers = Q.count_failures(views.customer_360, {
        "is_repeat_customer": _differs("is_repeat_customer", repeat_flag(F.col("total_orders"))),
    }, "check_name")
    return daily.unionByName(customers)


def _identity_failures(df: DataFrame) -> F.Column:
    gross = F.coalesce(F.col("gross_revenue"), F.lit(0))
    parts = (F.coalesce(F.col("product_revenue"), F.lit(0))
             + F.coalesce(F.col("freight_revenue"), F.lit(0)))
    return F.count_if(gross != parts)


def check_revenue_identity(spark: SparkSession, root: str) -> DataFrame:
    """Per mart, rows whose gross revenue differs from product plus freight revenue."""
    m = marts(spark, root)
    return reduce(DataFrame.unionByName, [
        df.agg(_identity_failures(df).cast("bigint").alias("failures"))
          .select(F.lit(name).alias("mart_name"), "failures")
        for name, df in [("mart_daily_sales", m.daily_sales),
                         ("mart_product_performance", m.product_performance)]])


def check_required_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per metric of the daily dashboard view, rows failing its bound; NULL fails."""
    view = dashboards(spark, root).daily_sales_overview

    def fails(ok):
        return ~F.coalesce(ok, F.lit(False))
    return Q.count_failures(view, {
        "order_count": fails(F.col("order_count") > 0),
        "line_item_count": fails(F.col("line_item_count") >= 0),
        "total_revenue": fails(F.col("total_revenue") >= 0),
        "avg_order_value": fails(F.col("avg_order_value") >= 0),
    }, "metric")


# ---------------------------------------------------------------------------------------------
# Audits.


def audit_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Informational NULL counts: product category and seller review score."""
    views = dashboards(spark, root)
    parts = [
        df.agg(F.count_if(F.col(col).isNull()).cast("bigint").alias("null_count")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "null_count",
            F.lit("info").alias("severity"))
        for table, col, df in [
            ("bi_product_performance", "product_category_name", views.product_performance),
            ("bi_seller_performance", "avg_review_score", views.seller_performance)]]
    return reduce(DataFrame.unionByName, parts)


def audit_duplicate_keys(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most repeated (order_id, order_item_id) keys of the staged lines; NULLs count."""
    groups = Q.find_duplicate_combinations(staging(spark, root).order_items,
                                           ["order_id", "order_item_id"])
    return top_rows(groups, [F.col("n").desc(), F.col("order_id").asc_nulls_last(),
                             F.col("order_item_id").asc_nulls_last()], k)


# Relationship name -> (child model, child column, parent model, parent column).
ORPHAN_RELATIONSHIPS = {
    "items_orders": ("order_items", "order_id", "orders", "order_id"),
    "items_products": ("order_items", "product_id", "products", "product_id"),
    "items_sellers": ("order_items", "seller_id", "sellers", "seller_id"),
    "payments_orders": ("payments", "order_id", "orders", "order_id"),
    "reviews_orders": ("reviews", "order_id", "orders", "order_id"),
    "orders_customers": ("orders", "customer_id", "customers", "customer_id"),
}


def audit_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per relationship, child rows whose key is NULL or matches no parent."""
    stg = staging(spark, root)
    parts = []
    for name, (child, col, parent, parent_col) in ORPHAN_RELATIONSHIPS.items():
        orphans = Q.find_orphans(getattr(stg, child).select(col), col,
                                 getattr(stg, parent), parent_col, null_is_orphan=True)
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
            F.lit(name).alias("relationship"), "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def count_parity(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per (view name, mart, view): both row counts and PASS when equal."""
    parts = []
    for name, mart, view in pairs:
        counts = mart.agg(F.count(F.lit(1)).alias("mart_rows")).crossJoin(
            view.agg(F.count(F.lit(1)).alias("view_rows")))
        parts.append(counts.select(F.lit(name).alias("view_name"), "mart_rows", "view_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("mart_rows") == F.col("view_rows"),
                                           F.lit("PASS")).otherwise(F.lit("FAIL")))


def audit_count_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each dashboard view's row count against its mart's."""
    m = marts_over_stored_fact(spark, root)
    views = Dashboards(m)
    return count_parity([
        ("bi_daily_sales_overview", m.daily_sales, views.daily_sales_overview),
        ("bi_product_performance", m.product_performance, views.product_performance),
        ("bi_customer_360", m.customer_360, views.customer_360),
        ("bi_seller_performance", m.seller_performance, views.seller_performance)])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value (NULL included), ranked by count, then value, NULL last.

    The number of distinct values is small (a status list); the ranking window runs over the
    aggregated counts only.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(column).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def audit_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each staged order status, largest first."""
    return value_counts(staging(spark, root).orders, "order_status").orderBy("rank")


def sample_rows(df: DataFrame, predicate, order: list[str], n: int) -> DataFrame:
    """Up to ``n`` rows meeting ``predicate`` in a stable order (NULLs last)."""
    return df.where(predicate).orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def audit_sample_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` staged orders delivered before their purchase."""
    cols = ["order_id", "order_status", "order_purchase_ts", "order_delivered_customer_ts"]
    orders = staging(spark, root).orders.select(*cols)
    return sample_rows(orders, Q.reversed_condition("order_purchase_ts",
                                                    "order_delivered_customer_ts"), cols, n)
