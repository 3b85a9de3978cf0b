"""Dashboard views over the marts and their top-ten previews.

The views are projections (no shuffle). A top-ten list is a distributed top-k: every partition
keeps its own ten best rows and only those meet in one task, so the final step handles at most
ten rows per partition whatever the table size. Ties are broken by the natural key so the
result is stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.operators.marts import MART_SQL_CTES, Marts, marts


# Each dashboard view as (mart, [(Spark SQL expression, output name), ...]); the same text
# builds the DataFrame and the published catalog view.
BI_SELECTS: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "bi_daily_sales_overview": ("mart_daily_sales", [
        ("order_date", "order_date"),
        ("lpad(CAST(year(order_date) AS STRING), 4, '0')", "order_year_text"),
        ("lpad(CAST(month(order_date) AS STRING), 2, '0')", "order_month_text"),
        ("year(order_date)", "order_year"),
        ("month(order_date)", "order_month"),
        ("order_count", "order_count"),
        ("line_item_count", "line_item_count"),
        ("product_revenue", "product_revenue"),
        ("freight_revenue", "freight_revenue"),
        ("gross_revenue", "total_revenue"),
        ("avg_order_value", "avg_order_value"),
    ]),
    "bi_product_performance": ("mart_product_performance", [
        ("product_id", "product_id"),
        ("product_category_name_en", "product_category_name"),
        ("order_count", "order_count"),
        ("line_item_count", "total_quantity"),
        ("product_revenue", "product_revenue"),
        ("freight_revenue", "freight_revenue"),
        ("gross_revenue", "total_revenue"),
    ]),
    "bi_customer_360": ("mart_customer_360", [
        ("customer_unique_id", "customer_unique_id"),
        ("first_order_date", "first_order_date"),
        ("last_order_date", "last_order_date"),
        ("total_orders", "total_orders"),
        ("total_items", "total_items"),
        ("lifetime_value", "total_revenue"),
        ("avg_order_value", "avg_order_value"),
        ("CAST(CASE WHEN total_orders > 1 THEN 1 ELSE 0 END AS INT)", "is_repeat_customer"),
    ]),
    "bi_seller_performance": ("mart_seller_performance", [
        ("seller_id", "seller_id"),
        ("seller_city", "seller_city"),
        ("seller_state", "seller_state"),
        ("order_count", "total_orders"),
        ("line_item_count", "total_items"),
        ("gross_revenue", "total_revenue"),
        ("avg_review_score", "avg_review_score"),
    ]),
}


def _select(view: str, mart: DataFrame) -> DataFrame:
    return mart.selectExpr(*[f"{expr} AS {name}" for expr, name in BI_SELECTS[view][1]])


def bi_view_sql(view: str, marts_namespace: str) -> str:
    """``SELECT`` text of a dashboard view over the stored mart, for a published view."""
    mart, columns = BI_SELECTS[view]
    select = ", ".join(f"{expr} AS {name}" for expr, name in columns)
    return f"SELECT {select} FROM {marts_namespace}.{mart}"


def build_bi_daily_sales_overview(mart_daily_sales: DataFrame) -> DataFrame:
    """Daily sales with year and month as numbers and as text; the date key is dropped."""
    return _select("bi_daily_sales_overview", mart_daily_sales)


def build_bi_product_performance(mart_product_performance: DataFrame) -> DataFrame:
    """Product performance with dashboard names; the key is dropped."""
    return _select("bi_product_performance", mart_product_performance)


def repeat_flag(total_orders: Column) -> Column:
    """1 when a person has more than one order, else 0."""
    return F.when(total_orders > 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def build_bi_customer_360(mart_customer_360: DataFrame) -> DataFrame:
    """Customers with lifetime revenue as ``total_revenue`` and a repeat-customer flag."""
    return _select("bi_customer_360", mart_customer_360)


def build_bi_seller_performance(mart_seller_performance: DataFrame) -> DataFrame:
    """Seller performance with dashboard names; the key is dropped."""
    return _select("bi_seller_performance", mart_seller_performance)


def top_rows(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order`` with their position as ``rank`` (1..k)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


class Dashboards:
    """Dashboard views over the marts, built lazily."""

    def __init__(self, mart_models: Marts):
        self.marts = mart_models

    @property
    def daily_sales_overview(self) -> DataFrame:
        return build_bi_daily_sales_overview(self.marts.daily_sales)

    @property
    def product_performance(self) -> DataFrame:
        return build_bi_product_performance(self.marts.product_performance)

    @property
    def customer_360(self) -> DataFrame:
        return build_bi_customer_360(self.marts.customer_360)

    @property
    def seller_performance(self) -> DataFrame:
        return build_bi_seller_performance(self.marts.seller_performance)


def dashboards(spark: SparkSession, root: str) -> Dashboards:
    """Dashboard views over the raw tables stored in ``root``."""
    return Dashboards(marts(spark, root))


def bi_daily_sales_overview(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales for dashboards, with year and month as numbers and text."""
    return dashboards(spark, root).daily_sales_overview


def bi_product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Product performance for dashboards."""
    return dashboards(spark, root).product_performance


def bi_customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Customers for dashboards, with a repeat-customer flag."""
    return dashboards(spark, root).customer_360


def bi_seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Seller performance for dashboards."""
    return dashboards(spark, root).seller_performance


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The customers with the highest revenue; ties by person id."""
    return top_rows(dashboards(spark, root).customer_360,
                    [F.col("total_revenue").desc_nulls_last(),
                     F.col("customer_unique_id").asc_nulls_last()], k)


def latest_sales_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most recent sales days; the NULL-date row sorts last."""
    return top_rows(dashboards(spark, root).daily_sales_overview,
                    [F.col("order_date").desc_nulls_last()], k)


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The products with the highest revenue; ties by product id, NULL last."""
    return top_rows(dashboards(spark, root).product_performance,
                    [F.col("total_revenue").desc_nulls_last(),
                     F.col("product_id").asc_nulls_last()], k)


def top_sellers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The seller rows with the highest revenue; ties by id, city and state, NULLs last."""
    return top_rows(dashboards(spark, root).seller_performance,
                    [F.col("total_revenue").desc_nulls_last(),
                     F.col("seller_id").asc_nulls_last(),
                     F.col("seller_city").asc_nulls_last(),
                     F.col("seller_state").asc_nulls_last()], k)


# Dashboard views as DuckDB CTEs; a reference for tests.
BI_SQL_CTES = MART_SQL_CTES + """,
bi_daily_sales_overview AS (
  SELECT order_date, lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS order_year_text,
         lpad(CAST(month(order_date) AS VARCHAR), 2, '0') AS order_month_text,
         CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         order_count, line_item_count, product_revenue, freight_revenue,
         gross_revenue AS total_revenue, avg_order_value
  FROM mart_daily_sales),
bi_product_performance AS (
  SELECT product_id, product_category_name_en AS product_category_name, order_count,
         line_item_count AS total_quantity, product_revenue, freight_revenue,
         gross_revenue AS total_revenue
  FROM mart_product_performance),
bi_customer_360 AS (
  SELECT customer_unique_id, first_order_date, last_order_date, total_orders, total_items,
         lifetime_value AS total_revenue, avg_order_value,
         CASE WHEN total_orders > 1 THEN 1 ELSE 0 END AS is_repeat_customer
  FROM mart_customer_360),
bi_seller_performance AS (
  SELECT seller_id, seller_city, seller_state, order_count AS total_orders,
         line_item_count AS total_items, gross_revenue AS total_revenue, avg_review_score
  FROM mart_seller_performance)
"""

BI_MODELS = ["bi_daily_sales_overview", "bi_product_performance", "bi_customer_360",
             "bi_seller_performance"]

BI_SQL = {name: f"WITH {BI_SQL_CTES} SELECT * FROM {name}" for name in BI_MODELS}

# Top-ten previews; a reference for tests.
TOP_SQL = {
    "top_customers": f"WITH {BI_SQL_CTES} SELECT *, CAST(row_number() OVER (ORDER BY "
                     "total_revenue DESC NULLS LAST, customer_unique_id ASC NULLS LAST) AS INTEGER)"
                     " AS rank FROM bi_customer_360 ORDER BY rank LIMIT 10",
    "latest_sales_days": f"WITH {BI_SQL_CTES} SELECT *, CAST(row_number() OVER (ORDER BY "
                         "order_date DESC NULLS LAST) AS INTEGER) AS rank "
                         "FROM bi_daily_sales_overview ORDER BY rank LIMIT 10",
    "top_products": f"WITH {BI_SQL_CTES} SELECT *, CAST(row_number() OVER (ORDER BY "
                    "total_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank "
                    "FROM bi_product_performance ORDER BY rank LIMIT 10",
    "top_sellers": f"WITH {BI_SQL_CTES} SELECT *, CAST(row_number() OVER (ORDER BY "
                   "total_revenue DESC NULLS LAST, seller_id ASC NULLS LAST, seller_city ASC "
                   "NULLS LAST, seller_state ASC NULLS LAST) AS INTEGER) AS rank "
                   "FROM bi_seller_performance ORDER BY rank LIMIT 10",
}
