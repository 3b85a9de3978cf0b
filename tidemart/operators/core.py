"""Core layer: the star schema.

Keys are MD5 hashes computed in place, so the fact never looks a key up in a dimension. The fact
is the one large join of the warehouse (order lines to orders on ``order_id``); both sides grow
with the data, so the planner is left to pick a shuffle join and adaptive execution splits a
skewed ``order_id`` partition if one appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.keys import date_key, hash_key
from tidemart.functions.numeric import TOTAL
from tidemart.operators.staging import STAGING_SQL_CTES, Staging, staging


def build_dim_customer(stg_customers: DataFrame) -> DataFrame:
    """One row per staged customer row, with ``customer_key`` = MD5(customer_id)."""
    return stg_customers.select(
        hash_key("customer_id").alias("customer_key"),
        "customer_id", "customer_unique_id", "customer_city", "customer_state")


def build_dim_seller(stg_sellers: DataFrame) -> DataFrame:
    """One row per staged seller row, with ``seller_key`` = MD5(seller_id)."""
    return stg_sellers.select(
        hash_key("seller_id").alias("seller_key"),
        "seller_id", "seller_city", "seller_state")


def build_dim_product(stg_products: DataFrame) -> DataFrame:
    """Staged products with a non-NULL id; the Portuguese category is dropped."""
    return stg_products.where(F.col("product_id").isNotNull()).select(
        hash_key("product_id").alias("product_key"),
        "product_id", "product_category_name_en", "product_name_length",
        "product_description_length", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")


def build_dim_date(stg_orders: DataFrame) -> DataFrame:
    """One row per distinct non-NULL purchase date, with calendar attributes; no gap filling.

    Weeks are ISO weeks and the weekday is the English full name.
    """
    days = (stg_orders.select(F.to_date("order_purchase_ts").alias("date_day"))
            .where(F.col("date_day").isNotNull()).distinct())
    return days.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        F.weekofyear("date_day").alias("week_of_year"),
        F.date_format("date_day", "EEEE").alias("day_name"))


def build_dim_payment(stg_payments: DataFrame) -> DataFrame:
    """Payments with an order id, keyed by MD5(order_id || '-' || sequence); no dedup."""
    return stg_payments.where(F.col("order_id").isNotNull()).select(
        hash_key("order_id", "payment_sequential").alias("payment_key"),
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value")


def review_version_order() -> list:
    """Order in which repeated exports of one (review, order) pair are ranked; first wins."""
    return [
        F.col("review_answer_ts").desc_nulls_last(),
        F.col("review_creation_ts").desc_nulls_last(),
        F.col("review_score").desc_nulls_last(),
        F.col("review_comment_title").asc_nulls_last(),
        F.col("review_comment_message").asc_nulls_last(),
    ]


def build_dim_review(stg_reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id): the latest answer of repeated exports.

    Groups are tiny (a few exports per review), and the planner turns the row-number filter
    into a per-group limit applied before and after the shuffle.
    """
    w = Window.partitionBy("review_id", "order_id").orderBy(*review_version_order())
    ranked = (stg_reviews
              .where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
              .withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1))
    return ranked.select(
        hash_key("review_id", "order_id").alias("review_key"),
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_ts", "review_answer_ts")


def build_fact_order_items(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per (staged line, staged order) with equal ``order_id``.

    Lines without an order are left out; an order staged twice doubles its lines. Keys are
    hashed, not looked up; ``gross_item_amount`` is NULL when price or freight is.
    """
    orders = stg_orders.select("order_id", "customer_id", "order_purchase_ts", "order_status")
    joined = stg_order_items.join(orders, "order_id", "inner")
    order_date = F.to_date("order_purchase_ts")
    return joined.select(
        hash_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
        hash_key("customer_id").alias("customer_key"),
        hash_key("product_id").alias("product_key"),
        hash_key("seller_id").alias("seller_key"),
        date_key(order_date).alias("order_date_key"),
        order_date.alias("order_date"),
        "order_purchase_ts", "order_status", "shipping_limit_ts", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).cast(TOTAL).alias("gross_item_amount"))


class Core:
    """Core models over a staging layer, built lazily.

    ``fact`` is a stored copy of the fact, if there is one, for jobs that read it several times.
    """

    def __init__(self, stg: Staging, fact: DataFrame | None = None):
        self.stg = stg
        self.fact = fact

    @property
    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.stg.customers)

    @property
    def dim_seller(self) -> DataFrame:
        return build_dim_seller(self.stg.sellers)

    @property
    def dim_product(self) -> DataFrame:
        return build_dim_product(self.stg.products)

    @property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.stg.orders)

    @property
    def dim_payment(self) -> DataFrame:
        return build_dim_payment(self.stg.payments)

    @property
    def dim_review(self) -> DataFrame:
        return build_dim_review(self.stg.reviews)

    @property
    def fact_order_items(self) -> DataFrame:
        if self.fact is not None:
            return self.fact
        return build_fact_order_items(self.stg.order_items, self.stg.orders)


def core(spark: SparkSession, root: str) -> Core:
    """Core models over the raw tables stored in ``root``."""
    return Core(staging(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with hashed key; repeats and versions kept."""
    return core(spark, root).dim_customer


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension with hashed key; repeats and versions kept."""
    return core(spark, root).dim_seller


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with hashed key and English category."""
    return core(spark, root).dim_product


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every observed purchase date."""
    return core(spark, root).dim_date


def dim_payment(spark: SparkSession, root: str) -> DataFrame:
    """Payments with an order id, keyed by order and sequence."""
    return core(spark, root).dim_payment


def dim_review(spark: SparkSession, root: str) -> DataFrame:
    """Latest answer per (review, order)."""
    return core(spark, root).dim_review


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact with hashed keys, date key and gross amount."""
    return core(spark, root).fact_order_items


# Core models as DuckDB CTEs over the staging CTEs; a reference for tests.
CORE_SQL_CTES = STAGING_SQL_CTES + """,
dim_customer AS (
  SELECT md5(customer_id) AS customer_key, customer_id, customer_unique_id, customer_city,
         customer_state
  FROM stg_customers),
dim_seller AS (
  SELECT md5(seller_id) AS seller_key, seller_id, seller_city, seller_state FROM stg_sellers),
dim_product AS (
  SELECT md5(product_id) AS product_key, product_id, product_category_name_en,
         product_name_length, product_description_length, product_photos_qty, product_weight_g,
         product_length_cm, product_height_cm, product_width_cm
  FROM stg_products WHERE product_id IS NOT NULL),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_day,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayname(d) AS day_name
  FROM (SELECT DISTINCT CAST(order_purchase_ts AS DATE) AS d FROM stg_orders
        WHERE order_purchase_ts IS NOT NULL)),
dim_payment AS (
  SELECT md5(order_id || '-' || CAST(payment_sequential AS VARCHAR)) AS payment_key, order_id,
         payment_sequential, payment_type, payment_installments, payment_value
  FROM stg_payments WHERE order_id IS NOT NULL),
dim_review AS (
  SELECT md5(review_id || '-' || order_id) AS review_key, review_id, order_id, review_score,
         review_comment_title, review_comment_message, review_creation_ts, review_answer_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id
                   ORDER BY review_answer_ts DESC NULLS LAST, review_creation_ts DESC NULLS LAST,
                            review_score DESC NULLS LAST, review_comment_title ASC NULLS LAST,
                            review_comment_message ASC NULLS LAST) AS rn
        FROM stg_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)
  WHERE rn = 1),
fact_order_items AS (
  SELECT md5(i.order_id || '-' || CAST(i.order_item_id AS VARCHAR)) AS order_item_key,
         i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
         md5(o.customer_id) AS customer_key, md5(i.product_id) AS product_key,
         md5(i.seller_id) AS seller_key,
         CAST(strftime(CAST(o.order_purchase_ts AS DATE), '%Y%m%d') AS INTEGER) AS order_date_key,
         CAST(o.order_purchase_ts AS DATE) AS order_date, o.order_purchase_ts, o.order_status,
         i.shipping_limit_ts, i.price, i.freight_value,
         CAST(i.price + i.freight_value AS DECIMAL(38,2)) AS gross_item_amount
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id)
"""

CORE_MODELS = ["dim_customer", "dim_seller", "dim_product", "dim_date", "dim_payment",
               "dim_review", "fact_order_items"]

# One reference query per core model.
CORE_SQL = {name: f"WITH {CORE_SQL_CTES} SELECT * FROM {name}" for name in CORE_MODELS}
