"""Staging layer: type and standardise the raw tables.

Staging filters nothing and deduplicates nothing: each staged model has exactly one row per raw
row, so raw and staged counts can be compared side by side. Every text value that is empty or
holds only spaces, tabs, CR or LF is NULL before any cast. Casts are exact (ANSI mode), so a
malformed number or time fails the job instead of silently becoming NULL.

Each model is a narrow projection of one scan (no shuffle); the only join, the category lookup,
is against a 71-row table, small enough to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.numeric import MONEY
from tidemart.sources.tables import RawTables

TS = "timestamp_ntz"

ORDER_STATUSES = ["created", "approved", "invoiced", "processing", "shipped", "delivered",
                  "unavailable", "canceled"]

TITLE_WIDTH = 255
MESSAGE_WIDTH = 2000
CATEGORY_WIDTH = 255



def nb_sql(col: str) -> str:
    """Spark SQL text of :func:`blank_to_null` for one column."""
    return f"CASE WHEN {col} RLIKE '[^ \\\\t\\\\r\\\\n]' THEN {col} END"


def cut_sql(expr: str, width: int) -> str:
    """Spark SQL text of :func:`utf8_prefix`: the longest whole-character prefix of at most
    ``width`` UTF-8 bytes."""
    cuts = []
    for w in range(width, max(width - 4, 0), -1):
        piece = f"CAST(substring(encode({expr}, 'UTF-8'), 1, {w}) AS STRING)"
        cuts.append(f"CASE WHEN is_valid_utf8({piece}) THEN {piece} END")
    return f"CASE WHEN octet_length({expr}) <= {width} THEN {expr} ELSE coalesce({', '.join(cuts)}) END"


def _typed(col: str, type_name: str) -> str:
    return f"CAST({nb_sql(col)} AS {type_name})"


# Each staging model as (source table, [(Spark SQL expression, output name), ...]). The same
# text feeds the DataFrame path (``selectExpr``) and published catalog views, so a view and a
# job can never drift apart.
STAGING_SELECTS: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "stg_orders": ("raw_orders", [
        (nb_sql("order_id"), "order_id"),
        (nb_sql("customer_id"), "customer_id"),
        (f"lower(trim({nb_sql('order_status')}))", "order_status"),
        (_typed("order_purchase_timestamp", TS), "order_purchase_ts"),
        (_typed("order_approved_at", TS), "order_approved_ts"),
        (_typed("order_delivered_carrier_date", TS), "order_delivered_carrier_ts"),
        (_typed("order_delivered_customer_date", TS), "order_delivered_customer_ts"),
        (_typed("order_estimated_delivery_date", TS), "order_estimated_delivery_ts"),
    ]),
    "stg_order_items": ("raw_order_items", [
        (nb_sql("order_id"), "order_id"),
        (_typed("order_item_id", "INT"), "order_item_id"),
        (nb_sql("product_id"), "product_id"),
        (nb_sql("seller_id"), "seller_id"),
        (_typed("shipping_limit_date", TS), "shipping_limit_ts"),
        (_typed("price", MONEY), "price"),
        (_typed("freight_value", MONEY), "freight_value"),
    ]),
    "stg_customers": ("raw_customers", [
        (nb_sql("customer_id"), "customer_id"),
        (nb_sql("customer_unique_id"), "customer_unique_id"),
        (f"lower(trim({nb_sql('customer_city')}))", "customer_city"),
        (f"upper(trim({nb_sql('customer_state')}))", "customer_state"),
    ]),
    "stg_sellers": ("raw_sellers", [
        (nb_sql("seller_id"), "seller_id"),
        (f"lower(trim({nb_sql('seller_city')}))", "seller_city"),
        (f"upper(trim({nb_sql('seller_state')}))", "seller_state"),
    ]),
    "stg_payments": ("raw_order_payments", [
        (nb_sql("order_id"), "order_id"),
        (_typed("payment_sequential", "INT"), "payment_sequential"),
        (f"lower(trim({nb_sql('payment_type')}))", "payment_type"),
        (_typed("payment_installments", "INT"), "payment_installments"),
        (_typed("payment_value", MONEY), "payment_value"),
    ]),
    "stg_reviews": ("raw_order_reviews", [
        (nb_sql("review_id"), "review_id"),
        (nb_sql("order_id"), "order_id"),
        (_typed("review_score", "INT"), "review_score"),
        (cut_sql(nb_sql("review_comment_title"), TITLE_WIDTH), "review_comment_title"),
        (cut_sql(nb_sql("review_comment_message"), MESSAGE_WIDTH), "review_comment_message"),
        (_typed("review_creation_date", TS), "review_creation_ts"),
        (_typed("review_answer_timestamp", TS), "review_answer_ts"),
    ]),
    "stg_category_translation": ("category_translation", [
        (cut_sql("product_category_name", CATEGORY_WIDTH), "product_category_name"),
        (cut_sql("product_category_name_english", CATEGORY_WIDTH),
         "product_category_name_english"),
    ]),
    "stg_products": ("raw_products", [
        (nb_sql("product_id"), "product_id"),
        (nb_sql("product_category_name"), "product_category_name_pt"),
        (_typed("product_name_lenght", "INT"), "product_name_length"),
        (_typed("product_description_lenght", "INT"), "product_description_length"),
        (_typed("product_photos_qty", "INT"), "product_photos_qty"),
        (_typed("product_weight_g", "INT"), "product_weight_g"),
        (_typed("product_length_cm", "INT"), "product_length_cm"),
        (_typed("product_height_cm", "INT"), "product_height_cm"),
        (_typed("product_width_cm", "INT"), "product_width_cm"),
    ]),
}

PRODUCT_COLUMNS = ["product_id", "product_category_name_pt", "product_category_name_en",
                   "product_name_length", "product_description_length", "product_photos_qty",
                   "product_weight_g", "product_length_cm", "product_height_cm",
                   "product_width_cm"]


def _select(model: str, source: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return source.selectExpr(*[f"{expr} AS {name}" for expr, name in STAGING_SELECTS[model][1]], *keep)


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean status (trimmed, lower-case) and five timestamps without zone."""
    return _select("stg_orders", raw_orders)


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    """Integer line number, shipping-limit timestamp, decimal price and freight."""
    return _select("stg_order_items", raw_items)


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Both ids kept; city trimmed and lower-cased, state trimmed and upper-cased."""
    return _select("stg_customers", raw_customers)


def stage_sellers(raw_sellers: DataFrame) -> DataFrame:
    """City trimmed and lower-cased, state trimmed and upper-cased."""
    return _select("stg_sellers", raw_sellers)


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Lower-case payment type, integer sequence and instalments, decimal value."""
    return _select("stg_payments", raw_payments)


def stage_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Integer score, title and message cut to their byte widths, two timestamps."""
    return _select("stg_reviews", raw_reviews)


def stage_category_translation(lookup: DataFrame) -> DataFrame:
    """Both names cut to 255 bytes on a character boundary; no trim, no case change."""
    return _select("stg_category_translation", lookup)


def stage_products(raw_products: DataFrame, staged_lookup: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Seven integer measures, ``*_lenght`` renamed, English category or ``'unknown'``.

    The lookup match is exact text (case and spaces count). The lookup is a seed of a few dozen
    rows, which the planner broadcasts by itself.
    """
    lookup = staged_lookup.select(
        F.col("product_category_name").alias("_lookup_name"),
        F.col("product_category_name_english").alias("_lookup_english"))
    products = _select("stg_products", raw_products, keep)
    joined = products.join(lookup, products.product_category_name_pt == lookup._lookup_name,
                           "left")
    return joined.withColumn(
        "product_category_name_en",
        F.coalesce(F.col("_lookup_english"), F.lit("unknown"))).select(*PRODUCT_COLUMNS, *keep)


def stage_model(model: str, raw: RawTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """A staging model by name, with further columns of its raw table kept as they are."""
    source = raw.table(STAGING_SELECTS[model][0])
    if model == "stg_products":
        return stage_products(source, stage_category_translation(raw.category_lookup), keep)
    return _select(model, source, keep)


def staging_view_sql(model: str, raw_namespace: str, staging_namespace: str) -> str:
    """``SELECT`` text of a staging model over catalog tables, for a published view."""
    source, columns = STAGING_SELECTS[model]
    select = ", ".join(f"{expr} AS {name}" for expr, name in columns)
    if model != "stg_products":
        return f"SELECT {select} FROM {raw_namespace}.{source}"
    return (f"SELECT p.product_id, p.product_category_name_pt, "
            f"coalesce(t.product_category_name_english, 'unknown') AS product_category_name_en, "
            + ", ".join(f"p.{c}" for c in PRODUCT_COLUMNS[3:])
            + f" FROM (SELECT {select} FROM {raw_namespace}.{source}) p "
            f"LEFT JOIN {staging_namespace}.stg_category_translation t "
            f"ON p.product_category_name_pt = t.product_category_name")


class Staging:
    """The eight staging models over one set of raw tables, built lazily."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @property
    def orders(self) -> DataFrame:
        return stage_orders(self.raw.orders)

    @property
    def order_items(self) -> DataFrame:
        return stage_order_items(self.raw.order_items)

    @property
    def customers(self) -> DataFrame:
        return stage_customers(self.raw.customers)

    @property
    def sellers(self) -> DataFrame:
        return stage_sellers(self.raw.sellers)

    @property
    def payments(self) -> DataFrame:
        return stage_payments(self.raw.payments)

    @property
    def reviews(self) -> DataFrame:
        return stage_reviews(self.raw.reviews)

    @property
    def category_translation(self) -> DataFrame:
        return stage_category_translation(self.raw.category_lookup)

    @property
    def products(self) -> DataFrame:
        return stage_products(self.raw.products, self.category_translation)


def staging(spark: SparkSession, root: str) -> Staging:
    """Staging models over the raw tables stored in ``root``."""
    return Staging(RawTables(spark, root))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a clean status and typed timestamps, one row per raw row."""
    return staging(spark, root).orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with integer number, decimal price and freight, one row per raw row."""
    return staging(spark, root).order_items


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with cleaned city and state, one row per raw row."""
    return staging(spark, root).customers


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with cleaned city and state, one row per raw row."""
    return staging(spark, root).sellers


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with typed sequence, instalments and value, one row per raw row."""
    return staging(spark, root).payments


def stg_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with integer score, byte-bounded texts and timestamps, one row per raw row."""
    return staging(spark, root).reviews


def stg_category_translation(spark: SparkSession, root: str) -> DataFrame:
    """The category lookup with both names bounded to 255 bytes."""
    return staging(spark, root).category_translation


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with integer measures and the English category, one row per raw row."""
    return staging(spark, root).products


def _sql_nb(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '[^ \\t\\r\\n]') THEN {col} END"


def _sql_cut(expr: str, width: int) -> str:
    cuts = ", ".join(f"try(decode(encode({expr})[1:{w}]))" for w in range(width, width - 4, -1))
    return f"CASE WHEN strlen({expr}) <= {width} THEN {expr} ELSE coalesce({cuts}) END"


# Staging models written as DuckDB CTEs over the raw tables; a reference for tests.
STAGING_SQL_CTES = f"""
stg_orders AS (
  SELECT {_sql_nb('order_id')} AS order_id,
         {_sql_nb('customer_id')} AS customer_id,
         lower(trim({_sql_nb('order_status')})) AS order_status,
         CAST({_sql_nb('order_purchase_timestamp')} AS TIMESTAMP) AS order_purchase_ts,
         CAST({_sql_nb('order_approved_at')} AS TIMESTAMP) AS order_approved_ts,
         CAST({_sql_nb('order_delivered_carrier_date')} AS TIMESTAMP) AS order_delivered_carrier_ts,
         CAST({_sql_nb('order_delivered_customer_date')} AS TIMESTAMP) AS order_delivered_customer_ts,
         CAST({_sql_nb('order_estimated_delivery_date')} AS TIMESTAMP) AS order_estimated_delivery_ts
  FROM raw_orders),
stg_order_items AS (
  SELECT {_sql_nb('order_id')} AS order_id,
         CAST({_sql_nb('order_item_id')} AS INTEGER) AS order_item_id,
         {_sql_nb('product_id')} AS product_id,
         {_sql_nb('seller_id')} AS seller_id,
         CAST({_sql_nb('shipping_limit_date')} AS TIMESTAMP) AS shipping_limit_ts,
         CAST({_sql_nb('price')} AS DECIMAL(18,2)) AS price,
         CAST({_sql_nb('freight_value')} AS DECIMAL(18,2)) AS freight_value
  FROM raw_order_items),
stg_customers AS (
  SELECT {_sql_nb('customer_id')} AS customer_id,
         {_sql_nb('customer_unique_id')} AS customer_unique_id,
         lower(trim({_sql_nb('customer_city')})) AS customer_city,
         upper(trim({_sql_nb('customer_state')})) AS customer_state
  FROM raw_customers),
stg_sellers AS (
  SELECT {_sql_nb('seller_id')} AS seller_id,
         lower(trim({_sql_nb('seller_city')})) AS seller_city,
         upper(trim({_sql_nb('seller_state')})) AS seller_state
  FROM raw_sellers),
stg_payments AS (
  SELECT {_sql_nb('order_id')} AS order_id,
         CAST({_sql_nb('payment_sequential')} AS INTEGER) AS payment_sequential,
         lower(trim({_sql_nb('payment_type')})) AS payment_type,
         CAST({_sql_nb('payment_installments')} AS INTEGER) AS payment_installments,
         CAST({_sql_nb('payment_value')} AS DECIMAL(18,2)) AS payment_value
  FROM raw_order_payments),
stg_reviews AS (
  SELECT {_sql_nb('review_id')} AS review_id,
         {_sql_nb('order_id')} AS order_id,
         CAST({_sql_nb('review_score')} AS INTEGER) AS review_score,
         {_sql_cut(_sql_nb('review_comment_title'), TITLE_WIDTH)} AS review_comment_title,
         {_sql_cut(_sql_nb('review_comment_message'), MESSAGE_WIDTH)} AS review_comment_message,
         CAST({_sql_nb('review_creation_date')} AS TIMESTAMP) AS review_creation_ts,
         CAST({_sql_nb('review_answer_timestamp')} AS TIMESTAMP) AS review_answer_ts
  FROM raw_order_reviews),
stg_category_translation AS (
  SELECT {_sql_cut('product_category_name', CATEGORY_WIDTH)} AS product_category_name,
         {_sql_cut('product_category_name_english', CATEGORY_WIDTH)} AS product_category_name_english
  FROM category_translation),
stg_products AS (
  SELECT p.product_id, p.product_category_name_pt,
         coalesce(t.product_category_name_english, 'unknown') AS product_category_name_en,
         p.product_name_length, p.product_description_length, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM (SELECT {_sql_nb('product_id')} AS product_id,
               {_sql_nb('product_category_name')} AS product_category_name_pt,
               CAST({_sql_nb('product_name_lenght')} AS INTEGER) AS product_name_length,
               CAST({_sql_nb('product_description_lenght')} AS INTEGER) AS product_description_length,
               CAST({_sql_nb('product_photos_qty')} AS INTEGER) AS product_photos_qty,
               CAST({_sql_nb('product_weight_g')} AS INTEGER) AS product_weight_g,
               CAST({_sql_nb('product_length_cm')} AS INTEGER) AS product_length_cm,
               CAST({_sql_nb('product_height_cm')} AS INTEGER) AS product_height_cm,
               CAST({_sql_nb('product_width_cm')} AS INTEGER) AS product_width_cm
        FROM raw_products) p
  LEFT JOIN stg_category_translation t ON p.product_category_name_pt = t.product_category_name)
"""

STAGING_MODELS = ["stg_orders", "stg_order_items", "stg_customers", "stg_sellers",
                  "stg_payments", "stg_reviews", "stg_category_translation", "stg_products"]

# One reference query per staging model: ``WITH <ctes> SELECT * FROM <model>``.
STAGING_SQL = {name: f"WITH {STAGING_SQL_CTES} SELECT * FROM {name}" for name in STAGING_MODELS}
