"""Marts: daily sales, product, customer and seller performance.

No mart filters on order status, so canceled orders count as revenue. Sums skip NULLs; averages
are exact decimal quotients rounded half up to two places.

Plan shape. The product and seller marts group by the *dimension's* columns after a left join,
so every unmatched line (orphan or NULL key) falls into one NULL row, and a dimension row listed
twice counts its lines twice. The fact is first aggregated per key and order, a partial
aggregation that also spreads a hot seller or product over many tasks; these rows then meet the
dimension. Each mart reads the fact once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.numeric import TOTAL, ratio_half_up
from tidemart.operators.core import CORE_SQL_CTES, Core, core
from tidemart.session import work_dir


def _total(col: str) -> Column:
    return F.sum(col).cast(TOTAL)


def build_mart_daily_sales(fact: DataFrame) -> DataFrame:
    """Per purchase day: distinct orders, lines, product, freight and gross revenue, and average
    order value. Lines with a NULL purchase time form one row with NULL date."""
    agg = fact.groupBy("order_date_key", "order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_item_count"),
        _total("price").alias("product_revenue"),
        _total("freight_value").alias("freight_revenue"),
        _total("gross_item_amount").alias("gross_revenue"))
    return agg.withColumn("avg_order_value",
                          ratio_half_up(F.col("gross_revenue"), F.col("order_count")))


def _orders_with_dimension(fact: DataFrame, dim: DataFrame, key: str, attrs: list[str],
                           sums: dict[str, str], of_order: tuple[str, ...] = ()) -> DataFrame:
    """One row per order and dimension row of its lines: the dimension's ``key`` and ``attrs``,
    ``order_id``, ``line_item_count``, the ``sums`` (output name to fact column) and the columns
    ``of_order``, which are equal on all lines of an order.

    Lines without a dimension row have NULL key and attributes. A dimension row listed ``m`` times
    multiplies counts and sums by ``m``.
    """
    per_order = fact.groupBy(F.col(key).alias("_key"), "order_id").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        *[F.sum(col).alias(name) for name, col in sums.items()],
        *[F.max(col).alias(col) for col in of_order])
    listed = dim.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.coalesce("_copies", F.lit(1))
    return per_order.join(listed, F.col("_key") == F.col(key), "left").select(
        key, *attrs, "order_id", *of_order,
        *[(F.col(name) * copies).alias(name) for name in ["line_item_count", *sums]])


def _order_count(key: str) -> Column:
    """Distinct orders of a group of :func:`_orders_with_dimension`.

    An order has one row with each dimension row, so these are counted as they are. Only among lines without a
    dimension row can it have several, and only their orders are told apart and shuffled for it.
    """
    known = F.col(key).isNotNull()
    return F.count(F.when(known, F.col("order_id"))) + F.count_distinct(F.when(~known, F.col("order_id")))


def build_mart_product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per sold product with its English category; unknown products merge into one row."""
    orders = _orders_with_dimension(
        fact, dim_product, "product_key", ["product_id", "product_category_name_en"],
        {"product_revenue": "price", "freight_revenue": "freight_value",
         "gross_revenue": "gross_item_amount"})
    return orders.groupBy("product_key", "product_id", "product_category_name_en").agg(
        _order_count("product_key").alias("order_count"),
        F.sum("line_item_count").alias("line_item_count"),
        *[_total(c).alias(c) for c in ("product_revenue", "freight_revenue", "gross_revenue")])


def build_mart_customer_360(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per person: first and last order date, distinct orders, lines, lifetime value and
    average order value. Lines whose account is unknown or has no person are dropped.

    Lines are first reduced to one row per (account, order) so that the join with the customer
    dimension works on orders rather than lines.
    """
    per_order = fact.groupBy("customer_key", "order_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("_lines"), F.sum("gross_item_amount").alias("_gross"))
    accounts = (dim_customer.where(F.col("customer_unique_id").isNotNull()
                                   & F.col("customer_key").isNotNull())
                .repartition("customer_key").groupBy("customer_key", "customer_unique_id")
                .agg(F.count(F.lit(1)).alias("_copies")))
    paired = per_order.join(accounts, "customer_key", "inner")
    agg = paired.groupBy("customer_unique_id").agg(
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.col("_lines") * F.col("_copies")).cast("bigint").alias("total_items"),
        F.sum(F.col("_gross") * F.col("_copies")).cast(TOTAL).alias("lifetime_value"))
    return agg.withColumn("avg_order_value",
                          ratio_half_up(F.col("lifetime_value"), F.col("total_orders")))


def build_review_per_order(dim_review: DataFrame) -> DataFrame:
    """Mean score of each order over its deduplicated reviews, rounded half up to 2 places."""
    scored = dim_review.where(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())
    agg = scored.groupBy("order_id").agg(F.sum("review_score").alias("_sum"),
                                         F.count("review_score").alias("_n"))
    return agg.select("order_id",
                      ratio_half_up(F.col("_sum"), F.col("_n")).alias("order_avg_review_score"))


def build_seller_review_score(fact: DataFrame, review_per_order: DataFrame) -> DataFrame:
    """Mean of the rounded per-order scores over each seller's distinct orders, rounded again.

    An order counts once per seller; orders without a score are ignored; a seller with none
    gets NULL.
    """
    pairs = (fact.where(F.col("order_id").isNotNull())
             .select("seller_key", "order_id").distinct())
    scored = pairs.join(review_per_order, "order_id", "left")
    agg = scored.groupBy("seller_key").agg(F.sum("order_avg_review_score").alias("_sum"),
                                           F.count("order_avg_review_score").alias("_n"))
    return agg.select("seller_key",
                      ratio_half_up(F.col("_sum"), F.col("_n")).alias("avg_review_score"))


def build_mart_seller_performance(fact: DataFrame, dim_seller: DataFrame,
                                  review_per_order: DataFrame) -> DataFrame:
    """Per seller and location: distinct orders, lines, gross revenue and review score.

    The score is that of :func:`build_seller_review_score`; unknown sellers merge into one NULL
    row without a score.
    """
    place = ["seller_key", "seller_id", "seller_city", "seller_state"]
    # Scores join the lines before these are grouped by order, so that one shuffle by order serves both.
    scored = fact.select("seller_key", "order_id", "gross_item_amount").join(review_per_order, "order_id", "left")
    orders = _orders_with_dimension(scored, dim_seller, place[0], place[1:],
                                    {"gross_revenue": "gross_item_amount"}, ("order_avg_review_score",))
    score = F.when(F.col("seller_key").isNotNull(), ratio_half_up(F.col("_sum"), F.col("_n")))
    # Several copies of a dimension row were folded into one, so an order counts once here.
    return (orders.groupBy(*place).agg(
        _order_count("seller_key").alias("order_count"),
        F.sum("line_item_count").alias("line_item_count"),
        _total("gross_revenue").alias("gross_revenue"),
        F.sum("order_avg_review_score").alias("_sum"),
        F.count("order_avg_review_score").alias("_n"))
        .select(*place, "order_count", "line_item_count", "gross_revenue",
                score.alias("avg_review_score")))


class Marts:
    """Marts over a core layer, built lazily."""

    def __init__(self, core_models: Core):
        self.core = core_models

    @property
    def daily_sales(self) -> DataFrame:
        return build_mart_daily_sales(self.core.fact_order_items)

    @property
    def product_performance(self) -> DataFrame:
        return build_mart_product_performance(self.core.fact_order_items, self.core.dim_product)

    @property
    def customer_360(self) -> DataFrame:
        return build_mart_customer_360(self.core.fact_order_items, self.core.dim_customer)

    @property
    def review_per_order(self) -> DataFrame:
        return build_review_per_order(self.core.dim_review)

    @property
    def seller_review_score(self) -> DataFrame:
        return build_seller_review_score(self.core.fact_order_items, self.review_per_order)

    @property
    def seller_performance(self) -> DataFrame:
        return build_mart_seller_performance(self.core.fact_order_items, self.core.dim_seller,
                                             self.review_per_order)


def marts(spark: SparkSession, root: str) -> Marts:
    """Marts over the raw tables stored in ``root``."""
    return Marts(core(spark, root))


def marts_over_stored_fact(spark: SparkSession, root: str) -> Marts:
    """As :func:`marts`, with the fact written once to the working folder and read by every mart."""
    models = core(spark, root)
    path = work_dir(spark, "fact_order_items")
    models.fact_order_items.write.parquet(path)
    stored = spark.read.schema(models.fact_order_items.schema).parquet(path)
    return Marts(Core(models.stg, stored))


def mart_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenues and average order value per purchase day."""
    return marts(spark, root).daily_sales


def mart_product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and revenues per sold product with its English category."""
    return marts(spark, root).product_performance


def mart_customer_360(spark: SparkSession, root: str) -> DataFrame:
    """First and last order, orders, lines and value per person."""
    return marts(spark, root).customer_360


def review_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Mean deduplicated review score per order."""
    return marts(spark, root).review_per_order


def seller_review_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean of per-order scores over each seller's orders."""
    return marts(spark, root).seller_review_score


def mart_seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, gross revenue and review score per seller and location."""
    return marts(spark, root).seller_performance


def sql_ratio_half_up(num: str, den: str) -> str:
    """DuckDB text of ``num / den`` rounded half up to 2 places, on integer hundredths."""
    units = f"CAST(({num}) * 100 AS HUGEINT)"
    q = f"((2 * abs({units}) + ({den})) // (2 * ({den})))"
    return (f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({units}) * {q} AS DECIMAL(38,0)) "
            f"* 0.01 AS DECIMAL(38,2)) END")


# Marts as DuckDB CTEs written the direct way (join, then group); a reference for tests.
MART_SQL_CTES = CORE_SQL_CTES + f""",
mart_daily_sales AS (
  SELECT order_date_key, order_date, count(DISTINCT order_id) AS order_count,
         count(*) AS line_item_count,
         CAST(sum(price) AS DECIMAL(38,2)) AS product_revenue,
         CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight_revenue,
         CAST(sum(gross_item_amount) AS DECIMAL(38,2)) AS gross_revenue,
         {sql_ratio_half_up('sum(gross_item_amount)', 'count(DISTINCT order_id)')} AS avg_order_value
  FROM fact_order_items GROUP BY order_date_key, order_date),
mart_product_performance AS (
  SELECT d.product_key, d.product_id, d.product_category_name_en,
         count(DISTINCT f.order_id) AS order_count, count(*) AS line_item_count,
         CAST(sum(f.price) AS DECIMAL(38,2)) AS product_revenue,
         CAST(sum(f.freight_value) AS DECIMAL(38,2)) AS freight_revenue,
         CAST(sum(f.gross_item_amount) AS DECIMAL(38,2)) AS gross_revenue
  FROM fact_order_items f LEFT JOIN dim_product d ON f.product_key = d.product_key
  GROUP BY d.product_key, d.product_id, d.product_category_name_en),
mart_customer_360 AS (
  SELECT d.customer_unique_id, min(f.order_date) AS first_order_date,
         max(f.order_date) AS last_order_date, count(DISTINCT f.order_id) AS total_orders,
         count(*) AS total_items, CAST(sum(f.gross_item_amount) AS DECIMAL(38,2)) AS lifetime_value,
         {sql_ratio_half_up('sum(f.gross_item_amount)', 'count(DISTINCT f.order_id)')} AS avg_order_value
  FROM fact_order_items f JOIN dim_customer d ON f.customer_key = d.customer_key
  WHERE d.customer_unique_id IS NOT NULL
  GROUP BY d.customer_unique_id),
review_per_order AS (
  SELECT order_id, {sql_ratio_half_up('sum(review_score)', 'count(review_score)')} AS order_avg_review_score
  FROM dim_review WHERE order_id IS NOT NULL AND review_score IS NOT NULL GROUP BY order_id),
seller_review_score AS (
  SELECT p.seller_key,
         {sql_ratio_half_up('sum(r.order_avg_review_score)', 'count(r.order_avg_review_score)')} AS avg_review_score
  FROM (SELECT DISTINCT seller_key, order_id FROM fact_order_items WHERE order_id IS NOT NULL) p
  LEFT JOIN review_per_order r ON p.order_id = r.order_id
  GROUP BY p.seller_key),
mart_seller_performance AS (
  SELECT m.*, s.avg_review_score
  FROM (SELECT d.seller_key, d.seller_id, d.seller_city, d.seller_state,
               count(DISTINCT f.order_id) AS order_count, count(*) AS line_item_count,
               CAST(sum(f.gross_item_amount) AS DECIMAL(38,2)) AS gross_revenue
        FROM fact_order_items f LEFT JOIN dim_seller d ON f.seller_key = d.seller_key
        GROUP BY d.seller_key, d.seller_id, d.seller_city, d.seller_state) m
  LEFT JOIN seller_review_score s ON m.seller_key = s.seller_key)
"""

MART_MODELS = ["mart_daily_sales", "mart_product_performance", "mart_customer_360",
               "review_per_order", "seller_review_score", "mart_seller_performance"]

# One reference query per mart.
MART_SQL = {name: f"WITH {MART_SQL_CTES} SELECT * FROM {name}" for name in MART_MODELS}
