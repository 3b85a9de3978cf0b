"""How sellers deliver, what categories earn, and how buyers come back, month by month.

Lines are reduced to the unit that counts (an order of a seller, a person's month, a product of an
order) before anything is joined, so repeats and quantities do not multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.numeric import TOTAL
from tidemart.operators.analytics import _with_bi, current_orders
from tidemart.operators.core import core
from tidemart.operators.history import latest_per_key
from tidemart.operators.staging import stage_category_translation, stage_products, staging
from tidemart.sources.tables import RawTables


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def build_seller_delivery_trend(stg_items: DataFrame, orders_now: DataFrame) -> DataFrame:
    """Per seller and month of delivery: delivered orders and those delivered after the estimate."""
    pairs = stg_items.where("seller_id is not null").select("seller_id", "order_id").distinct()
    day = F.to_date("order_delivered_customer_ts")
    done = (orders_now.where("order_delivered_customer_ts is not null "
                             "and order_estimated_delivery_ts is not null")
            .select("order_id", F.year(day).alias("year"), F.month(day).alias("month"),
                    (day > F.to_date("order_estimated_delivery_ts")).alias("late")))
    return (pairs.join(done, "order_id").groupBy("seller_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if("late").alias("late_orders"))
            .withColumn("late_share", _share("late_orders", "delivered_orders")))


def build_category_month_share(fact: DataFrame, products_now: DataFrame) -> DataFrame:
    """Per month and category: gross revenue and its share of the month's.

    ``products_now`` has one row per product; lines of no such product form a category of their own.
    """
    months = fact.where("order_date is not null").groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "product_id").agg(
        F.sum("gross_item_amount").alias("gross"))
    named = products_now.select("product_id", "product_category_name_en")
    by_category = (months.join(named, "product_id", "left")
                   .groupBy("year", "month", "product_category_name_en")
                   .agg(F.sum("gross").cast(TOTAL).alias("gross_revenue")))
    whole = by_category.groupBy("year", "month").agg(F.sum("gross_revenue").alias("whole"))
    return by_category.join(whole, ["year", "month"]).select(
        "year", "month", "product_category_name_en", "gross_revenue",
        F.when(F.col("whole") != 0, _share("gross_revenue", "whole")).alias("month_share"))


def build_products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with how much more often than by chance.

    Pairs come from within an order, so their number follows the number of products in an order.
    """
    bought = fact.where("product_id is not null").select("order_id", "product_id").distinct()
    orders = bought.agg(F.count_distinct("order_id").alias("n"))
    each = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = bought.withColumnRenamed("product_id", "product_a")
    second = bought.withColumnRenamed("product_id", "product_b")
    together = (first.join(second, "order_id").where("product_a < product_b")
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    counted = (together
               .join(each.select(F.col("product_id").alias("product_a"),
                                 F.col("orders").alias("orders_a")), "product_a")
               .join(each.select(F.col("product_id").alias("product_b"),
                                 F.col("orders").alias("orders_b")), "product_b"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.crossJoin(F.broadcast(orders)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("n") / by_chance).alias("lift"))


def build_cohort_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Of the persons who first ordered in a month, the share who order in each later month."""
    persons = (dim_customer.where("customer_unique_id is not null")
               .select("customer_key", "customer_unique_id").distinct())
    active = (fact.where("order_date is not null")
              .select("customer_key", F.trunc("order_date", "month").alias("month")).distinct()
              .join(persons, "customer_key").select("customer_unique_id", "month").distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int")
    buyers = (active.join(first, "customer_unique_id")
              .groupBy("cohort_month", months.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    sizes = buyers.where("months_since = 0").select("cohort_month", F.col("buyers").alias("cohort_size"))
    return (buyers.join(sizes, "cohort_month").withColumn("retention", _share("buyers", "cohort_size"))
            .select("cohort_month", "months_since", "cohort_size", "buyers", "retention"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.


def seller_delivery_trend(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders and late share per seller and month."""
    return build_seller_delivery_trend(staging(spark, root).order_items,
                                       current_orders(RawTables(spark, root).orders))


def category_month_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and its share of the month per English category."""
    raw = RawTables(spark, root)
    products = stage_products(latest_per_key(raw.products, ["product_id"]),
                              stage_category_translation(raw.category_lookup))
    return build_category_month_share(core(spark, root).fact_order_items, products)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that share orders, with their lift."""
    return build_products_bought_together(core(spark, root).fact_order_items)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Returning buyers by the month of their first order."""
    c = core(spark, root)
    return build_cohort_retention(c.fact_order_items, c.dim_customer)


# The same results as DuckDB queries written the direct way; a reference for tests.
BEHAVIOUR_SQL = {
    "seller_delivery_trend": _with_bi("""
        , p AS (SELECT DISTINCT i.seller_id, i.order_id,
                       CAST(o.order_delivered_customer_ts AS DATE) AS day,
                       CAST(o.order_estimated_delivery_ts AS DATE) AS due
                FROM stg_order_items i JOIN current_orders o ON i.order_id = o.order_id
                WHERE i.seller_id IS NOT NULL AND o.order_delivered_customer_ts IS NOT NULL
                  AND o.order_estimated_delivery_ts IS NOT NULL)
        SELECT seller_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
               count(*) AS delivered_orders, count(*) FILTER (WHERE day > due) AS late_orders,
               count(*) FILTER (WHERE day > due) / count(*) AS late_share
        FROM p GROUP BY ALL"""),
    "category_month_share": _with_bi("""
        , newest AS (SELECT DISTINCT product_id, product_category_name FROM raw_products r
                     WHERE load_date = (SELECT max(load_date) FROM raw_products x
                                        WHERE x.product_id = r.product_id)),
          named AS (SELECT n.product_id, coalesce(t.product_category_name_english, 'unknown') AS c
                    FROM newest n LEFT JOIN stg_category_translation t
                      ON n.product_category_name = t.product_category_name),
          g AS (SELECT CAST(year(order_date) AS INTEGER) AS year,
                       CAST(month(order_date) AS INTEGER) AS month,
                       c AS product_category_name_en,
                       CAST(sum(gross_item_amount) AS DECIMAL(38,2)) AS gross_revenue
                FROM fact_order_items f LEFT JOIN named USING (product_id)
                WHERE order_date IS NOT NULL GROUP BY ALL)
        SELECT *, CAST(gross_revenue AS DOUBLE)
                  / nullif(CAST(sum(gross_revenue) OVER (PARTITION BY year, month) AS DOUBLE), 0)
                  AS month_share
        FROM g"""),
    "products_bought_together": _with_bi("""
        , b AS (SELECT DISTINCT order_id, product_id FROM fact_order_items
                WHERE product_id IS NOT NULL),
          n AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1)
        SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
               any_value(p.k) AS orders_a, any_value(q.k) AS orders_b,
               count(*) * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE
                   / (any_value(p.k) * any_value(q.k)) AS lift
        FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
        JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id
        GROUP BY 1, 2"""),
    "cohort_retention": _with_bi("""
        , a AS (SELECT DISTINCT d.customer_unique_id AS person,
                       CAST(date_trunc('month', f.order_date) AS DATE) AS m
                FROM fact_order_items f JOIN dim_customer d ON f.customer_key = d.customer_key
                WHERE f.order_date IS NOT NULL AND d.customer_unique_id IS NOT NULL),
          c AS (SELECT person, min(m) AS cohort_month FROM a GROUP BY 1),
          s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
        SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
               any_value(cohort_size) AS cohort_size, count(*) AS buyers,
               count(*) / any_value(cohort_size) AS retention
        FROM a JOIN c USING (person) JOIN s USING (cohort_month) GROUP BY 1, 2"""),
}
