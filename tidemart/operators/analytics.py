"""Business analyses over the warehouse: revenue trends, customers, delivery and payments.

Every analysis aggregates first and only then applies windows or joins, so windows run over
small aggregated tables (months, quarters, categories) and never over raw lines. Windows
without ``partitionBy`` are used only where the input is bounded by a calendar or a lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.numeric import TOTAL, ratio_half_up
from tidemart.operators.bi import dashboards, repeat_flag
from tidemart.operators.core import core
from tidemart.operators.marts import marts, marts_over_stored_fact
from tidemart.operators.ranking import global_positions, quantile_group
from tidemart.operators.staging import stage_orders, staging
from tidemart.session import checkpoint_root
from tidemart.sources.tables import RawTables


def _safe_share(part: str, whole: str) -> F.Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def build_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per calendar month: distinct orders, lines, gross revenue and the change from the
    immediately preceding month (NULL when that month has no row)."""
    dated = fact.where(F.col("order_date").isNotNull())
    months = dated.groupBy(F.year("order_date").alias("year"),
                           F.month("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_item_count"),
        F.sum("gross_item_amount").cast(TOTAL).alias("gross_revenue"))
    months = months.withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    previous = months.select((F.col("_idx") + 1).alias("_idx"),
                             F.col("gross_revenue").alias("_prev"))
    return months.join(previous, "_idx", "left").select(
        "year", "month", "order_count", "line_item_count", "gross_revenue",
        (F.col("gross_revenue") - F.col("_prev")).cast(TOTAL).alias("revenue_change"))


def build_quarterly_revenue(fact: DataFrame) -> DataFrame:
    """Per calendar quarter: distinct orders, gross revenue and its share of the year's."""
    dated = fact.where(F.col("order_date").isNotNull())
    quarters = dated.groupBy(F.year("order_date").alias("year"),
                             F.quarter("order_date").alias("quarter")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("gross_item_amount").cast(TOTAL).alias("gross_revenue"))
    year_total = F.sum("gross_revenue").over(Window.partitionBy("year"))
    return quarters.withColumn("_year_total", year_total).select(
        "year", "quarter", "order_count", "gross_revenue",
        _safe_share("gross_revenue", "_year_total").alias("year_share"))


def build_category_revenue_rank(bi_products: DataFrame) -> DataFrame:
    """Per category (NULL its own): products, gross revenue, rank with gaps and revenue share.

    The window runs over one row per category, a set bounded by the category lookup.
    """
    cats = bi_products.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_revenue").cast(TOTAL).alias("gross_revenue"))
    ranked = cats.withColumn(
        "revenue_rank",
        F.rank().over(Window.orderBy(F.col("gross_revenue").desc_nulls_last())).cast("int"))
    total = ranked.withColumn("_all", F.sum("gross_revenue").over(Window.partitionBy()))
    return total.select("product_category_name", "products", "gross_revenue", "revenue_rank",
                        _safe_share("gross_revenue", "_all").alias("revenue_share"))


def _persons_of(dim_customer: DataFrame) -> DataFrame:
    """Distinct (customer_key, customer_unique_id) pairs with a person."""
    return (dim_customer.where(F.col("customer_unique_id").isNotNull()
                               & F.col("customer_key").isNotNull())
            .select("customer_key", "customer_unique_id").distinct())


def build_new_vs_returning(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per month: persons ordering for the first time and persons coming back."""
    lines = fact.where(F.col("order_date").isNotNull()).select("customer_key", "order_date")
    person_months = (lines.join(_persons_of(dim_customer), "customer_key")
                     .select("customer_unique_id",
                             (F.year("order_date") * 12 + F.month("order_date") - 1)
                             .alias("_idx"))
                     .distinct())
    first = person_months.groupBy("customer_unique_id").agg(F.min("_idx").alias("_first"))
    tagged = person_months.join(first, "customer_unique_id")
    out = tagged.groupBy("_idx").agg(
        F.count_if(F.col("_idx") == F.col("_first")).alias("new_customers"),
        F.count_if(F.col("_idx") > F.col("_first")).alias("returning_customers"))
    return out.select((F.floor(F.col("_idx") / 12)).cast("int").alias("year"),
                      (F.col("_idx") % 12 + 1).cast("int").alias("month"),
                      "new_customers", "returning_customers")


def build_customer_recency(mart_customer_360: DataFrame) -> DataFrame:
    """Days since each person's last order, relative to the latest last order in the mart."""
    reference = mart_customer_360.agg(F.max("last_order_date").alias("_ref"))
    return mart_customer_360.crossJoin(F.broadcast(reference)).select(
        "customer_unique_id",
        F.datediff("_ref", "last_order_date").cast("int").alias("recency_days"),
        "total_orders", "lifetime_value",
        repeat_flag(F.col("total_orders")).alias("is_repeat_customer"))


def build_rfm_segments(recency: DataFrame) -> DataFrame:
    """Quintile scores 1-5 for recency, frequency and value; ``rfm`` joins the digits.

    Each score needs an exact global position; positions come from a range-partitioned sort
    (see :mod:`tidemart.operators.ranking`), never from a single-partition window.
    """
    checkpoint_root(recency.sparkSession)
    base = recency.select("customer_unique_id", "recency_days", "total_orders",
                          "lifetime_value").checkpoint()  # read once for each score
    total = base.agg(F.count(F.lit(1)).alias("_n"))
    pid = F.col("customer_unique_id").asc()
    orders = {
        "r_score": [F.col("recency_days").asc_nulls_last(), pid],
        "f_score": [F.col("total_orders").desc_nulls_last(), pid],
        "m_score": [F.col("lifetime_value").desc_nulls_last(), pid],
    }
    scored = []
    for score, order in orders.items():
        pos = global_positions(base.select(*base.columns), order, "_pos")
        scored.append(pos.crossJoin(F.broadcast(total)).select(
            "customer_unique_id",
            (F.lit(5) - quantile_group(F.col("_pos"), F.col("_n"), 5)).cast("int").alias(score)))
    out = reduce(lambda a, b: a.join(b, "customer_unique_id"), scored)
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                          F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Each order's staged row from its latest export (greatest load date); repeats collapse.

    An order has a handful of exported versions, so the per-order window is small.
    """
    latest = F.max("load_date").over(Window.partitionBy("order_id"))
    newest = raw_orders.withColumn("_latest", latest).where(
        F.col("load_date") == F.col("_latest")).drop("_latest").dropDuplicates()
    return stage_orders(newest)


def build_delivery_impact(orders_now: DataFrame, review_per_order: DataFrame) -> DataFrame:
    """Average review score per delivery-delay bucket (delivery date minus estimate date)."""
    delay = F.datediff(F.to_date("order_delivered_customer_ts"),
                       F.to_date("order_estimated_delivery_ts"))
    delivered = F.col("order_delivered_customer_ts")
    bucket = (F.when(delivered.isNull(), F.lit("not_delivered"))
              .when(F.col("order_estimated_delivery_ts").isNull(), F.lit(None))
              .when(delay <= 0, F.lit("on_time"))
              .when(delay <= 3, F.lit("late_1_3"))
              .when(delay <= 7, F.lit("late_4_7"))
              .otherwise(F.lit("late_8_plus")))
    scored = orders_now.select("order_id", bucket.alias("bucket")).join(review_per_order,
                                                                       "order_id")
    agg = scored.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_avg_review_score").alias("_sum"),
        F.count("order_avg_review_score").alias("_n"))
    return agg.select("bucket", "orders",
                      ratio_half_up(F.col("_sum"), F.col("_n")).alias("avg_score"))


def build_delivery_performance(stg_items: DataFrame, orders_now: DataFrame) -> DataFrame:
    """Per seller: delivered orders and the share delivered after the estimated date."""
    pairs = (stg_items.where(F.col("seller_id").isNotNull())
             .select("seller_id", "order_id").distinct())
    done = orders_now.where(F.col("order_delivered_customer_ts").isNotNull()
                            & F.col("order_estimated_delivery_ts").isNotNull()).select(
        "order_id",
        (F.to_date("order_delivered_customer_ts") > F.to_date("order_estimated_delivery_ts"))
        .alias("_late"))
    agg = pairs.join(done, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("_late").alias("late_orders"))
    return agg.withColumn("late_share", _safe_share("late_orders", "delivered_orders"))


def build_payment_type_mix(stg_payments: DataFrame) -> DataFrame:
    """Per payment type: payments, distinct orders, total value, mean instalments."""
    agg = stg_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(TOTAL).alias("total_value"),
        F.sum("payment_installments").alias("_sum"),
        F.count("payment_installments").alias("_n"))
    return agg.select("payment_type", "payments", "orders", "total_value",
                      ratio_half_up(F.col("_sum"), F.col("_n")).alias("avg_installments"))


def build_order_payment_balance(stg_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight (NULL read as 0)."""
    zero = F.lit(0).cast("decimal(18,2)")
    items = (stg_items.distinct().where(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.sum(F.coalesce("price", zero)
                                            + F.coalesce("freight_value", zero))
                                      .alias("_items")))
    pays = (stg_payments.distinct().where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum(F.coalesce("payment_value", zero)).alias("_pays")))
    both = items.join(pays, "order_id", "full")
    zero38 = F.lit(0).cast(TOTAL)
    out = both.select("order_id",
                      F.coalesce(F.col("_items").cast(TOTAL), zero38).alias("items_total"),
                      F.coalesce(F.col("_pays").cast(TOTAL), zero38).alias("payments_total"))
    return out.where(F.col("items_total") != F.col("payments_total")).withColumn(
        "difference", (F.col("payments_total") - F.col("items_total")).cast(TOTAL))


def build_reconcile_mart_totals(fact: DataFrame, mart_list: list[tuple[str, DataFrame, str]]
                                ) -> DataFrame:
    """Per mart: its gross total, the fact's gross total and whether they match."""
    fact_total = fact.agg(F.sum("gross_item_amount").cast(TOTAL).alias("fact_gross"))
    parts = [df.agg(F.sum(col).cast(TOTAL).alias("mart_gross"))
             .select(F.lit(name).alias("mart_name"), "mart_gross")
             for name, df, col in mart_list]
    out = reduce(DataFrame.unionByName, parts).crossJoin(F.broadcast(fact_total))
    return out.withColumn("matches", F.col("mart_gross").eqNullSafe(F.col("fact_gross")))


def build_approx_daily_buyers(fact: DataFrame, dim_customer: DataFrame,
                              relative_error: float = 0.01) -> DataFrame:
    """Per purchase day, an estimate of distinct persons (HyperLogLog++ sketch per day).

    Each day keeps a fixed-size sketch, so memory does not grow with the number of buyers.
    """
    lines = fact.where(F.col("order_date").isNotNull()).select("customer_key", "order_date")
    paired = lines.join(_persons_of(dim_customer), "customer_key")
    return paired.groupBy("order_date").agg(
        F.approx_count_distinct("customer_unique_id", relative_error).cast("bigint")
        .alias("buyers"))


def build_approx_price_quantiles(stg_items: DataFrame, stg_products: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Per English category: priced lines and approximate median and 90th-percentile price.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    lines / ``accuracy``) and is exact for small groups.
    """
    pairs = (stg_products.select("product_id", "product_category_name_en").distinct()
             .where(F.col("product_id").isNotNull()))
    priced = stg_items.where(F.col("price").isNotNull()).select("product_id", "price")
    joined = priced.join(pairs, "product_id", "left")
    agg = joined.groupBy("product_category_name_en").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("product_category_name_en", "lines",
                      F.col("_q")[0].cast("decimal(18,2)").alias("p50_price"),
                      F.col("_q")[1].cast("decimal(18,2)").alias("p90_price"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month with the change from the previous month."""
    return build_monthly_revenue(core(spark, root).fact_order_items)


def quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar quarter and its share of the year."""
    return build_quarterly_revenue(core(spark, root).fact_order_items)


def category_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by revenue, with their share of the total."""
    return build_category_revenue_rank(dashboards(spark, root).product_performance)


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """New and returning buyers per month."""
    c = core(spark, root)
    return build_new_vs_returning(c.fact_order_items, c.dim_customer)


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and value per buyer."""
    return build_customer_recency(marts(spark, root).customer_360)


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and value quintile scores per buyer."""
    return build_rfm_segments(customer_recency(spark, root))


def delivery_impact_on_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Average review score by delivery delay against the estimate."""
    m = marts(spark, root)
    return build_delivery_impact(current_orders(RawTables(spark, root).orders),
                                 m.review_per_order)


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders and late-delivery share per seller."""
    return build_delivery_performance(staging(spark, root).order_items,
                                      current_orders(RawTables(spark, root).orders))


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments, orders, value and mean instalments per payment type."""
    return build_payment_type_mix(staging(spark, root).payments)


def order_payment_balance(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments do not add up to their lines."""
    stg = staging(spark, root)
    return build_order_payment_balance(stg.order_items, stg.payments)


def reconcile_mart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each mart's gross total against the fact's."""
    m = marts_over_stored_fact(spark, root)
    return build_reconcile_mart_totals(m.core.fact_order_items, [
        ("mart_daily_sales", m.daily_sales, "gross_revenue"),
        ("mart_product_performance", m.product_performance, "gross_revenue"),
        ("mart_customer_360", m.customer_360, "lifetime_value"),
        ("mart_seller_performance", m.seller_performance, "gross_revenue")])


def approx_daily_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per purchase day."""
    c = core(spark, root)
    return build_approx_daily_buyers(c.fact_order_items, c.dim_customer)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile line price per English category."""
    stg = staging(spark, root)
    return build_approx_price_quantiles(stg.order_items, stg.products)


def _sql_ratio(num: str, den: str) -> str:
    from tidemart.operators.marts import sql_ratio_half_up
    return sql_ratio_half_up(num, den)


def _sql_current_orders() -> str:
    from tidemart.operators.staging import STAGING_SQL_CTES
    body = STAGING_SQL_CTES.split("stg_orders AS (", 1)[1].split("FROM raw_orders)", 1)[0]
    return ("current_orders AS (" + body + "FROM (SELECT DISTINCT * FROM raw_orders r "
            "WHERE load_date = (SELECT max(load_date) FROM raw_orders x "
            "WHERE x.order_id = r.order_id)))")


def _with_bi(query: str) -> str:
    from tidemart.operators.bi import BI_SQL_CTES
    return f"WITH {BI_SQL_CTES}, {_sql_current_orders()} {query}"


# Analyses as DuckDB queries written the direct way; a reference for tests.
ANALYTICS_SQL = {
    "monthly_revenue": _with_bi("""
        , m AS (SELECT CAST(year(order_date) AS INTEGER) AS year,
                       CAST(month(order_date) AS INTEGER) AS month,
                       count(DISTINCT order_id) AS order_count, count(*) AS line_item_count,
                       CAST(sum(gross_item_amount) AS DECIMAL(38,2)) AS gross_revenue
                FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY 1, 2)
        SELECT a.*, CAST(a.gross_revenue - b.gross_revenue AS DECIMAL(38,2)) AS revenue_change
        FROM m a LEFT JOIN m b ON a.year * 12 + a.month = b.year * 12 + b.month + 1"""),
    "quarterly_revenue": _with_bi("""
        , q AS (SELECT CAST(year(order_date) AS INTEGER) AS year,
                       CAST(quarter(order_date) AS INTEGER) AS quarter,
                       count(DISTINCT order_id) AS order_count,
                       CAST(sum(gross_item_amount) AS DECIMAL(38,2)) AS gross_revenue
                FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY 1, 2)
        SELECT *, CAST(gross_revenue AS DOUBLE)
                  / CAST(sum(gross_revenue) OVER (PARTITION BY year) AS DOUBLE) AS year_share
        FROM q"""),
    "category_revenue_rank": _with_bi("""
        , c AS (SELECT product_category_name, count(*) AS products,
                       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS gross_revenue
                FROM bi_product_performance GROUP BY 1)
        SELECT *, CAST(rank() OVER (ORDER BY gross_revenue DESC NULLS LAST) AS INTEGER)
                  AS revenue_rank,
               CAST(gross_revenue AS DOUBLE) / CAST(sum(gross_revenue) OVER () AS DOUBLE)
                  AS revenue_share
        FROM c"""),
    "new_vs_returning_customers": _with_bi("""
        , pm AS (SELECT DISTINCT d.customer_unique_id,
                        year(f.order_date) * 12 + month(f.order_date) - 1 AS idx
                 FROM fact_order_items f JOIN dim_customer d ON f.customer_key = d.customer_key
                 WHERE f.order_date IS NOT NULL AND d.customer_unique_id IS NOT NULL),
          fm AS (SELECT customer_unique_id, min(idx) AS first FROM pm GROUP BY 1)
        SELECT CAST(idx // 12 AS INTEGER) AS year, CAST(idx % 12 + 1 AS INTEGER) AS month,
               count(*) FILTER (WHERE idx = first) AS new_customers,
               count(*) FILTER (WHERE idx > first) AS returning_customers
        FROM pm JOIN fm USING (customer_unique_id) GROUP BY idx"""),
    "customer_recency": _with_bi("""
        SELECT customer_unique_id,
               CAST(date_diff('day', last_order_date,
                              (SELECT max(last_order_date) FROM mart_customer_360)) AS INTEGER)
                   AS recency_days,
               total_orders, lifetime_value,
               CASE WHEN total_orders > 1 THEN 1 ELSE 0 END AS is_repeat_customer
        FROM mart_customer_360"""),
    "rfm_segments": _with_bi("""
        , r AS (SELECT customer_unique_id,
                       CAST(date_diff('day', last_order_date,
                            (SELECT max(last_order_date) FROM mart_customer_360)) AS INTEGER)
                           AS recency_days, total_orders, lifetime_value
                FROM mart_customer_360),
          s AS (SELECT customer_unique_id,
                  CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST,
                                          customer_unique_id) AS INTEGER) AS r_score,
                  CAST(6 - ntile(5) OVER (ORDER BY total_orders DESC NULLS LAST,
                                          customer_unique_id) AS INTEGER) AS f_score,
                  CAST(6 - ntile(5) OVER (ORDER BY lifetime_value DESC NULLS LAST,
                                          customer_unique_id) AS INTEGER) AS m_score
                FROM r)
        SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR)
                  || CAST(m_score AS VARCHAR) AS rfm FROM s"""),
    "delivery_impact_on_reviews": _with_bi("""
        , b AS (SELECT o.order_id,
                  CASE WHEN o.order_delivered_customer_ts IS NULL THEN 'not_delivered'
                       WHEN o.order_estimated_delivery_ts IS NULL THEN NULL
                       WHEN date_diff('day', CAST(o.order_estimated_delivery_ts AS DATE),
                                      CAST(o.order_delivered_customer_ts AS DATE)) <= 0
                            THEN 'on_time'
                       WHEN date_diff('day', CAST(o.order_estimated_delivery_ts AS DATE),
                                      CAST(o.order_delivered_customer_ts AS DATE)) <= 3
                            THEN 'late_1_3'
                       WHEN date_diff('day', CAST(o.order_estimated_delivery_ts AS DATE),
                                      CAST(o.order_delivered_customer_ts AS DATE)) <= 7
                            THEN 'late_4_7'
                       ELSE 'late_8_plus' END AS bucket, r.order_avg_review_score AS s
                FROM current_orders o JOIN review_per_order r ON o.order_id = r.order_id)
        SELECT bucket, count(*) AS orders, """ + _sql_ratio("sum(s)", "count(s)") + """ AS avg_score
        FROM b WHERE bucket IS NOT NULL GROUP BY bucket"""),
    "delivery_performance": _with_bi("""
        , p AS (SELECT DISTINCT seller_id, order_id FROM stg_order_items
                WHERE seller_id IS NOT NULL)
        SELECT p.seller_id, count(*) AS delivered_orders,
               count(*) FILTER (WHERE CAST(o.order_delivered_customer_ts AS DATE)
                                      > CAST(o.order_estimated_delivery_ts AS DATE))
                   AS late_orders,
               count(*) FILTER (WHERE CAST(o.order_delivered_customer_ts AS DATE)
                                      > CAST(o.order_estimated_delivery_ts AS DATE))
                   / count(*) AS late_share
        FROM p JOIN current_orders o ON p.order_id = o.order_id
        WHERE o.order_delivered_customer_ts IS NOT NULL
          AND o.order_estimated_delivery_ts IS NOT NULL
        GROUP BY p.seller_id"""),
    "payment_type_mix": _with_bi("""
        SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
               CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value,
               """ + _sql_ratio("sum(payment_installments)", "count(payment_installments)") + """
                   AS avg_installments
        FROM stg_payments GROUP BY payment_type"""),
    "order_payment_balance": _with_bi("""
        , i AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t
                FROM (SELECT DISTINCT * FROM stg_order_items) WHERE order_id IS NOT NULL
                GROUP BY 1),
          p AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS t
                FROM (SELECT DISTINCT * FROM stg_payments) WHERE order_id IS NOT NULL
                GROUP BY 1),
          j AS (SELECT coalesce(i.order_id, p.order_id) AS order_id,
                       CAST(coalesce(i.t, 0) AS DECIMAL(38,2)) AS items_total,
                       CAST(coalesce(p.t, 0) AS DECIMAL(38,2)) AS payments_total
                FROM i FULL JOIN p ON i.order_id = p.order_id)
        SELECT *, CAST(payments_total - items_total AS DECIMAL(38,2)) AS difference
        FROM j WHERE items_total <> payments_total"""),
    "reconcile_mart_totals": _with_bi("""
        , t AS (SELECT CAST(sum(gross_item_amount) AS DECIMAL(38,2)) AS fact_gross
                FROM fact_order_items),
          m AS (SELECT 'mart_daily_sales' AS mart_name,
                       CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS mart_gross
                FROM mart_daily_sales
                UNION ALL SELECT 'mart_product_performance', sum(gross_revenue)
                FROM mart_product_performance
                UNION ALL SELECT 'mart_customer_360', sum(lifetime_value) FROM mart_customer_360
                UNION ALL SELECT 'mart_seller_performance', sum(gross_revenue)
                FROM mart_seller_performance)
        SELECT m.mart_name, m.mart_gross, t.fact_gross,
               m.mart_gross IS NOT DISTINCT FROM t.fact_gross AS matches
        FROM m, t"""),
}
