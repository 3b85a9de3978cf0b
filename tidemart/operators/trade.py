"""Money and goods by order: payments spread over lines, order values, routes and dependence on sellers.

All but the last work on the latest export of each order and line, so repeats and older versions do not
count. An order has few lines, so windows within orders stay small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.numeric import MONEY, TOTAL, ratio_half_up
from tidemart.operators.analytics import _with_bi, current_orders
from tidemart.operators.core import core
from tidemart.operators.history import _latest_sql, _sql_clean, latest_per_key
from tidemart.operators.staging import stage_model, stage_order_items, staging
from tidemart.sources.tables import RawTables

# Lower limits of the bands of order value.
BAND_LIMITS = [0, 50, 100, 150, 200, 300, 500, 1000]
LARGEST_SELLERS = 10


def _money(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast(MONEY))


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def current_lines(raw_items: DataFrame) -> DataFrame:
    """Each order line's staged row from its latest export."""
    named = raw_items.where("order_id is not null")
    return stage_order_items(latest_per_key(named, ["order_id", "order_item_id"])).where("order_id is not null")


def build_payments_by_line(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's payments per type, spread over its lines by price plus freight.

    The first lines together always get their exact part rounded to cents, so the parts of an order add up to
    what was paid. Without any weight the first line gets all. What was paid for an order without lines keeps
    a row without a line.
    """
    cents = "decimal(18,0)"
    order = Window.partitionBy("order_id")
    upto = order.orderBy("order_item_id").rowsBetween(Window.unboundedPreceding, 0)
    weighed = (lines.withColumn("weight", ((_money("price") + _money("freight_value")) * 100).cast(cents))
               .select("order_id", "order_item_id", "weight", F.row_number().over(order.orderBy("order_item_id")).alias("place"),
                       F.sum("weight").over(upto).cast(cents).alias("reached"),
                       F.sum("weight").over(order).cast(cents).alias("total")))
    paid = (payments.distinct().where("order_id is not null").groupBy("order_id", "payment_type")
            .agg(F.sum(_money("payment_value")).cast(TOTAL).alias("paid")))

    def part(weight: Column) -> Column:
        whole = (F.col("paid") * 100).cast(cents) * weight * F.sign("total").cast("int")
        return ratio_half_up(whole, F.abs("total"), 0)

    share = ((part(F.col("reached")) - part(F.col("reached") - F.col("weight"))) / 100).cast(TOTAL)
    amount = (F.when(F.col("place").isNull() | ((F.col("total") == 0) & (F.col("place") == 1)), F.col("paid"))
              .when(F.col("total") == 0, F.lit(0).cast(TOTAL)).otherwise(share))
    return paid.join(weighed, "order_id", "left").select("order_id", "order_item_id", "payment_type",
                                                         amount.cast(TOTAL).alias("amount"))


def build_value_bands(lines: DataFrame, orders_now: DataFrame, limits: list[int]) -> DataFrame:
    """Orders, their value without freight and their freight per month of purchase and band of value.

    A band begins at its limit; the first also takes values below it.
    """
    values = lines.groupBy("order_id").agg(F.sum(_money("price")).alias("value"),
                                           F.sum(_money("freight_value")).alias("freight"))
    bought = orders_now.where("order_purchase_ts is not null").select("order_id", "order_purchase_ts")
    first, *others = sorted(limits)
    band = reduce(lambda below, limit: F.when(F.col("value") >= limit, F.lit(limit)).otherwise(below), others, F.lit(first))
    return (values.join(bought, "order_id")
            .groupBy(F.year("order_purchase_ts").alias("year"), F.month("order_purchase_ts").alias("month"),
                     band.cast(MONEY).alias("band_from"))
            .agg(F.count("*").alias("orders"), F.sum("value").cast(TOTAL).alias("product_value"),
                 F.sum("freight").cast(TOTAL).alias("freight_value"))
            .withColumn("freight_share", _ratio(F.col("freight_value"), F.col("product_value") + F.col("freight_value"))))


def with_state_at(rows: DataFrame, day: str, versions: DataFrame, key: str, state: str) -> DataFrame:
    """``rows`` with ``state`` as the version of ``key`` said that was current on ``day``.

    ``versions`` have a ``load_date``. Before the first one its state counts; keys without a version, and NULL, have none.
    """
    one = versions.where(F.col(key).isNotNull()).groupBy(key, F.to_date("load_date").alias("_since")).agg(F.max(state).alias(state))
    history = Window.partitionBy(key).orderBy("_since")
    spans = (one.withColumn("_until", F.lead("_since").over(history))
             .withColumn("_since", F.when(F.row_number().over(history) > 1, F.col("_since"))))
    current = (F.col("_since").isNull() | (F.col(day) >= F.col("_since"))) & (
        F.col("_until").isNull() | (F.col(day) < F.col("_until")))
    return (rows.join(spans.withColumnRenamed(key, "_key"), (F.col(key) == F.col("_key")) & current, "left")
            .drop("_key", "_since", "_until"))


def build_trade_routes(lines: DataFrame, orders_now: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders, lines, freight, mean delivery days and late share between each two states.

    ``customers`` and ``sellers`` are all their versions; addresses count as they stood at purchase.
    """
    delivered = F.to_date("order_delivered_customer_ts")
    orders = orders_now.where("order_purchase_ts is not null").select(
        "order_id", "customer_id", F.to_date("order_purchase_ts").alias("day"),
        F.datediff(delivered, F.to_date("order_purchase_ts")).alias("days"),
        (delivered > F.to_date("order_estimated_delivery_ts")).cast("int").alias("late"))
    placed = with_state_at(orders, "day", customers, "customer_id", "customer_state")
    sold = with_state_at(lines.select("order_id", "seller_id", "freight_value").join(placed, "order_id"),
                         "day", sellers, "seller_id", "seller_state")
    route = ["seller_state", "customer_state"]
    by_order = sold.groupBy(*route, "order_id").agg(
        F.count("*").alias("items"), F.sum(_money("freight_value")).alias("freight"),
        F.first("days").alias("days"), F.first("late").alias("late"))
    return by_order.groupBy(*route).agg(
        F.count("*").alias("orders"), F.sum("items").alias("items"), F.sum("freight").cast(TOTAL).alias("freight_value"),
        F.avg("days").alias("avg_delivery_days"), F.avg("late").alias("late_share"))


def build_seller_concentration(fact: DataFrame, largest: int = LARGEST_SELLERS) -> DataFrame:
    """Per month: gross revenue, that of its ``largest`` sellers, and their share."""
    month = ["year", "month"]
    sellers = (fact.where("order_date is not null")
               .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "seller_id")
               .agg(F.sum("gross_item_amount").alias("revenue")))
    whole = sellers.groupBy(*month).agg(F.sum("revenue").cast(TOTAL).alias("gross_revenue"))
    # Spark keeps the first rows of each month in every task before it brings a month together.
    rank = F.row_number().over(Window.partitionBy(*month).orderBy(F.desc("revenue")))
    top = (sellers.where("seller_id is not null and revenue is not null").withColumn("rank", rank)
           .where(F.col("rank") <= largest).groupBy(*month).agg(F.sum("revenue").cast(TOTAL).alias("top_revenue")))
    return whole.join(top, month, "left").select(
        *month, "gross_revenue", "top_revenue", _ratio(F.col("top_revenue"), F.col("gross_revenue")).alias("top_share"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.


def allocate_payments_to_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each order line was paid with, for payment types by product, category or seller."""
    return build_payments_by_line(current_lines(RawTables(spark, root).order_items), staging(spark, root).payments)


def basket_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their freight share by order value, to set limits for free shipping."""
    raw = RawTables(spark, root)
    return build_value_bands(current_lines(raw.order_items), current_orders(raw.orders), BAND_LIMITS)


def state_trade_routes(spark: SparkSession, root: str) -> DataFrame:
    """Trade between the states of sellers and customers."""
    raw = RawTables(spark, root)
    customers, sellers = (stage_model(m, raw, keep=("load_date",)) for m in ("stg_customers", "stg_sellers"))
    return build_trade_routes(current_lines(raw.order_items), current_orders(raw.orders), customers, sellers)


def seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's revenue its ten largest sellers make."""
    return build_seller_concentration(core(spark, root).fact_order_items)


def _with_lines(query: str) -> str:
    return _with_bi(f""", latest AS ({_latest_sql("raw_order_items", "order_id", "order_item_id")}),
        lines AS (SELECT {_sql_clean("order_id")} AS order_id, CAST({_sql_clean("order_item_id")} AS INTEGER) AS item,
                         {_sql_clean("seller_id")} AS seller_id,
                         coalesce(CAST({_sql_clean("price")} AS DECIMAL(18,2)), 0) AS price,
                         coalesce(CAST({_sql_clean("freight_value")} AS DECIMAL(18,2)), 0) AS freight FROM latest){query}""")


def _sql_state_at(table: str, key: str, state: str, wanted: str) -> str:
    """The state in the latest row up to a day, else in the earliest row."""
    rows = f"FROM {table} v WHERE {_sql_clean('v.' + key)} = {wanted}"
    clean = f"upper(trim({_sql_clean('v.' + state)}))"
    return (f"CASE WHEN EXISTS (SELECT 1 {rows} AND CAST(load_date AS DATE) <= day) "
            f"THEN (SELECT arg_max_null({clean}, load_date) {rows} AND CAST(load_date AS DATE) <= day) "
            f"ELSE (SELECT arg_min_null({clean}, load_date) {rows}) END")


# The same results as DuckDB queries; a reference for tests.
TRADE_SQL = {
    "allocate_payments_to_lines": _with_lines("""
        , w AS (SELECT order_id, item, CAST(100 * (price + freight) AS HUGEINT) AS w,
                       CAST(sum(100 * (price + freight)) OVER (PARTITION BY order_id) AS HUGEINT) AS total,
                       CAST(sum(100 * (price + freight)) OVER (PARTITION BY order_id ORDER BY item NULLS FIRST
                            ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS upto,
                       row_number() OVER (PARTITION BY order_id ORDER BY item NULLS FIRST) AS place FROM lines),
          p AS (SELECT order_id, payment_type, CAST(sum(coalesce(payment_value, 0)) * 100 AS HUGEINT) AS paid
                FROM (SELECT DISTINCT * FROM stg_payments) WHERE order_id IS NOT NULL GROUP BY ALL),
          a AS (SELECT order_id, item, payment_type, CASE
                    WHEN place IS NULL OR (total = 0 AND place = 1) THEN paid WHEN total = 0 THEN 0
                    ELSE sign(paid * upto) * ((2 * abs(paid * upto) + total) // (2 * total))
                         - sign(paid * (upto - w)) * ((2 * abs(paid * (upto - w)) + total) // (2 * total)) END AS cents
                FROM p LEFT JOIN w USING (order_id))
        SELECT order_id, item, payment_type, CAST(CAST(cents AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) FROM a"""),
    "basket_value_bands": _with_lines("""
        , v AS (SELECT order_id, sum(price) AS value, sum(freight) AS freight FROM lines GROUP BY 1),
          b AS (SELECT unnest([0, 50, 100, 150, 200, 300, 500, 1000]) AS band)
        SELECT CAST(year(order_purchase_ts) AS INTEGER), CAST(month(order_purchase_ts) AS INTEGER),
               CAST((SELECT coalesce(max(band), 0) FROM b WHERE band <= value) AS DECIMAL(18,2)), count(*),
               sum(value), sum(freight), CAST(sum(freight) AS DOUBLE) / nullif(CAST(sum(value) + sum(freight) AS DOUBLE), 0)
        FROM v JOIN current_orders o ON o.order_id = v.order_id WHERE order_purchase_ts IS NOT NULL GROUP BY 1, 2, 3"""),
    "state_trade_routes": _with_lines(f"""
        , o AS (SELECT *, CAST(order_purchase_ts AS DATE) AS day, CAST(order_delivered_customer_ts AS DATE) AS came,
                       CAST(order_estimated_delivery_ts AS DATE) AS due FROM current_orders WHERE order_purchase_ts IS NOT NULL),
          s AS (SELECT l.order_id, freight, day, came, due,
                       {_sql_state_at("raw_sellers", "seller_id", "seller_state", "l.seller_id")} AS seller,
                       {_sql_state_at("raw_customers", "customer_id", "customer_state", "o.customer_id")} AS customer
                FROM lines l JOIN o ON l.order_id = o.order_id),
          d AS (SELECT seller, customer, order_id, count(*) AS n, sum(freight) AS freight, any_value(came - day) AS days,
                       any_value(CAST(came > due AS INTEGER)) AS late FROM s GROUP BY 1, 2, 3)
        SELECT seller, customer, count(*), CAST(sum(n) AS BIGINT), sum(freight), avg(days), avg(late) FROM d GROUP BY 1, 2"""),
    "seller_concentration": _with_bi("""
        , s AS (SELECT year(order_date) AS y, month(order_date) AS m, seller_id, sum(gross_item_amount) AS r
                FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY ALL),
          k AS (SELECT *, row_number() OVER (PARTITION BY y, m, seller_id IS NULL ORDER BY r DESC NULLS LAST) AS k FROM s)
        SELECT CAST(y AS INTEGER), CAST(m AS INTEGER), sum(r), sum(r) FILTER (WHERE seller_id IS NOT NULL AND k <= 10) AS top,
               CAST(top AS DOUBLE) / nullif(CAST(sum(r) AS DOUBLE), 0)
        FROM k GROUP BY 1, 2"""),
}
