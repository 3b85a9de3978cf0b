"""Versions, reruns and late data: the change-tracking side of the warehouse.

Raw tables keep every exported version of a row and every rerun repeat. These jobs turn that
history into current-state tables, validity intervals and change events, maintain the fact
incrementally per landed load date, and report or replay by landing date. Windows are always
partitioned by a business key (an order, a customer, a seller), whose handful of versions is
small; nothing is ordered globally.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.numeric import TOTAL
from tidemart.functions.text import blank_to_null, clean_lower, clean_upper
from tidemart.operators.core import build_fact_order_items
from tidemart.operators.marts import build_mart_daily_sales
from tidemart.operators.staging import stage_order_items, stage_orders
from tidemart.session import work_dir
from tidemart.sources.increments import IncrementalTable, pending_dates
from tidemart.sources.tables import RAW_TABLES, RawTables


# ---------------------------------------------------------------------------------------------
# Rerun repeats.


def dedupe_tables(tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Write a copy of each table without exact repeats (all columns equal, NULL equal to
    NULL) under ``location/<name>`` and report rows_in, rows_out and removed per table."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        path = f"{location.rstrip('/')}/{name}"
        df.dropDuplicates().write.mode("errorifexists").parquet(path)
        kept = spark.read.parquet(path)
        counts = df.agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(
            kept.agg(F.count(F.lit(1)).alias("rows_out")))
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows_in", "rows_out"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("removed", F.col("rows_in") - F.col("rows_out"))


def dedupe_raw_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated copies of the seven raw tables and how many repeats each lost."""
    raw = RawTables(spark, root)
    return dedupe_tables({n: raw.table(n) for n in RAW_TABLES}, work_dir(spark, "deduped"))


# ---------------------------------------------------------------------------------------------
# Current state by key (upserts per load date).


def latest_per_key(rows: DataFrame, keys: list[str], version: str = "load_date") -> DataFrame:
    """One row per key: the row with the greatest ``version``. Rows equal in key and version are
    exact copies, so which copy is kept does not matter."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def apply_upserts(source: DataFrame, keys: list[str], location: str) -> DataFrame:
    """Merge the load dates of ``source`` not applied yet into the stored current-state table.

    Applying the pending dates in one batch gives the same table as applying them one at a
    time in ascending order, because a later load date always wins. Re-running finds no
    pending date and leaves the table as it is.
    """
    table = _versions_table(source.sparkSession, location, keys)
    todo = pending_dates(source, table.applied_dates())
    if not todo:
        current = table.state()
        return source.limit(0) if current is None else current
    return _upsert(table, source.where(F.col("load_date").isin(todo)), todo)


def _versions_table(spark: SparkSession, location: str, keys: list[str]) -> IncrementalTable:
    """Current rows by key, stored by the month in which the key first landed."""
    return IncrementalTable(spark, location, keys, F.substring("load_date", 1, 7))


def _upsert(table: IncrementalTable, batch: DataFrame, load_dates: list[str]) -> DataFrame:
    return table.merge(latest_per_key(batch, table.keys), load_dates,
                       lambda old, new: latest_per_key(old.unionByName(new), table.keys))


def current_orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order: its row from the greatest load date, as raw text."""
    return apply_upserts(RawTables(spark, root).orders, ["order_id"],
                         work_dir(spark, "current_orders"))


def current_customers_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every customer account: its row from the greatest load date."""
    return apply_upserts(RawTables(spark, root).customers, ["customer_id"],
                         work_dir(spark, "current_customers"))


# ---------------------------------------------------------------------------------------------
# Validity intervals and change events.


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def version_history(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Validity intervals per ``key``: a version starts at the first load date whose
    attributes differ (NULL equal to NULL) from the previous version's; ``valid_to`` is the
    next version's start and ``is_current`` marks the open version."""
    versions = rows.select(key, *attrs, "load_date").dropDuplicates()
    w = Window.partitionBy(key).orderBy("load_date")
    changed = reduce(lambda a, b: a | b,
                     [_differs(F.col(a), F.lag(a).over(w)) for a in attrs])
    starts = versions.withColumn(
        "_start", F.when(F.row_number().over(w) == 1, F.lit(True)).otherwise(changed)
    ).where("_start")
    valid_from = F.to_date("load_date")
    out = starts.select(key, *attrs, valid_from.alias("valid_from"))
    return out.withColumn("valid_to", F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from"))).withColumn(
        "is_current", F.col("valid_to").isNull())


def clean_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Customer rows cleaned as in staging, zip prefix kept."""
    return raw_customers.select(
        blank_to_null("customer_id").alias("customer_id"),
        blank_to_null("customer_unique_id").alias("customer_unique_id"),
        blank_to_null("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        clean_lower(blank_to_null("customer_city")).alias("customer_city"),
        clean_upper(blank_to_null("customer_state")).alias("customer_state"),
        "load_date")


def clean_seller_versions(raw_sellers: DataFrame) -> DataFrame:
    """Seller rows cleaned as in staging, zip prefix kept."""
    return raw_sellers.select(
        blank_to_null("seller_id").alias("seller_id"),
        blank_to_null("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        clean_lower(blank_to_null("seller_city")).alias("seller_city"),
        clean_upper(blank_to_null("seller_state")).alias("seller_state"),
        "load_date")


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Customer address history: one row per distinct consecutive version."""
    rows = clean_customer_versions(RawTables(spark, root).customers)
    return version_history(rows, "customer_id", ["customer_unique_id",
                                                 "customer_zip_code_prefix", "customer_city",
                                                 "customer_state"])


def seller_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Seller address history: one row per distinct consecutive version."""
    rows = clean_seller_versions(RawTables(spark, root).sellers)
    return version_history(rows, "seller_id", ["seller_zip_code_prefix", "seller_city",
                                               "seller_state"])


def status_changes(raw_orders: DataFrame) -> DataFrame:
    """One row per pair of consecutive order versions whose cleaned status differs."""
    versions = raw_orders.select(
        "order_id", clean_lower(blank_to_null("order_status")).alias("status"),
        "load_date").dropDuplicates()
    w = Window.partitionBy("order_id").orderBy("load_date")
    paired = versions.select(
        "order_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("load_date").over(w).alias("from_load_date"),
        F.col("load_date").alias("to_load_date"))
    return paired.where(F.col("from_load_date").isNotNull()
                        & _differs(F.col("from_status"), F.col("to_status")))


def order_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive exported versions of each order."""
    return status_changes(RawTables(spark, root).orders)


# ---------------------------------------------------------------------------------------------
# Landing-date reports and replay.


LATE_AFTER_DAYS = 7


def build_late_arrivals(raw_orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS
                        ) -> DataFrame:
    """Per load date: rows, rows landing more than ``late_after_days`` after purchase, rows
    without a purchase time and the largest lag in days."""
    purchase = F.to_date(blank_to_null("order_purchase_timestamp").cast("timestamp_ntz"))
    lag = F.datediff(F.to_date("load_date"), purchase)
    return raw_orders.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.count_if(purchase.isNull()).alias("null_purchase_rows"),
        F.max(lag).cast("int").alias("max_lag_days"))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per landing date and how many of them landed late."""
    return build_late_arrivals(RawTables(spark, root).orders)


REPLAY_TEST_DATE = "2022-12-31"


def replay_daily_sales(raw_orders: DataFrame, raw_items: DataFrame, as_of: str) -> DataFrame:
    """The daily sales mart built only from exports landed on or before ``as_of``.

    The landing-date filter is pushed into both Parquet scans.
    """
    orders = stage_orders(raw_orders.where(F.col("load_date") <= as_of))
    items = stage_order_items(raw_items.where(F.col("load_date") <= as_of))
    return build_mart_daily_sales(build_fact_order_items(items, orders))


def replay_daily_sales_as_of(spark: SparkSession, root: str,
                             as_of: str = REPLAY_TEST_DATE) -> DataFrame:
    """Daily sales as they stood after the landings up to ``as_of``."""
    raw = RawTables(spark, root)
    return replay_daily_sales(raw.orders, raw.order_items, as_of)


# ---------------------------------------------------------------------------------------------
# Incremental fact.


FACT_KEYS = ["order_id", "order_item_id"]


def _fact_rows(lines: DataFrame, orders: DataFrame) -> DataFrame:
    staged_lines = stage_order_items(lines)
    staged_orders = stage_orders(orders).select("order_id", "order_purchase_ts",
                                                "order_status")
    joined = staged_lines.join(staged_orders, "order_id")
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.to_date("order_purchase_ts").alias("order_date"), "order_status", "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).cast(TOTAL).alias("gross_item_amount"))


def dates_of(source: str, applied: set[str]) -> set[str]:
    """The dates applied from one source; the fact's log names both source and date."""
    return {d.removeprefix(f"{source} ") for d in applied if d.startswith(f"{source} ")}


def refresh_fact_incrementally(raw_orders: DataFrame, raw_items: DataFrame,
                               location: str) -> DataFrame:
    """Apply newly landed load dates to the incremental fact and return the fact.

    Current orders and current lines are kept as upserted state tables. Only orders touched by
    the new landings (a new or changed order, or a new line) are recomputed. All three tables
    rewrite only the months that hold them. A line landing before its order joins once the order lands. The two
    sources keep separate lists of applied dates, so one may lag behind the other, and a job
    stopped between its commits picks up what the fact has not seen.
    """
    spark = raw_orders.sparkSession
    root = location.rstrip("/")
    order_table = _versions_table(spark, f"{root}/orders", ["order_id"])
    line_table = _versions_table(spark, f"{root}/lines", FACT_KEYS)
    fact_table = IncrementalTable(spark, f"{root}/fact", ["order_id"], F.date_format("order_date", "yyyy-MM"))
    applied = fact_table.applied_dates()
    order_dates = pending_dates(raw_orders, dates_of("orders", applied))
    line_dates = pending_dates(raw_items, dates_of("lines", applied))
    todo = [f"orders {d}" for d in order_dates] + [f"lines {d}" for d in line_dates]
    if not todo:
        current = fact_table.state()
        return current if current is not None else _fact_rows(raw_items, raw_orders).limit(0)

    new_orders = raw_orders.where(F.col("load_date").isin(order_dates))
    new_lines = raw_items.where(F.col("load_date").isin(line_dates))
    orders_now = _upsert(order_table, new_orders, order_dates)
    lines_now = _upsert(line_table, new_lines, line_dates)

    touched = (new_orders.select("order_id").unionByName(new_lines.select("order_id"))
               .distinct())
    recomputed = _fact_rows(lines_now.join(touched, "order_id", "left_semi"),
                            orders_now.join(touched, "order_id", "left_semi"))
    return fact_table.merge(
        recomputed, todo, lambda old, new: old.join(touched, "order_id", "left_anti").unionByName(new))


def incremental_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The order-line fact maintained from landed load dates."""
    raw = RawTables(spark, root)
    return refresh_fact_incrementally(raw.orders, raw.order_items,
                                      work_dir(spark, "incremental_fact"))


def _sql_clean(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '[^ \\t\\r\\n]') THEN {col} END"


def _sql_history(source: str, key: str, cols: list[tuple[str, str]]) -> str:
    select = ", ".join(f"{expr} AS {name}" for expr, name in cols)
    attrs = [name for _, name in cols if name != key]
    changed = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in attrs)
    return f"""
        WITH v AS (SELECT DISTINCT {select}, load_date FROM {source}),
             s AS (SELECT *, row_number() OVER w = 1 OR {changed} AS start FROM v
                   WINDOW w AS (PARTITION BY {key} ORDER BY load_date))
        SELECT {key}, {', '.join(attrs)}, CAST(load_date AS DATE) AS valid_from,
               lead(CAST(load_date AS DATE)) OVER (PARTITION BY {key} ORDER BY load_date)
                   AS valid_to,
               lead(load_date) OVER (PARTITION BY {key} ORDER BY load_date) IS NULL
                   AS is_current
        FROM s WHERE start"""


def _latest_sql(table: str, *keys: str) -> str:
    match = " AND ".join(f"x.{k} = r.{k}" for k in keys)
    return (f"SELECT DISTINCT * FROM {table} r WHERE load_date = "
            f"(SELECT max(load_date) FROM {table} x WHERE {match})")


def _sql_daily_sales_as_of(as_of: str) -> str:
    from tidemart.operators.marts import MART_SQL_CTES
    ctes = (MART_SQL_CTES.replace("FROM raw_orders)", f"FROM raw_orders WHERE load_date <= '{as_of}')")
            .replace("FROM raw_order_items)",
                     f"FROM raw_order_items WHERE load_date <= '{as_of}')"))
    return f"WITH {ctes} SELECT * FROM mart_daily_sales"


# History jobs as direct DuckDB queries of their final state; a reference for tests.
HISTORY_SQL = {
    "current_orders_upsert": _latest_sql("raw_orders", "order_id"),
    "current_customers_upsert": _latest_sql("raw_customers", "customer_id"),
    "customer_history_scd2": _sql_history("raw_customers", "customer_id", [
        (_sql_clean("customer_id"), "customer_id"),
        (_sql_clean("customer_unique_id"), "customer_unique_id"),
        (_sql_clean("customer_zip_code_prefix"), "customer_zip_code_prefix"),
        (f"lower(trim({_sql_clean('customer_city')}))", "customer_city"),
        (f"upper(trim({_sql_clean('customer_state')}))", "customer_state")]),
    "seller_history_scd2": _sql_history("raw_sellers", "seller_id", [
        (_sql_clean("seller_id"), "seller_id"),
        (_sql_clean("seller_zip_code_prefix"), "seller_zip_code_prefix"),
        (f"lower(trim({_sql_clean('seller_city')}))", "seller_city"),
        (f"upper(trim({_sql_clean('seller_state')}))", "seller_state")]),
    "order_status_changes": f"""
        WITH v AS (SELECT DISTINCT order_id,
                          lower(trim({_sql_clean('order_status')})) AS status, load_date
                   FROM raw_orders),
             p AS (SELECT order_id, lag(status) OVER w AS from_status, status AS to_status,
                          lag(load_date) OVER w AS from_load_date, load_date AS to_load_date
                   FROM v WINDOW w AS (PARTITION BY order_id ORDER BY load_date))
        SELECT * FROM p
        WHERE from_load_date IS NOT NULL AND from_status IS DISTINCT FROM to_status""",
    "late_arrivals_report": f"""
        WITH o AS (SELECT load_date, date_diff('day',
                          CAST(CAST({_sql_clean('order_purchase_timestamp')} AS TIMESTAMP) AS DATE),
                          CAST(load_date AS DATE)) AS lag
                   FROM raw_orders)
        SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
               count(*) FILTER (WHERE lag IS NULL) AS null_purchase_rows,
               CAST(max(lag) AS INTEGER) AS max_lag_days
        FROM o GROUP BY load_date""",
    "replay_daily_sales_as_of": _sql_daily_sales_as_of(REPLAY_TEST_DATE),
    "incremental_fact_refresh": f"""
        WITH l AS ({_latest_sql('raw_order_items', 'order_id', 'order_item_id')}),
             o AS ({_latest_sql('raw_orders', 'order_id')})
        SELECT {_sql_clean('l.order_id')} AS order_id,
               CAST({_sql_clean('l.order_item_id')} AS INTEGER) AS order_item_id,
               {_sql_clean('l.product_id')} AS product_id, {_sql_clean('l.seller_id')} AS seller_id,
               CAST(CAST({_sql_clean('o.order_purchase_timestamp')} AS TIMESTAMP) AS DATE)
                   AS order_date,
               lower(trim({_sql_clean('o.order_status')})) AS order_status,
               CAST({_sql_clean('l.price')} AS DECIMAL(18,2)) AS price,
               CAST({_sql_clean('l.freight_value')} AS DECIMAL(18,2)) AS freight_value,
               CAST(CAST({_sql_clean('l.price')} AS DECIMAL(18,2))
                    + CAST({_sql_clean('l.freight_value')} AS DECIMAL(18,2)) AS DECIMAL(38,2))
                   AS gross_item_amount
        FROM l JOIN o ON l.order_id = o.order_id""",
}
