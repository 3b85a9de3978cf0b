"""Distinct buyers of any period, from one small summary per day.

A summary is a HyperLogLog sketch of the persons who bought on a day. Sketches merge without counting
a person twice, so a week, a quarter or a campaign costs one small row for each of its days and never
reads orders again. Estimates are within 3 % in nearly all cases; up to a few hundred buyers they are exact
or off by one or two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.core import build_dim_customer, build_fact_order_items
from tidemart.operators.history import dates_of
from tidemart.operators.staging import stage_customers, stage_order_items, stage_orders
from tidemart.session import work_dir
from tidemart.sources.increments import PART, IncrementalTable, pending_dates
from tidemart.sources.tables import RawTables

# Base-two logarithm of a sketch's registers: 8,192 give a standard error of about 1 %.
SKETCH_SIZE = 13


def update_daily_buyers(raw_orders: DataFrame, raw_items: DataFrame, raw_customers: DataFrame,
                        location: str) -> DataFrame:
    """Bring newly landed load dates into the stored summaries; returns ``order_date``, ``buyers``.

    Only orders with a new row, a new line or a newly landed customer are read in full. Their persons
    are merged into the summaries of the days on which they bought, however long ago; adding a person
    again changes nothing, so a repeated or resumed run is harmless.
    """
    table = IncrementalTable(raw_orders.sparkSession, location, ["order_date"], F.date_format("order_date", "yyyy-MM"))
    applied = table.applied_dates()
    sources = {"orders": raw_orders, "lines": raw_items, "customers": raw_customers}
    pending = {name: pending_dates(rows, dates_of(name, applied)) for name, rows in sources.items()}
    todo = [f"{name} {day}" for name, days in pending.items() for day in days]
    stored = table.state()
    if stored is not None and not todo:
        return stored
    new = {name: rows.where(F.col("load_date").isin(pending[name])) for name, rows in sources.items()}
    of_new_customers = raw_orders.join(new["customers"].select("customer_id"), "customer_id", "left_semi")
    touched = reduce(DataFrame.unionByName, [
        rows.select("order_id") for rows in (new["orders"], new["lines"], of_new_customers)]).distinct()
    fact = build_fact_order_items(stage_order_items(raw_items.join(touched, "order_id", "left_semi")),
                                  stage_orders(raw_orders.join(touched, "order_id", "left_semi")))
    persons = build_dim_customer(stage_customers(raw_customers)).select("customer_key", "customer_unique_id")
    bought = (fact.select("customer_key", "order_date").where("order_date is not null").distinct()
              .join(persons.where("customer_unique_id is not null").distinct(), "customer_key"))
    days = bought.groupBy("order_date").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers"))
    return table.merge(days, todo, lambda old, more: (
        old.unionByName(more).groupBy("order_date", PART).agg(F.hll_union_agg("buyers").alias("buyers"))))


def buyers_of(periods: DataFrame, daily_buyers: DataFrame) -> DataFrame:
    """Estimated distinct buyers of each period (``period_from``, ``period_to``, both included).

    Periods may overlap. One without sales has 0 buyers; a repeated one is answered once, and one that
    ends before it begins or lacks an end is left out.
    """
    periods = periods.select("period_from", "period_to").where("period_from <= period_to").distinct()
    days = periods.withColumn("order_date", F.explode(F.sequence("period_from", "period_to")))
    return (days.join(daily_buyers, "order_date", "left").groupBy("period_from", "period_to")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
            .withColumn("buyers", F.coalesce("buyers", F.lit(0).cast("long"))))


def calendar_periods(days: DataFrame) -> DataFrame:
    """The calendar weeks (from Monday), months and years that hold an ``order_date`` of ``days``."""
    lengths = {"week": F.make_interval(weeks=F.lit(1)), "month": F.make_interval(months=F.lit(1)),
               "year": F.make_interval(years=F.lit(1))}
    parts = []
    for unit, length in lengths.items():
        first = F.trunc("order_date", unit)
        parts.append(days.select(first.alias("period_from"),
                                 F.date_sub((first + length).cast("date"), 1).alias("period_to")))
    return reduce(DataFrame.unionByName, parts).distinct()


def buyers_in_periods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per calendar week, month and year, from stored daily summaries."""
    raw = RawTables(spark, root)
    daily = update_daily_buyers(raw.orders, raw.order_items, raw.customers, work_dir(spark, "daily_buyers"))
    return buyers_of(calendar_periods(daily), daily)


# Exact numbers for the same periods as a DuckDB query, to measure the error of the estimates.
EXACT_BUYERS_SQL = """
    WITH b AS (SELECT DISTINCT CAST(CAST(o.order_purchase_timestamp AS TIMESTAMP) AS DATE) AS d,
                      c.customer_unique_id AS person
               FROM raw_orders o JOIN raw_order_items i USING (order_id) JOIN raw_customers c USING (customer_id)
               WHERE trim(o.order_purchase_timestamp) <> '' AND trim(c.customer_unique_id) <> ''),
         p AS (SELECT unnest([date_trunc(u, d)::DATE]) AS a, (date_trunc(u, d) + n)::DATE - 1 AS z, person
               FROM b, (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH), ('year', INTERVAL 1 YEAR)) v(u, n))
    SELECT a, z, count(DISTINCT person) FROM p GROUP BY a, z"""
