"""How many order lines each category will sell in each of the next four weeks.

Weekly counts per category are the only input. A linear model, one for all categories, weighs a category's means
over its latest 4, 8, 13, 26 and 52 weeks; how far these differ tells it about trends. It is fitted in one Spark ML
job to every past week of every category and each distance from one to four weeks, with weights that fall with
the level, since larger counts scatter more. It gives the expected count; the forecast is the middle of the counts
likely around it, from which the actual ones differ least. The model is stored with its error beside that of repeating the last
week.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.operators.core import core
from tidemart.operators.history import latest_per_key
from tidemart.operators.staging import stage_category_translation, stage_products
from tidemart.session import work_dir
from tidemart.sources.tables import RawTables

HORIZON = 4
SPANS = [4, 8, 13, 26, 52]
CATEGORY = "product_category_name_en"


@dataclass
class Forecast:
    """``weeks``: category, week_start, forecast_lines. The summed errors are None without known weeks to compare."""

    weeks: DataFrame
    error: float | None
    error_of_last_week: float | None
    model_path: str


def weekly_lines(fact: DataFrame, products_now: DataFrame) -> DataFrame:
    """Order lines per category and week (its Monday), for weeks with any."""
    named = products_now.select("product_id", CATEGORY)
    return (fact.where("order_date is not null").groupBy("product_id", F.trunc("order_date", "week").alias("week_start"))
            .agg(F.count("*").alias("lines")).join(named, "product_id", "left")
            .groupBy(CATEGORY, "week_start").agg(F.sum("lines").alias("lines")))


def recent_means(weekly: DataFrame, last_week: dt.date) -> DataFrame:
    """A row per category and week up to ``last_week``, empty weeks included, with the means of the weeks up to it and
    the counts of the weeks ahead (``ahead``, null beyond ``last_week``)."""
    first = weekly.groupBy(CATEGORY).agg(F.min("week_start").alias("first"))
    days = F.sequence("first", F.lit(last_week), F.expr("interval 7 days"))
    weeks = first.where(F.col("first") <= F.lit(last_week)).select(F.col(CATEGORY).alias("category"), F.explode(days).alias("week"))
    filled = weeks.join(weekly, F.col("category").eqNullSafe(F.col(CATEGORY)) & (F.col("week") == F.col("week_start")), "left").select(
        "category", "week", F.coalesce("lines", F.lit(0)).cast("double").alias("lines"))
    order = Window.partitionBy("category").orderBy("week")
    means = {f"mean_{n}": F.avg("lines").over(order.rowsBetween(1 - n, 0)) for n in SPANS}
    ahead = F.array(*(F.lead("lines", h).over(order) for h in range(1, HORIZON + 1)))
    return filled.withColumns(means | {"ahead": ahead})


def forecast_categories(weekly: DataFrame, first_week: dt.date, model_path: str) -> Forecast:
    """Forecast the ``HORIZON`` weeks from ``first_week`` (a Monday) from the weeks before it.

    Counts of these weeks in ``weekly`` are used for the error alone. Every category sold before has a row per week; no
    history gives no rows.
    """
    spark, last_week = weekly.sparkSession, first_week - dt.timedelta(days=7)
    known = recent_means(weekly.where(F.col("week_start") < F.lit(first_week)), last_week)
    path = f"{model_path}_history"
    known.write.parquet(path)
    known = spark.read.schema(known.schema).parquet(path)
    history = (known.select("*", F.explode("ahead").alias("label")).where("label is not null")
               .withColumn("weight", 1 / (F.col("mean_13") + 1)))
    latest = known.where(F.col("week") == F.lit(last_week))
    if history.isEmpty():
        level = latest.withColumn("prediction", F.col("mean_4"))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=[f"mean_{n}" for n in SPANS], outputCol="features"),
            LinearRegression(fitIntercept=False, weightCol="weight", regParam=0.01, standardization=False, solver="normal"),
        ]).fit(history)
        model.write().overwrite().save(model_path)
        level = model.transform(latest)
    # The median of a Poisson distribution: 0 up to a mean of log 2, then about mean + 1/3 - 0.02 / mean, rounded down.
    middle = F.when(F.col("prediction") < math.log(2), 0.0).otherwise(
        F.floor(F.col("prediction") + 1 / 3 - 0.02 / F.col("prediction")).cast("double"))
    weeks = F.explode(F.array(*(F.lit(first_week + dt.timedelta(days=7 * h)) for h in range(HORIZON)))).alias("week_start")
    out = level.select("category", weeks, middle.alias("forecast_lines"), "lines")
    actual = weekly.where(F.col("week_start") >= F.lit(first_week)).withColumnsRenamed({"week_start": "actual_week", "lines": "actual"})
    joined = out.join(actual, F.col("category").eqNullSafe(F.col(CATEGORY)) & (F.col("week_start") == F.col("actual_week")), "left")
    error = [F.sum(F.abs(F.coalesce("actual", F.lit(0)) - F.col(c))) for c in ("forecast_lines", "lines")]
    errors = joined.agg(*error, F.count("actual")).first()
    compared = list(errors[:2]) if errors[2] else [None, None]
    spark.createDataFrame([tuple(compared)], "error double, error_of_last_week double").coalesce(1).write.parquet(f"{model_path}_errors")
    return Forecast(out.select(F.col("category").alias(CATEGORY), "week_start", "forecast_lines"), *compared, model_path)


def latest_weeks_forecast(raw: RawTables) -> Forecast:
    """The forecast for the last four complete weeks, made from what was known before them."""
    spark = raw.spark
    products = stage_products(latest_per_key(raw.products, ["product_id"]), stage_category_translation(raw.category_lookup))
    fact = core(spark, raw.root).fact_order_items
    path = work_dir(spark, "models", "category_demand")
    weekly_lines(fact, products).write.parquet(f"{path}_weekly")
    latest = fact.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 4)
    monday = latest - dt.timedelta(days=(latest.weekday() + 1) % 7 + 6)
    weekly = spark.read.parquet(f"{path}_weekly")
    return forecast_categories(weekly, monday - dt.timedelta(days=7 * (HORIZON - 1)), path)


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast order lines per category and week."""
    return latest_weeks_forecast(RawTables(spark, root)).weeks
