"""Predict which orders will receive a low review score.

Features come only from the order's current version and its lines (delays against the
estimate, delivery time, status, item count, price, freight, number of sellers), never from the
reviews. The label is 1 when the order's mean review score is at most 2. Orders whose id ends
in the hex digit ``f`` are held out as the test set (about 1/16 of orders, chosen by id so the
split is stable across runs). A regularised logistic regression over standardised features
is fitted; the status is a set of categories, a missing time has a flag of its own, and being more
than a day late or not delivered at all is a feature by itself, since scores drop there at once; training and scoring are Spark ML stages, so features, fitting and
predictions are all computed in executors; the fitted pipeline is saved next to its test AUC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.analytics import current_orders
from tidemart.operators.marts import build_review_per_order
from tidemart.operators.core import build_dim_review
from tidemart.operators.history import latest_per_key
from tidemart.operators.staging import stage_order_items, stage_reviews
from tidemart.session import work_dir
from tidemart.sources.tables import RawTables

LOW_SCORE = 2
MEASURED_FEATURES = [
    "delay_days", "delivery_days", "estimated_days", "approval_hours", "carrier_days",
    "item_count", "seller_count", "product_count", "price_total", "freight_total", "price_max",
    "freight_share",
]
# Measures that may be missing; those of an order without lines are all missing together.
FLAGGED_FEATURES = ["delay_days", "estimated_days", "approval_hours", "carrier_days", "item_count"]
NUMERIC_FEATURES = ["failed_delivery", *MEASURED_FEATURES, *(f"no_{c}" for c in FLAGGED_FEATURES)]


def _days(later: str, earlier: str) -> F.Column:
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("double")


def order_features(orders_now: DataFrame, current_lines: DataFrame) -> DataFrame:
    """One row per order with delivery, price and freight features; NULL becomes 0 with a flag."""
    lines = current_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("item_count"),
        F.count_distinct("seller_id").cast("double").alias("seller_count"),
        F.count_distinct("product_id").cast("double").alias("product_count"),
        F.sum("price").cast("double").alias("price_total"),
        F.sum("freight_value").cast("double").alias("freight_total"),
        F.max("price").cast("double").alias("price_max"))
    orders = orders_now.select(
        "order_id",
        F.coalesce(F.col("order_status"), F.lit("missing")).alias("status"),
        _days("order_delivered_customer_ts", "order_estimated_delivery_ts").alias("delay_days"),
        _days("order_delivered_customer_ts", "order_purchase_ts").alias("delivery_days"),
        _days("order_estimated_delivery_ts", "order_purchase_ts").alias("estimated_days"),
        ((F.unix_micros(F.col("order_approved_ts").cast("timestamp"))
          - F.unix_micros(F.col("order_purchase_ts").cast("timestamp"))) / 3.6e9)
        .alias("approval_hours"),
        _days("order_delivered_carrier_ts", "order_purchase_ts").alias("carrier_days"),
        F.coalesce(F.col("order_delivered_customer_ts") > F.col("order_estimated_delivery_ts")
                   + F.expr("INTERVAL 24 HOURS"), F.col("order_delivered_customer_ts").isNull())
        .cast("double").alias("failed_delivery"))
    feats = orders.join(lines, "order_id", "left").withColumn(
        "freight_share", F.try_divide(F.col("freight_total"),
                                      F.col("price_total") + F.col("freight_total")))
    flags = {f"no_{c}": F.col(c).isNull().cast("double") for c in FLAGGED_FEATURES}
    return feats.withColumns(flags).fillna(0.0, subset=NUMERIC_FEATURES)


def labelled_orders(raw: RawTables) -> DataFrame:
    """Features and label (mean deduplicated review score <= 2) of every scored order."""
    orders_now = current_orders(raw.orders)
    lines_now = stage_order_items(latest_per_key(raw.order_items,
                                                 ["order_id", "order_item_id"]))
    scores = build_review_per_order(build_dim_review(stage_reviews(raw.reviews)))
    labels = scores.select("order_id", (F.col("order_avg_review_score") <= LOW_SCORE)
                           .cast("double").alias("label"))
    return order_features(orders_now, lines_now).join(labels, "order_id")


def is_test_order(order_id: F.Column) -> F.Column:
    return F.lower(order_id).endswith("f")


@dataclass
class LowScoreModel:
    predictions: DataFrame
    test_auc: float
    model_path: str


def train_low_score_model(raw: RawTables, model_path: str) -> LowScoreModel:
    """Fit on all non-test orders, score the test orders and save the fitted pipeline.

    The features are stored once, since fitting and scoring read them several times.
    """
    rows, features = labelled_orders(raw), work_dir(raw.spark, "low_score_features")
    rows.write.parquet(features)
    data = raw.spark.read.schema(rows.schema).parquet(features).withColumn("_test", is_test_order(F.col("order_id")))
    train = data.where(~F.col("_test"))
    test = data.where(F.col("_test"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="status", outputCol="status_index", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="status_index", outputCol="status_category"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "status_category"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                           regParam=0.01, standardization=True),
    ])
    model: PipelineModel = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    spark = raw.spark
    spark.createDataFrame([(float(auc), int(test.count()))],
                          "test_auc double, test_orders long").coalesce(1).write.mode(
        "overwrite").parquet(f"{model_path}_metrics")
    predictions = scored.select("order_id",
                                vector_to_array("probability")[1].alias("p_low"))
    return LowScoreModel(predictions, float(auc), model_path)


def review_low_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Low-review probability of each labelled test order; the model and its test AUC are
    stored under the shared working folder."""
    result = train_low_score_model(RawTables(spark, root),
                                   f"{work_dir(spark, 'models')}/low_review_score")
    return result.predictions
