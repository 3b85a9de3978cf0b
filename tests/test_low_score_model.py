"""The low-review model ranks test orders about as well as the best single fact about them."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemart.operators.model import is_test_order, labelled_orders, train_low_score_model
from tidemart.sources.tables import RawTables


def test_ranks_as_well_as_failed_deliveries(spark, data_dir, tmp_path):
    raw = RawTables(spark, f"{data_dir}/sf0.1")
    model = train_low_score_model(raw, f"{tmp_path}/model")
    test = labelled_orders(raw).where(is_test_order(F.col("order_id")))
    by_rule = BinaryClassificationEvaluator(rawPredictionCol="failed_delivery").evaluate(test)
    assert model.predictions.count() == test.count()
    # Orders are scored from the stored features, not from raw tables joined again.
    assert not any("/raw_" in path for path in model.predictions.inputFiles())
    assert model.test_auc >= by_rule - 0.02, (model.test_auc, by_rule)
