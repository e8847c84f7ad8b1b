"""Tests for training, scoring and describing a model from typed tables."""

from pyspark.sql.functions import expr

from nextstop.models.settings import Boosting
from nextstop.plans import training
from nextstop.sources.inputs import Inputs
from tests.support import assert_same_rows


def test_describe_saved_model_reuses_training_and_scoring_features(
    spark, odd_dir, stage, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    couriers_df = inputs.couriers.withColumn("grade", expr("'L' || courier_level"))
    common_args = (
        inputs.actions,
        inputs.lookups._replace(couriers=couriers_df),
        stage.path("model"),
    )
    training.train_from_tables(*common_args, Boosting(max_rounds=1), stage=stage)
    expected = training.describe_saved_model(*common_args, stage).collect()
    assert any(row.n_train_filled and row.n_test_filled for row in expected)
    training.score_from_tables(*common_args, stage.path("scores"), stage)
    monkeypatch.delattr(training, "features_from_actions")
    assert_same_rows(
        training.describe_saved_model(*common_args, stage).collect(), expected
    )
