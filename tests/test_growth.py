"""Tests for shared feature bins, incremental training and early stopping."""

import logging
from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, expr, lit

from nextstop.models import bins, growth, inputs
from nextstop.models.bins import FeatureBins
from nextstop.models.boosting import Learner
from nextstop.models.growth import BoostingTrainer, fit_booster
from nextstop.models.inputs import VECTOR_COL, TrainingSet
from nextstop.models.settings import UNLIMITED_ROUNDS, Boosting, Task
from nextstop.models.validation import best_iteration, cross_validate
from nextstop.operators import auc_bounds
from nextstop.session import create_local_df, run_concurrently
from nextstop.sources.scratch import materialize, scratch_scope
from tests.support import list_scratch_entries

BOOSTING = Boosting(
    max_rounds=7, max_leaves=8, n_folds=2, feature_fraction=0.6, learning_rate=0.5
)
CLASSIFIER = Task("target", True, ("a", "b", "c"))
REGRESSOR = replace(CLASSIFIER, is_classifier=False)
LOW_CARDINALITY_REGRESSOR = REGRESSOR.without(["c"])


@pytest.fixture(scope="module")
def examples(spark):
    """Build a dataset with a noisy label, two continuous features and a nullable discrete feature."""
    df = spark.range(1500, numPartitions=1).selectExpr(
        "id AS line_id",
        "'train' AS dataset",
        "'20240201' AS file_date",
        "id DIV 3 AS courier_id",
        "0L AS wave_index",
        "rand(1) AS a",
        "nullif(id % 7, 0) AS b",
        "randn(2) AS c",
    )
    label = expr("double(a + coalesce(b, 9) / 9 + abs(c) / 2 + rand(3) > 2)")
    return materialize(df.withColumn("target", label))


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.folded(examples, lit(True), CLASSIFIER, BOOSTING)


def collect_predictions(booster, training):
    scored_df = booster.with_prediction(training.vectors(booster.task), "prediction")
    return [
        value
        for _, value in sorted(scored_df.select("line_id", "prediction").collect())
    ]


def test_bins_use_distinct_values_or_quantiles_depending_on_cardinality(spark):
    features = {
        "few": expr("double(nullif(id % 3, 2))"),
        "many": expr("double(id)"),
        "heavy": expr("double(if(id BETWEEN 10 AND 69, 10, id))"),
        "none": expr("if(id % 2 = 0, double('nan'), NULL)"),
    }
    feature_bins = FeatureBins.fit(
        spark.range(100), 100, features, col("id"), max_bins=5
    )
    expected_edges = {
        "few": [0, 1],
        "many": [0, 25, 50, 75],
        "heavy": [0, 10, 70, 75],
        "none": [],
    }
    assert feature_bins.edges == expected_edges
    unseen_df = create_local_df(spark, [(None,), (-7,), (25,), (1000,)], "id bigint")
    binned_df = feature_bins.with_bins(unseen_df, features).select(
        feature_bins.columns(["many", "none"])
    )
    assert binned_df.collect() == [(1, 1), (2, 1), (3, 1), (5, 1)]


def test_bin_edges_and_tree_splits_are_independent_of_parallelism(
    examples, monkeypatch
):
    monkeypatch.setattr(bins, "EDGE_SAMPLE_ROWS", 400)
    monkeypatch.setattr(inputs, "MIN_PARTITION_ROWS", 10)
    context_cls = type(examples.sparkSession.sparkContext)
    results = []
    for n_cores in (2, 8):
        monkeypatch.setattr(context_cls, "defaultParallelism", n_cores)
        training_set = TrainingSet.whole(
            examples.repartition(n_cores), CLASSIFIER, BOOSTING
        )
        [tree] = fit_booster(
            training_set, CLASSIFIER, replace(BOOSTING, max_rounds=1)
        ).trees
        assert len(training_set.rows.inputFiles()) == n_cores
        results.append((training_set.bins, tree))
    assert (
        results[0] == results[1]
        and len(training_set.bins.edges["a"]) == BOOSTING.max_bins - 1
    )


@pytest.mark.parametrize("task", [CLASSIFIER, REGRESSOR, LOW_CARDINALITY_REGRESSOR])
def test_incremental_training_matches_single_fit(spark, training, monkeypatch, task):
    monkeypatch.setattr(growth, "TREES_PER_STORE", 2)
    scratch_before = list_scratch_entries(spark)
    with scratch_scope():
        trainer = BoostingTrainer(training, task, BOOSTING)
        resumed = [trainer.grow_to(n_rounds) for n_rounds in (1, 4, 7)][-1]
        assert len(list_scratch_entries(spark) - scratch_before) == 2
    baseline = fit_booster(training, task, BOOSTING)
    assert resumed.model.treeWeights == baseline.model.treeWeights
    assert collect_predictions(resumed, training) == pytest.approx(
        collect_predictions(baseline, training)
    )
    assert list_scratch_entries(spark) <= scratch_before


@pytest.mark.parametrize("min_leaf_rows", [49, 700, 800])
def test_incremental_training_matches_single_fit_with_few_leaves(
    training, min_leaf_rows
):
    boosting = replace(
        BOOSTING, max_rounds=3, max_leaves=64, min_leaf_rows=min_leaf_rows
    )
    trainer = BoostingTrainer(training, LOW_CARDINALITY_REGRESSOR, boosting)
    resumed = [trainer.grow_to(n_rounds) for n_rounds in (1, 3)][-1]
    baseline = fit_booster(training, LOW_CARDINALITY_REGRESSOR, boosting)
    assert collect_predictions(resumed, training) == pytest.approx(
        collect_predictions(baseline, training)
    )


def test_training_on_aggregated_rows_matches_spark_gbt(training):
    vectors_df = training.vectors(LOW_CARDINALITY_REGRESSOR).coalesce(1)
    boosting = replace(BOOSTING, max_rounds=3, feature_fraction=1, min_leaf_rows=150)
    baseline_gbt = GBTRegressor(
        featuresCol=VECTOR_COL,
        labelCol="target",
        maxIter=3,
        maxDepth=3,
        maxBins=256,
        stepSize=0.5,
        minInstancesPerNode=150,
    )
    scored_df = fit_booster(
        training, LOW_CARDINALITY_REGRESSOR, boosting
    ).with_prediction(vectors_df, "on_cells")
    comparison_df = baseline_gbt.fit(vectors_df).transform(scored_df)
    assert comparison_df.selectExpr("max(abs(prediction - on_cells))").first()[0] < 1e-9


@pytest.mark.parametrize("task", [CLASSIFIER, LOW_CARDINALITY_REGRESSOR])
def test_early_stopping_matches_exact_curve_and_trains_each_tree_once(
    spark, training, monkeypatch, caplog, task
):
    tree_counts = []
    boosting = replace(BOOSTING, max_rounds=UNLIMITED_ROUNDS, patience=3)

    def fit_and_count_trees(learner, df, seed, original_fit=Learner.fit):
        model = original_fit(learner, df, seed)
        n_dummy_features = model.numFeatures() - len(task.features)
        tree_counts.append(model.getNumTrees() - n_dummy_features)
        return model

    monkeypatch.setattr(Learner, "fit", fit_and_count_trees)
    monkeypatch.delattr(auc_bounds, "roc_auc")
    with caplog.at_level(logging.INFO, "nextstop"):
        untraced, traced = run_concurrently(
            spark,
            lambda: cross_validate(training, task, boosting),
            lambda: cross_validate(training, task, boosting, trace=True),
        )
    assert (
        sum(tree_counts)
        == 2 * sum(fit.stop.last_round for fit in untraced.fits)
        > 4 * 4
    )
    assert "train 0." in caplog.text and "None" not in caplog.text

    stops = sorted(untraced.stops().collect())
    for fold, (fit, traced_fit) in enumerate(zip(untraced.fits, traced.fits)):
        best_round, last_round = best_iteration(
            traced_fit.curve.valid, task.is_classifier, boosting.patience
        )
        assert (
            fit.stop == (best_round, best_round + 3)
            and untraced.model.boosters[fold].n_rounds == best_round
        )
        metrics = [
            traced_fit.curve.valid[round_no - 1]
            for round_no in (1, best_round, last_round)
        ]
        assert stops[fold] == pytest.approx(
            (fold, 250, best_round, last_round, *metrics)
        )
        assert fit.progress[-1].train_metric == pytest.approx(
            traced_fit.curve.train[-1], abs=0.002
        )
    with pytest.raises(ValueError, match="trace"):
        untraced.learning_curve()


def test_training_stops_early_after_perfect_fit(training):
    noiseless_set = replace(
        training, rows=training.rows.withColumn("target", col("_bin_1") * 1e9)
    )
    boosting = replace(BOOSTING, max_rounds=UNLIMITED_ROUNDS, patience=2, max_leaves=64)
    cv_result = cross_validate(noiseless_set, REGRESSOR.without(["a", "c"]), boosting)
    assert [len(fit.grown.trees[-1].nodes) for fit in cv_result.fits] == [1, 1]
