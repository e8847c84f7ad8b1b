"""Tests that packed training matches MLlib's trees and learning curves with fewer Spark jobs."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from nextstop.models import curves, growth, histograms, packed
from nextstop.models.boosting import Booster
from nextstop.models.growth import fit_booster
from nextstop.models.inputs import TrainingSet
from nextstop.models.settings import UNLIMITED_ROUNDS, Boosting, Task
from nextstop.models.validation import cross_validate
from nextstop.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    counted_jobs,
    get_query_plan,
    list_scratch_entries,
)

BOOSTING = Boosting(
    max_rounds=4, max_leaves=8, n_folds=2, feature_fraction=0.6, learning_rate=0.5
)
CLASSIFIER = Task("target", True, ("a", "b", "c"))
REGRESSOR = replace(CLASSIFIER, is_classifier=False)
LOW_CARDINALITY_REGRESSOR = REGRESSOR.without(["c"])


def create_training_set(spark, n_rows):
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS line_id",
        "'train' AS dataset",
        "'20240201' AS file_date",
        "id DIV 3 AS courier_id",
        "0L AS wave_index",
        "rand(1) AS a",
        "nullif(id % 7, 0) AS b",
        "randn(2) AS c",
    )
    label = expr("double(a + coalesce(b, 9) / 9 + abs(c) / 2 + 3 * rand(3) > 3)")
    labelled_df = materialize(df.withColumn("target", label))
    return TrainingSet.folded(labelled_df, lit(True), CLASSIFIER, BOOSTING)


@pytest.fixture(scope="module")
def training(spark):
    return create_training_set(spark, 1500)


def force_packing(monkeypatch, partition_rows):
    monkeypatch.setattr(growth, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(packed, "PARTITION_ROWS", partition_rows)
    monkeypatch.setattr(packed, "MAX_PARTITION_ROWS", partition_rows)
    monkeypatch.setattr(packed, "UPDATES_PER_STORE", 2)
    monkeypatch.setattr(curves, "SCORES_PER_PASS", 800)


def nodes(booster):
    return [
        (i, *node)
        for i, tree in enumerate(booster.trees)
        for node in add_row_numbers(tree.nodes)
    ]


def add_row_numbers(rows):
    return [(i, *row) for i, row in enumerate(rows)]


@pytest.mark.parametrize("task", [CLASSIFIER, REGRESSOR, LOW_CARDINALITY_REGRESSOR])
def test_packed_training_matches_mllib_on_single_and_multiple_partitions(
    spark, training, monkeypatch, task
):
    expected = cross_validate(training, task, BOOSTING, trace=True)
    files = list_scratch_entries(spark)
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    for partition_rows in (1500, 250):
        force_packing(monkeypatch, partition_rows)
        actual = cross_validate(training, task, BOOSTING, trace=True)
        assert_same_rows(nodes(actual.fits[0].grown), nodes(expected.fits[0].grown))
        assert_same_rows(
            actual.learning_curve().collect(), expected.learning_curve().collect()
        )
        assert_same_rows(
            actual.out_of_fold().collect(), expected.out_of_fold().collect()
        )
    assert actual.model.gain_importance() == pytest.approx(
        expected.model.gain_importance()
    )
    assert list_scratch_entries(spark) <= files
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_executor_side_histogram_aggregation_produces_same_saved_model(
    training, monkeypatch, tmp_path
):
    boosting = replace(BOOSTING, max_rounds=2)
    expected = fit_booster(training, CLASSIFIER, boosting)
    force_packing(monkeypatch, 200)
    monkeypatch.setattr(histograms, "MAX_COLLECTED_HISTOGRAMS", 2)
    fit_booster(training, CLASSIFIER, boosting).save(str(tmp_path / "model"))
    assert_same_rows(
        nodes(Booster.load(str(tmp_path / "model"), CLASSIFIER)), nodes(expected)
    )


@pytest.mark.parametrize("task", [CLASSIFIER, REGRESSOR])
def test_vectorized_scoring_of_large_model_matches_mllib(
    training, monkeypatch, capsys, task
):
    force_packing(monkeypatch, 1500)
    booster = fit_booster(
        training, task, replace(BOOSTING, max_rounds=20, max_leaves=64)
    )
    scored_df = booster.with_prediction(training.vectors(task), "ours")
    assert "ArrowEvalPython" in get_query_plan(scored_df, capsys)
    rows = (
        booster.with_mllib_prediction(scored_df, "native")
        .select("ours", "native")
        .collect()
    )
    assert [row.ours for row in rows] == pytest.approx(
        [row.native for row in rows], abs=1e-12
    )


def test_training_on_large_input_uses_fewer_jobs_than_trees(spark):
    training_set = create_training_set(spark, 130_000)
    with counted_jobs(spark) as n_jobs:
        cv = cross_validate(
            training_set, CLASSIFIER, replace(BOOSTING, max_rounds=40), trace=True
        )
    assert n_jobs() < sum(fit.grown.n_rounds for fit in cv.fits) == 80
    assert sum(fit.grown.trees[-1].nodes[0].n_rows for fit in cv.fits) == 130_000


@pytest.mark.parametrize("task", [CLASSIFIER, LOW_CARDINALITY_REGRESSOR])
def test_switching_to_packed_rows_mid_training_preserves_early_stopping(
    training, monkeypatch, task
):
    boosting = replace(
        BOOSTING, max_rounds=UNLIMITED_ROUNDS, patience=2, learning_rate=0.3
    )
    expected = cross_validate(training, task, boosting)
    assert max(fit.stop.last_round for fit in expected.fits) > 3
    monkeypatch.setattr(growth, "MAX_UNPACKED_ROUNDS", 3)
    actual = cross_validate(training, task, boosting)
    assert_same_rows(actual.stops().collect(), expected.stops().collect())
    assert_same_rows(actual.out_of_fold().collect(), expected.out_of_fold().collect())


@pytest.mark.parametrize("label", ["NULL", "2"])
def test_classifier_rejects_non_binary_labels(training, monkeypatch, label):
    force_packing(monkeypatch, 1500)
    invalid_df = training.rows.withColumn(
        "target", expr(f"if(line_id = 7, {label}, target)")
    )
    with pytest.raises(Exception, match="labels must"):
        fit_booster(replace(training, rows=invalid_df), CLASSIFIER, BOOSTING)
