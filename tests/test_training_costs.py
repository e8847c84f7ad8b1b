"""Tests that training and scoring avoid redundant computation."""

import re
from dataclasses import replace

import numpy as np
import pytest

from nextstop.models import histograms, packed
from nextstop.models.boosting import Booster, Learner
from nextstop.models.growth import BoostingTrainer, compute_fit_stats
from nextstop.models.inputs import VECTOR_COL
from nextstop.models.settings import UNLIMITED_ROUNDS
from nextstop.models.validation import cross_validate
from tests.support import assert_same_rows, counted_jobs, get_query_plan
from tests.test_packed import BOOSTING, CLASSIFIER, force_packing, create_training_set


@pytest.fixture(scope="module")
def training(spark):
    return create_training_set(spark, 1500)


@pytest.fixture(scope="module")
def many_trees(training):
    """Cross-validation result with untruncated fold models, large enough to use columnar scoring."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_packing(monkeypatch, 1500)
        cv_result = cross_validate(
            training, CLASSIFIER, replace(BOOSTING, max_rounds=20)
        )
    return replace(
        cv_result,
        model=replace(cv_result.model, boosters=[fit.grown for fit in cv_result.fits]),
    )


def plan_has_vector_conversion(df, capsys):
    return re.search(r"UDF\(|arrayToVector", get_query_plan(df, capsys))


def test_unlimited_rounds_with_high_patience_avoids_job_per_tree_level(
    training, monkeypatch
):
    monkeypatch.delattr(Learner, "fit")
    settings = replace(BOOSTING, max_rounds=UNLIMITED_ROUNDS, patience=50)
    fits = cross_validate(training, CLASSIFIER, settings).fits
    assert [fit.grown.n_rounds - fit.stop.best_round for fit in fits] == [50, 50]


@pytest.mark.parametrize(
    ("n_rows", "n_nodes"), [(60_000, 1), (20_000, 16), (50, 2), (0, 4)]
)
def test_paired_feature_histograms_match_per_feature_histograms(n_rows, n_nodes):
    rng = np.random.default_rng(0)
    bins_per_feature = [256, 9, 1, 200, 16, 16]
    assert list(histograms._pair_features(bins_per_feature, 2000)) == [
        (2, 0),
        (1, 3),
        (5, 4),
    ]
    bins = np.array(
        [rng.integers(0, n_bins, n_rows) for n_bins in bins_per_feature], np.uint8
    )
    node_ids = rng.integers(0, n_nodes, n_rows, np.uint8)
    row_stats = 1 + 1j * rng.normal(size=n_rows)
    expected = np.zeros((len(bins_per_feature), n_nodes, 256), complex)
    for histogram, feature_bins in zip(expected, bins):
        np.add.at(histogram, (node_ids, feature_bins), row_stats)
    actual = np.zeros((len(bins_per_feature), (n_nodes + 1) * 256), complex)[:, 256:]
    histograms._accumulate_rows(actual, n_nodes, node_ids, bins, row_stats)
    np.testing.assert_allclose(
        actual.reshape(expected.shape), expected, rtol=0, atol=1e-9
    )


def test_fold_evaluation_reuses_packed_training_rows(training, monkeypatch):
    force_packing(monkeypatch, 1500)
    settings = replace(
        BOOSTING, max_rounds=UNLIMITED_ROUNDS, patience=2, learning_rate=0.3
    )
    traced_fits = cross_validate(training, CLASSIFIER, settings, trace=True).fits
    calls, original_blocks = [], packed._blocks

    def spy_blocks(df, *args):
        calls.append(df)
        return original_blocks(df, *args)

    monkeypatch.setattr(packed, "_blocks", spy_blocks)
    fits = cross_validate(training, CLASSIFIER, settings).fits
    assert len(calls) == 2 * settings.n_folds
    for actual, expected in zip(fits, traced_fits, strict=True):
        assert_same_rows(actual.progress, expected.progress)


def test_fit_stats_for_all_folds_are_computed_in_one_pass(spark, training):
    folds = [0, 1, None]
    with counted_jobs(spark) as n_jobs:
        fold_stats = compute_fit_stats(training, CLASSIFIER, folds)
        trainers = [
            BoostingTrainer(training, CLASSIFIER, BOOSTING, *args)
            for args in zip(folds, fold_stats)
        ]
    assert n_jobs() <= 2
    rows = training.rows.collect()
    for fold, stats, trainer in zip(folds, fold_stats, trainers, strict=True):
        labels = [row.target for row in rows if row.fold != fold]
        assert (trainer.n_rows, trainer.n_held_out) == (
            len(labels),
            len(rows) - len(labels),
        )
        assert stats.variance == pytest.approx(np.var(labels), rel=1e-12)


def test_held_out_rows_are_scored_without_building_vectors(
    training, many_trees, capsys
):
    scored_df = many_trees.out_of_fold()
    vectors_df = training.vectors(CLASSIFIER)
    expected = []
    assert plan_has_vector_conversion(
        vectors_df, capsys
    ) and not plan_has_vector_conversion(scored_df, capsys)
    for fold, booster in enumerate(many_trees.model.boosters):
        mllib_df = booster.with_mllib_prediction(
            vectors_df.filter(f"fold = {fold}"), "prediction"
        )
        expected += mllib_df.drop(VECTOR_COL).collect()
    assert_same_rows(scored_df.collect(), expected)


def test_ensemble_scores_raw_rows_without_building_vectors(spark, many_trees, capsys):
    model = many_trees.model
    df = spark.range(200).selectExpr(
        "id / 200 AS a", "nullif(id % 7, 0) AS b", "sin(id) AS c"
    )
    scored_df = model.predict(df)
    mllib_df = model.with_vector(df)
    assert plan_has_vector_conversion(
        mllib_df, capsys
    ) and not plan_has_vector_conversion(scored_df, capsys)
    for booster, score_col in zip(model.boosters, model.member_columns):
        mllib_df = booster.with_mllib_prediction(mllib_df, score_col)
    expected_df = mllib_df.drop(VECTOR_COL).selectExpr(
        "*", "(score_0 + score_1) / 2 AS prediction"
    )
    assert scored_df.columns == expected_df.columns
    assert_same_rows(scored_df.collect(), expected_df.collect())


def test_loaded_model_is_not_resaved_before_scoring(many_trees, monkeypatch, tmp_path):
    original = many_trees.model.boosters[0]
    path = str(tmp_path / "model")
    original.save(path)
    monkeypatch.delattr(Booster, "save")
    loaded = Booster.load(path, CLASSIFIER)
    assert loaded.by_columns and loaded.trees == original.trees
