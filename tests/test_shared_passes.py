"""Tests for large-scale training: folds share data passes and fitted trees are used without disk I/O."""

from dataclasses import replace

import numpy as np
import pytest

from nextstop.models import boosting, growth, histograms
from nextstop.models.boosting import Booster
from nextstop.models.growth import BoostingTrainer, fit_booster
from nextstop.models.settings import UNLIMITED_ROUNDS
from nextstop.models.validation import cross_validate
from nextstop.sources.scratch import scratch_scope
from tests.support import assert_same_rows
from tests.test_packed import (
    BOOSTING,
    CLASSIFIER,
    REGRESSOR,
    nodes,
    force_packing,
    create_training_set,
)


@pytest.fixture(scope="module")
def training(spark):
    return create_training_set(spark, 1500)


@pytest.mark.parametrize("task", [CLASSIFIER, REGRESSOR])
def test_folds_share_passes_and_match_independent_early_stopping(
    training, monkeypatch, task
):
    # Make the regressor train on rows rather than aggregated cells, as it would with many features.
    monkeypatch.setattr(growth, "MAX_PARTITION_ROWS", 0)
    three_fold_df = training.rows.withColumn(
        "fold", (training.rows.courier_id % 3).cast("int")
    )
    training = replace(training, rows=three_fold_df)
    settings = replace(
        BOOSTING, max_rounds=UNLIMITED_ROUNDS, patience=2, learning_rate=0.3, n_folds=3
    )
    force_packing(monkeypatch, 1500)
    independent_fits = cross_validate(training, task, settings).fits
    partitions_per_pass = []
    original_sum_partitions = histograms._sum_partitions

    def spy_sum_partitions(blocks, histogram_fn):
        partitions_per_pass.append(blocks.getNumPartitions())
        return original_sum_partitions(blocks, histogram_fn)

    monkeypatch.setattr(histograms, "_sum_partitions", spy_sum_partitions)
    force_packing(monkeypatch, 500)
    shared_fits = cross_validate(training, task, settings).fits
    last_rounds = {fit.stop.last_round for fit in independent_fits}
    assert len(last_rounds) > 1 and min(partitions_per_pass) > 1
    assert len(partitions_per_pass) <= max(last_rounds) * settings.depth
    for actual, expected in zip(shared_fits, independent_fits, strict=True):
        assert actual.stop == expected.stop
        assert_same_rows(actual.progress, expected.progress)
        assert_same_rows(nodes(actual.grown), nodes(expected.grown))


def test_sparse_histograms_omit_empty_bins():
    dense = np.zeros((4, 13, 256), complex)
    dense[1, 2, 3], dense[3, 0, 255], dense[3, 12, 0] = 70_000 - 0.25j, 2, 1.5j
    sparse = histograms._compact(dense)
    assert sum(array.nbytes for array in sparse[1:]) < dense.nbytes / 100
    assert np.array_equal(
        histograms._sum_arrays([sparse, histograms._compact(dense / 4)]), 1.25 * dense
    )


@scratch_scope()
def test_packed_rows_are_cached_deserialized(training):
    packed_rows = BoostingTrainer(training, CLASSIFIER, BOOSTING).pack(
        training.rows, 1500, "target"
    )
    assert packed_rows.after([]).getStorageLevel().deserialized


def test_fitted_booster_truncates_and_predicts_without_saving_trees(
    training, monkeypatch, tmp_path
):
    force_packing(monkeypatch, 1500)
    vectors_df = training.vectors(CLASSIFIER)
    with monkeypatch.context() as patch:
        patch.delattr(boosting, "write_trees")
        patch.delattr(boosting, "read_trees")
        booster = fit_booster(
            training, CLASSIFIER, replace(BOOSTING, max_rounds=20)
        ).cut(18)
        scores = dict(
            booster.with_prediction(vectors_df, "p").select("line_id", "p").collect()
        )
    booster.save(str(tmp_path / "model"))
    loaded = Booster.load(str(tmp_path / "model"), CLASSIFIER)
    assert loaded.trees == booster.trees
    assert (
        dict(loaded.with_prediction(vectors_df, "p").select("line_id", "p").collect())
        == scores
    )
