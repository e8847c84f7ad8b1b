"""Tests for model truncation, persistence and inference on the edge-case tables."""

from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, when

from nextstop.models.action_time import out_of_fold_seconds
from nextstop.models.ensemble import Ensemble
from nextstop.models.growth import fit_booster
from nextstop.models.next_action import (
    classifier_training_set,
    score_candidates,
    train_and_save,
)
from nextstop.models.settings import NEXT_ACTION, Boosting
from nextstop.models.validation import cross_validate
from nextstop.operators.features import join_lookups
from nextstop.operators.ranking import best_per_wave, prefer_highest
from nextstop.operators.samples import pending_candidates
from nextstop.plans.forecast import stage_validation
from nextstop.queries.common import feature_table
from nextstop.routing import learned
from nextstop.routing.batches import MAX_WAVE_SIZE_SETTING
from nextstop.routing.learned import RouteModels, predict_routes
from nextstop.schemas import DAY_WAVE_KEY
from nextstop.session import create_local_df
from nextstop.sources.inputs import Inputs
from nextstop.streaming.replay import replay
from nextstop.streaming.scoring import LiveForecast
from tests.support import assert_same_rows, configured, counted_jobs, group_rows

FAST_BOOSTING = Boosting(max_rounds=3, n_folds=2, min_leaf_rows=2)


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return feature_table(spark, odd_dir)


@pytest.fixture(scope="module")
def training(features):
    return classifier_training_set(features, FAST_BOOSTING)


@pytest.fixture(scope="module")
def booster(training):
    return fit_booster(training, NEXT_ACTION, FAST_BOOSTING)


@pytest.fixture(scope="module")
def models(features):
    return RouteModels.train(features, FAST_BOOSTING)


@pytest.fixture(scope="module")
def best_candidates(models, features):
    scored_df = score_candidates(models.classifier, features.filter("dataset = 'test'"))
    return (
        best_per_wave(scored_df, prefer_highest(col("score")))
        .select("line_id", "score")
        .collect()
    )


@pytest.mark.parametrize("n_trees", [2, 3])
def test_truncated_model_matches_model_trained_with_same_tree_count(
    booster, training, n_trees
):
    reference = fit_booster(
        training, NEXT_ACTION, replace(FAST_BOOSTING, max_rounds=n_trees)
    ).model
    df = booster.cut(n_trees).with_prediction(training.vectors(NEXT_ACTION), "cut")
    df = booster.with_staged_margins(df, "margins", lit(0.0))
    mllib_cols = [
        vector_to_array(col(name))[1] for name in ("_probabilities", "_margins")
    ]
    booster_cols = ["cut", get("margins", n_trees)]
    for row in reference.transform(df).select(*booster_cols, *mllib_cols).collect():
        assert row[:2] == pytest.approx(row[2:], abs=1e-12)


def test_split_counts_sum_to_internal_node_count(booster):
    n_internal_nodes = (booster.model.totalNumNodes - booster.n_rounds) // 2
    assert sum(booster.split_counts().values()) == n_internal_nodes > 0


def test_gain_importances_cover_all_inputs_and_sum_to_one(models):
    gains = models.timer.gain_importance()
    assert set(gains) == set(models.timer.task.input_names)
    assert sum(gains.values()) == pytest.approx(1)


def test_out_of_fold_predictions_do_not_depend_on_held_out_labels(training):
    flipped_df = training.rows.withColumn(
        "target", expr("if(fold = 0, 1 - target, target)")
    )
    original_predictions, flipped_predictions = (
        cross_validate(
            replace(training, rows=df),
            NEXT_ACTION,
            replace(FAST_BOOSTING, max_rounds=1),
        )
        .out_of_fold()
        .filter("fold = 0")
        .select("line_id", "prediction")
        for df in (training.rows, flipped_df)
    )
    assert_same_rows(original_predictions.collect(), flipped_predictions.collect())


def test_training_set_contains_only_keys_label_and_bin_indices(training):
    non_bin_cols = set(training.rows.columns) - set(
        training.bins.columns(NEXT_ACTION.features)
    )
    assert non_bin_cols == {"line_id", "dataset", *DAY_WAVE_KEY, "fold", "target"}


def test_stage_validation_writes_pooled_mae(features, stage):
    rows = stage_validation(
        stage, out_of_fold_seconds(features, FAST_BOOSTING)
    ).collect()
    mae = fmean(abs(row.gap_seconds - row.predicted_seconds) for row in rows)
    report = stage.read("errors/gap_seconds").collect()
    assert_same_rows(report, [("gap_seconds", len(rows), mae)])


def test_ensemble_save_and_load_preserves_predictions(
    spark, models, features, tmp_path
):
    models.timer.save(str(tmp_path / "model"))
    loaded = Ensemble.load(spark, str(tmp_path / "model"))
    df = features.withColumn("aoi_id", lit("never seen"))
    predictions = loaded.predict(df).dropna(subset="prediction").collect()
    assert len(predictions) == features.count()
    assert_same_rows(predictions, models.timer.predict(df).collect())
    with pytest.raises(ValueError, match="leg_distance"):
        loaded.predict(features.drop("leg_distance"))
    with pytest.raises(FileNotFoundError):
        Ensemble.load(spark, str(tmp_path))


def test_saved_vocabulary_excludes_test_set_categories(features, tmp_path):
    tagged_df = features.withColumn("aoi_id", col("dataset"))
    entries = train_and_save(
        tagged_df, str(tmp_path / "model"), FAST_BOOSTING
    ).vocabulary.entries
    assert [row.category for row in entries.filter("feature = 'aoi_id'").collect()] == [
        "train"
    ]


def test_training_without_labels_raises_value_error(features):
    with pytest.raises(ValueError, match="no labelled rows"):
        classifier_training_set(features.filter("dataset = 'test'"))


@pytest.mark.parametrize("n_rows", [2_000, 60_000])
def test_tree_size_is_independent_of_row_count(training, n_rows):
    range_df = training.rows.sparkSession.range(n_rows)
    df = range_df.selectExpr(f"int(id * 250 / {n_rows}) + 1 AS _bin_0", "id AS target")
    task = replace(NEXT_ACTION, is_classifier=False, features=("courier_id",))
    [tree] = fit_booster(replace(training, rows=df), task, Boosting(max_rounds=1)).trees
    assert len(tree.leaf_values) == 64


def test_each_route_step_is_top_candidate_on_recomputed_features(
    spark, odd_dir, models, monkeypatch
):
    monkeypatch.setattr(learned, "STEPS_PER_REWRITE", 4)
    inputs = Inputs(spark, odd_dir)
    steps = (
        predict_routes(inputs.actions, inputs.lookups, models)
        .orderBy("step_no")
        .collect()
    )
    pending_df = pending_candidates(inputs.actions)
    pending_df = pending_df.withColumn("last_time", expr("double(last_time)"))
    lines_by_id = {row.line_id: row.asDict() for row in pending_df.collect()}
    assert sorted(step.line_id for step in steps) == sorted(lines_by_id)

    candidate_rows = []
    for route in group_rows(steps, *DAY_WAVE_KEY).values():
        state = {}
        for i, step in enumerate(route):
            remaining = [{**lines_by_id[stop.line_id], **state} for stop in route[i:]]
            candidate_rows += [(*line.values(), step.line_id) for line in remaining]
            state = {
                f"last_{name}": remaining[0][name]
                for name in ("tracking_id", "action_type")
            }
            state["last_time"] = step.predicted_time
    df = create_local_df(
        spark, candidate_rows, f"{pending_df.schema.toDDL()}, chosen bigint"
    )
    scored_df = models.classifier.predict(join_lookups(df, inputs.lookups))
    predictions_df = models.timer.predict(
        scored_df.withColumnRenamed("prediction", "score")
    )
    candidates_by_step = group_rows(predictions_df.collect(), "chosen")
    for step in steps:
        best = min(
            candidates_by_step[step.line_id,], key=lambda row: (-row.score, row.line_id)
        )
        matches = [
            row
            for row in candidates_by_step[step.line_id,]
            if row.line_id == best.line_id
        ]
        seconds = max(0, fmean(row.prediction for row in matches))
        arrival = best.last_time + seconds if (best.last_time or 0) > 0 else None
        distance = min({row.leg_distance for row in matches} - {None}, default=None)
        expected = best.line_id, best.score, distance, arrival
        assert_same_rows([(step.line_id, *step[-3:])], [expected])


def test_only_oversized_waves_trigger_per_step_spark_jobs(
    spark, odd_dir, models, monkeypatch
):
    monkeypatch.setattr(learned, "STEPS_PER_REWRITE", 4)
    inputs = Inputs(spark, odd_dir)
    with counted_jobs(spark) as n_jobs:
        in_task_steps = predict_routes(inputs.actions, inputs.lookups, models).collect()
    with configured(spark, {MAX_WAVE_SIZE_SETTING: 20}), counted_jobs(
        spark
    ) as n_join_jobs:
        join_steps = predict_routes(inputs.actions, inputs.lookups, models).collect()
    assert_same_rows(in_task_steps, join_steps)
    assert n_jobs() < n_join_jobs() - max(step.step_no for step in in_task_steps)


def test_final_streaming_forecasts_match_batch(
    spark, odd_dir, stage, models, best_candidates
):
    inputs = Inputs(spark, odd_dir)
    forecasts_df = replay(
        inputs.actions,
        lambda: LiveForecast(stage, inputs.lookups, lambda: models.classifier),
        when(pmod(F.hash("line_id"), 10) == 0, 1).otherwise(0),
    )
    assert_same_rows(forecasts_df.select("line_id", "score").collect(), best_candidates)
