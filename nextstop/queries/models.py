"""Queries that train, validate and compare the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nextstop.functions.actions import is_test, is_train
from nextstop.functions.days import storage_day_from_string
from nextstop.models import (
    action_time,
    experiments,
    explain,
    lateness,
    next_action,
    replay,
)
from nextstop.models.settings import (
    ACTION_TIME,
    NEXT_ACTION,
    UNLIMITED_ROUNDS,
    Boosting,
)
from nextstop.models.validation import cross_validate
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.ranking import flag_best, prefer_highest
from nextstop.operators.samples import split_waves
from nextstop.plans.forecast import stage_validation
from nextstop.queries.common import feature_table, create_temp_stage
from nextstop.schemas import CANDIDATE_KEY, DAY_WAVE_KEY
from nextstop.session import map_concurrently
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize, scratch_scope


def classifier_oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold score of every train candidate, with folds grouped by wave."""
    validation = next_action.validate_classifier(
        feature_table(spark, data_dir), Boosting.of(spark)
    )
    return next_action.out_of_fold_scores(validation).drop("dataset")


def classifier_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test candidate's five fold scores and their mean, flagging each wave's best."""
    features = feature_table(spark, data_dir)
    model = next_action.validate_classifier(features, Boosting.of(spark)).model
    scored_df = next_action.score_candidates(model, features.filter(is_test()))
    flagged_df = flag_best(scored_df, prefer_highest(col("score")))
    return flagged_df.select(
        "line_id", *DAY_WAVE_KEY, *model.member_columns, "score", "label"
    )


def classifier_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's train and validation AUC per round, and each fold's best round."""
    training_set = next_action.classifier_training_set(feature_table(spark, data_dir))
    validation = cross_validate(
        training_set, NEXT_ACTION, Boosting.of(spark), trace=True
    )
    return validation.learning_curve()


def classifier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by mean split count across folds."""
    validation = next_action.validate_classifier(
        feature_table(spark, data_dir), Boosting.of(spark)
    )
    return validation.model.feature_importance()


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two tree sizes and two learning rates on the same folds."""
    features = feature_table(spark, data_dir)
    return experiments.tune_classifier(features, boosting=Boosting.of(spark))


def feature_source_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each joined table's contribution by training the classifier without it."""
    features = feature_table(spark, data_dir)
    return experiments.feature_source_ablation(features, boosting=Boosting.of(spark))


def feature_addition_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the classifier's gain from deadline slack and pickup-before-delivery features."""
    features = feature_table(spark, data_dir)
    return experiments.feature_addition_trials(features, boosting=Boosting.of(spark))


def later_days_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy on each of the last seven train days, training only on earlier days."""
    features = feature_table(spark, data_dir)
    return experiments.later_days_backtest(features, boosting=Boosting.of(spark))


def cross_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-fold metrics for both models, per fold and overall."""
    features = feature_table(spark, data_dir)
    return experiments.cross_validation_report(features, boosting=Boosting.of(spark))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test candidates with both the reloaded classifier and the in-memory original."""
    stage = create_temp_stage(spark)
    features = feature_table(spark, data_dir)
    test_df = features.filter(is_test())
    model = next_action.train_and_save(
        features, stage.path("model"), Boosting.of(spark)
    )
    ranked_df = next_action.score_with_saved(spark, stage.path("model"), test_df)
    fresh_score = col("score").alias("fresh_score")
    fresh_scores_df = next_action.score_candidates(model, test_df).select(
        *CANDIDATE_KEY, fresh_score
    )
    scores_df = lookup_join(ranked_df, fresh_scores_df, CANDIDATE_KEY).select(
        "line_id", *DAY_WAVE_KEY, "score", "fresh_score", "wave_rank"
    )
    return stage.table("scores", storage_day_from_string(col("file_date"))).overwrite(
        scores_df
    )


def regressor_oof_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time of every true next action out of fold, with folds grouped by wave."""
    predictions = action_time.predict_out_of_fold_times(
        _true_next_actions(spark, data_dir), Boosting.of(spark)
    )
    return stage_validation(create_temp_stage(spark), predictions).select(
        *DAY_WAVE_KEY, "line_id", "action_type", "expect_time", "fold", "predicted_time"
    )


def regressor_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time model's train and validation error per round, and each fold's best round."""
    training_set = action_time.build_time_training_set(
        _true_next_actions(spark, data_dir)
    )
    validation = cross_validate(
        training_set, ACTION_TIME, Boosting.of(spark), trace=True
    )
    return validation.learning_curve()


def predict_seconds_to_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of the seconds from the last known action to the next."""
    predictions = action_time.out_of_fold_seconds(
        feature_table(spark, data_dir), Boosting.of(spark)
    )
    return stage_validation(create_temp_stage(spark), predictions).select(
        *DAY_WAVE_KEY,
        "line_id",
        "last_time",
        "gap_seconds",
        "fold",
        "predicted_seconds",
    )


def train_until_stalled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models with early stopping and report where each fold stops.

    Training stops after 50 rounds without improvement; the round limit is effectively unbounded.
    Each fold's model is saved at its best round.
    """
    boosting = Boosting(max_rounds=UNLIMITED_ROUNDS)
    stage = create_temp_stage(spark)

    @scratch_scope()
    def train_model(model_name: str) -> DataFrame:
        if model_name == "classifier":
            validation = next_action.validate_classifier(
                feature_table(spark, data_dir), boosting
            )
        else:
            training_set = action_time.build_time_training_set(
                _true_next_actions(spark, data_dir), boosting
            )
            validation = cross_validate(training_set, ACTION_TIME, boosting)
        validation.model.save(stage.path(model_name))
        return validation.stops().select(lit(model_name).alias("model"), "*")

    return union_tables(
        *map_concurrently(spark, train_model, ["classifier", "regressor"])
    )


def explain_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each open wave's top score into Shapley values for the twelve features."""
    model_path = create_temp_stage(spark).path("model")
    features = feature_table(spark, data_dir)
    with scratch_scope():
        next_action.train_and_save(features, model_path, Boosting.of(spark))
    return explain.explain_with_saved_model(
        spark, model_path, features.filter(is_test())
    )


def replay_finished_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every finished wave, making an out-of-fold forecast after each action.

    Accuracy and the random baseline by remaining candidate count are staged as `replay_accuracy`.
    """
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    with scratch_scope():
        features = feature_table(spark, data_dir)
        validation = next_action.validate_classifier(features, Boosting.of(spark))
        forecasts = replay.replay_waves(inputs.actions, inputs.lookups, validation)
        replayed_df = stage.overwrite("replayed_forecasts", forecasts)
    stage.overwrite("replay_accuracy", replay.accuracy_by_candidates_left(replayed_df))
    return replayed_df


def predict_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pending delivery's risk of being late, training on the finished waves.

    Risks for open waves are staged by day, with the out-of-fold ROC AUC in the table metadata.
    """
    inputs = Inputs(spark, data_dir)
    risks = lateness.predict_late_deliveries(
        inputs.actions, inputs.lookups, Boosting.of(spark)
    )
    table = create_temp_stage(spark).table(
        "late_risks", storage_day_from_string(col("file_date"))
    )
    table.overwrite(risks.rows.filter(is_test()).drop("late", "fold"), auc=risks.auc)
    return risks.rows


def _true_next_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = split_waves(Inputs(spark, data_dir).actions.filter(is_train()))
    return materialize(
        split_df.filter("target = 1").select(
            *CANDIDATE_KEY, "action_type", "expect_time"
        )
    )
