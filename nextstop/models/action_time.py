"""Regression models that predict the time of the next action.

The baseline model predicts the epoch timestamp directly from the courier and the action type. It
applies to every wave, but has no reference time. The relative model predicts the seconds since the
last known action from all joined features, and is far more accurate when that action has a
timestamp. Otherwise, a fallback model predicts the wave's time of day from the baseline features.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    unix_date,
    when,
)

from nextstop.functions.actions import is_test, has_valid_time, is_train
from nextstop.functions.days import SECONDS_PER_DAY, parse_day
from nextstop.models.ensemble import Ensemble
from nextstop.models.inputs import TrainingSet
from nextstop.models.settings import (
    ACTION_TIME,
    SECONDS_TO_ACTION,
    TIME_OF_DAY,
    Boosting,
    Task,
)
from nextstop.models.validation import CrossValidationResult, cross_validate
from nextstop.operators.encoding import Vocabulary
from nextstop.operators.joins import lookup_join
from nextstop.operators.metrics import mean_abs_error
from nextstop.schemas import CANDIDATE_KEY
from nextstop.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ActionTimePredictions:
    """Rows with predicted times, the pooled out-of-fold `mae` in seconds, and the model."""

    rows: DataFrame
    mae: float
    model: Ensemble


def build_time_training_set(
    next_actions: DataFrame,
    boosting: Boosting = Boosting(),
    task: Task = ACTION_TIME,
    folds: DataFrame | None = None,
) -> TrainingSet:
    """Build a training set from the training rows that have a valid timestamp.

    `next_actions` must be materialized and contain one next action per wave.
    """
    is_labelled = is_train() & has_valid_time() & isnotnull(task.label)
    return TrainingSet.folded(
        next_actions, is_labelled, task, boosting, folds, keep=["action_type"]
    )


def predict_out_of_fold_times(
    next_actions: DataFrame,
    boosting: Boosting = Boosting(),
    task: Task = ACTION_TIME,
    folds: DataFrame | None = None,
) -> ActionTimePredictions:
    """Return labelled training rows with `fold` and the baseline's out-of-fold `predicted_time`."""
    cv_result = cross_validate(
        build_time_training_set(next_actions, boosting, task, folds), task, boosting
    )
    oof_df = materialize(
        cv_result.out_of_fold().withColumnRenamed("prediction", "predicted_time")
    )
    mae = _compute_pooled_mae(oof_df, task.label, "predicted_time")
    return ActionTimePredictions(oof_df, mae, cv_result.model)


def predict_action_time(
    next_actions: DataFrame, boosting: Boosting = Boosting(), task: Task = ACTION_TIME
) -> ActionTimePredictions:
    """Return the test rows with `expect_time` set to the baseline fold models' mean prediction."""
    oof_result = predict_out_of_fold_times(next_actions, boosting, task)
    predictions = oof_result.model.predict(next_actions.filter(is_test()))
    result_df = predictions.withColumn("expect_time", col("prediction")).select(
        *next_actions.columns
    )
    return ActionTimePredictions(result_df, oof_result.mae, oof_result.model)


def predict_time_of_day(
    next_actions: DataFrame, boosting: Boosting = Boosting(), task: Task = TIME_OF_DAY
) -> ActionTimePredictions:
    """Return the test rows with `expect_time` set to a predicted time within their `file_date`."""
    midnight = unix_date(parse_day(col("file_date"))).cast("long") * SECONDS_PER_DAY
    labelled_df = next_actions.withColumn(task.label, col("expect_time") - midnight)
    predictions = predict_action_time(labelled_df, boosting, task)
    second_of_day = least(greatest("expect_time", lit(0)), lit(SECONDS_PER_DAY - 1))
    result_df = predictions.rows.withColumn(
        "expect_time", midnight + second_of_day
    ).drop(task.label)
    return ActionTimePredictions(result_df, predictions.mae, predictions.model)


def with_gap_label(features: DataFrame) -> DataFrame:
    """Add `gap_seconds` for true next actions that follow a timestamped action; null otherwise."""
    has_valid_gap = expr("target = 1 AND last_time > 0 AND expect_time >= last_time")
    return features.withColumn(
        "gap_seconds", when(has_valid_gap, expr("expect_time - last_time"))
    )


def gap_labelled(features: DataFrame) -> DataFrame:
    """Return the rows with a `gap_seconds` label, which the relative model can train on."""
    return with_gap_label(features).filter(isnotnull("gap_seconds"))


def cross_validate_relative_model(
    features: DataFrame,
    boosting: Boosting = Boosting(),
    task: Task = SECONDS_TO_ACTION,
    vocabulary: Vocabulary | None = None,
) -> CrossValidationResult:
    """Cross-validate the relative model on a materialized feature table."""
    df = with_gap_label(features)
    is_labelled = isnotnull("gap_seconds")
    training_set = TrainingSet.folded(
        df, is_labelled, task, boosting, vocabulary=vocabulary, keep=["last_time"]
    )
    return cross_validate(training_set, task, boosting)


def average_seconds_per_candidate(
    predictions: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each candidate's mean `prediction`, clipped at zero, as `predicted_seconds`."""
    mean_seconds = greatest(avg("prediction"), lit(0.0))
    return predictions.groupBy(*CANDIDATE_KEY, *extra_cols).agg(
        mean_seconds.alias("predicted_seconds")
    )


def out_of_fold_seconds(
    features: DataFrame, boosting: Boosting = Boosting(), task: Task = SECONDS_TO_ACTION
) -> ActionTimePredictions:
    """Return each true next action with `gap_seconds` and its out-of-fold `predicted_seconds`."""
    cv_result = cross_validate_relative_model(features, boosting, task)
    extra_cols = ["last_time", "gap_seconds", "fold"]
    oof_df = materialize(
        average_seconds_per_candidate(cv_result.out_of_fold(), extra_cols)
    )
    mae = _compute_pooled_mae(oof_df, "gap_seconds", "predicted_seconds")
    return ActionTimePredictions(oof_df, mae, cv_result.model)


def seconds_error(model: Ensemble, features: DataFrame) -> float | None:
    """Return a relative model's MAE on the labelled rows, or None if there are none."""
    predictions = average_seconds_per_candidate(
        model.predict(gap_labelled(features)), ["gap_seconds"]
    )
    return _compute_pooled_mae(predictions, "gap_seconds", "predicted_seconds")


def predict_relative_times(
    model: Ensemble, candidates: DataFrame, features: DataFrame
) -> DataFrame:
    """Add `predicted_time` to the selected candidates; null if the last action has no timestamp."""
    timestamped_df = features.filter("last_time > 0")
    candidate_features = lookup_join(
        candidates.select(*CANDIDATE_KEY), timestamped_df, CANDIDATE_KEY, "inner"
    )
    seconds_df = average_seconds_per_candidate(
        model.predict(candidate_features), ["last_time"]
    )
    predicted_time = (col("last_time") + col("predicted_seconds")).alias(
        "predicted_time"
    )
    return lookup_join(
        candidates, seconds_df.select(*CANDIDATE_KEY, predicted_time), CANDIDATE_KEY
    )


def prefer_relative_times(
    fallback: ActionTimePredictions,
    relative: ActionTimePredictions,
    features: DataFrame,
) -> ActionTimePredictions:
    """Override `predict_time_of_day` results with the cross-validated relative model, if it applies.

    `timed_by` identifies the model used for each row, and the `mae` column is that model's error.
    """
    predictions = predict_relative_times(
        relative.model, fallback.rows, features.filter(is_test())
    )
    has_relative_time = isnotnull("predicted_time")
    columns = {
        "expect_time": coalesce("predicted_time", "expect_time"),
        "timed_by": when(has_relative_time, "last_action").otherwise("time_of_day"),
        "mae": when(has_relative_time, relative.mae).otherwise(fallback.mae),
    }
    result_df = predictions.withColumns(columns).drop("predicted_time")
    return ActionTimePredictions(result_df, relative.mae, relative.model)


def _compute_pooled_mae(
    df: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    mae = df.agg(mean_abs_error(col(label_col), col(prediction_col))).first()[0]
    log.info("held-out mean absolute error of %s: %s seconds", label_col, mae)
    return mae
