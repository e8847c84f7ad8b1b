"""Predict which of a wave's candidate actions the courier performs next."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, struct, when

from nextstop.functions.actions import is_test, is_train
from nextstop.models.ensemble import Ensemble
from nextstop.models.inputs import TrainingSet
from nextstop.models.settings import NEXT_ACTION, Boosting, Task
from nextstop.models.validation import CrossValidationResult, cross_validate
from nextstop.operators.folds import shuffle_key
from nextstop.operators.joins import union_tables
from nextstop.operators.ranking import best_per_wave, prefer_highest, rank_in_wave
from nextstop.schemas import CANDIDATE_KEY, WAVE_KEY
from nextstop.sources.scratch import materialize


@dataclass(frozen=True)
class NextActions:
    """The selected action per wave, the out-of-fold top-1 `accuracy`, and the fitted model.

    In `choices`, `best_line_id` is the highest-scoring candidate. `next_line_id` and `id` identify
    the true next action in a train wave, and the highest-scoring candidate in a test wave.
    """

    choices: DataFrame
    accuracy: float
    model: Ensemble


def classifier_training_set(
    features_df: DataFrame, boosting: Boosting = Boosting(), task: Task = NEXT_ACTION
) -> TrainingSet:
    """Build a training set from a materialized feature table's train rows, with folds by wave."""
    return TrainingSet.folded(features_df, is_train(), task, boosting)


def validate_classifier(
    features_df: DataFrame, boosting: Boosting = Boosting(), task: Task = NEXT_ACTION
) -> CrossValidationResult:
    """Cross-validate the classifier on a materialized feature table."""
    return cross_validate(
        classifier_training_set(features_df, boosting, task), task, boosting
    )


def out_of_fold_scores(cv_result: CrossValidationResult) -> DataFrame:
    """Return one row per train candidate, with `target`, `fold` and its maximum `score`."""
    per_candidate = cv_result.out_of_fold().groupBy(*CANDIDATE_KEY, "target", "fold")
    return per_candidate.agg(F.max("prediction").alias("score"))


def score_candidates(
    model: Ensemble, features_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per candidate, with the `score` and member scores of its best feature row.

    `passthrough_cols` lists additional columns to return; they must be constant within a candidate.
    """
    scores = struct(col("prediction").alias("score"), *model.member_columns)
    best_df = (
        model.predict(features_df)
        .groupBy(*CANDIDATE_KEY, *passthrough_cols)
        .agg(F.max(scores).alias("scores"))
    )
    return best_df.select(*CANDIDATE_KEY, *passthrough_cols, "scores.*")


def predict_next_action(
    features_df: DataFrame, boosting: Boosting = Boosting(), task: Task = NEXT_ACTION
) -> NextActions:
    """Select one action per wave from a materialized feature table with an `id` column."""
    cv_result = validate_classifier(features_df, boosting, task)
    prediction_dfs = [
        cv_result.out_of_fold(),
        cv_result.model.predict(features_df.filter(is_test())),
    ]
    scored_df = (
        union_tables(*prediction_dfs)
        .groupBy("id", *CANDIDATE_KEY, "target")
        .agg(F.max("prediction").alias("score"))
    )
    # A train wave's first candidate is the true next action, so break train ties randomly to avoid
    # leaking the label.
    sort_keys = [
        *prefer_highest(col("score")),
        when(is_train(), shuffle_key(boosting.seed)),
    ]
    ground_truth = F.max(when(col("target") == 1, struct("id", "line_id"))).alias(
        "truth"
    )
    choices_df = materialize(
        best_per_wave(scored_df, sort_keys, ground_truth).select(
            *WAVE_KEY,
            "n_candidates",
            col("line_id").alias("best_line_id"),
            "score",
            coalesce("truth.line_id", "line_id").alias("next_line_id"),
            coalesce("truth.id", "id").alias("id"),
        )
    )
    is_correct = col("best_line_id") == col("next_line_id")
    accuracy = (
        choices_df.filter(is_train()).agg(avg(is_correct.cast("double"))).first()[0]
    )
    return NextActions(choices_df, accuracy, cv_result.model)


def train_and_save(
    features_df: DataFrame,
    path: str,
    boosting: Boosting = Boosting(),
    task: Task = NEXT_ACTION,
    use_cross_validation: bool = False,
) -> Ensemble:
    """Fit a classifier and its vocabulary on the train rows only, and save both.

    By default, this fits a single model for all rounds. With `use_cross_validation`, it saves the
    fold models instead, each early-stopped at its best round.
    """
    train_df = features_df.filter(is_train())
    if use_cross_validation:
        model = validate_classifier(train_df, boosting, task).model
    else:
        model = Ensemble.fit(train_df, task, boosting)
    model.save(path)
    return model


def score_with_saved(
    spark: SparkSession, path: str, features_df: DataFrame
) -> DataFrame:
    """Score candidates with a saved classifier, and add their rank per wave as `wave_rank`."""
    scored_df = score_candidates(Ensemble.load(spark, path), features_df).select(
        *CANDIDATE_KEY, "score"
    )
    return rank_in_wave(scored_df, prefer_highest(col("score")))
