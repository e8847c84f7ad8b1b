"""Compare models, hyperparameters and feature sets on a materialized feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from nextstop.functions.actions import is_train
from nextstop.models.action_time import predict_out_of_fold_times
from nextstop.models.ensemble import Ensemble
from nextstop.models.inputs import TrainingSet
from nextstop.models.next_action import (
    classifier_training_set,
    out_of_fold_scores,
    score_candidates,
)
from nextstop.models.settings import NEXT_ACTION, SLACK_DIFFERENCES, Boosting, Task
from nextstop.models.validation import cross_validate
from nextstop.operators.folds import assign_wave_folds
from nextstop.operators.metrics import (
    mean_abs_error,
    roc_auc,
    top1_accuracy,
    top1_hit,
    ensure_report_rows,
    with_total_group,
)
from nextstop.operators.ranking import with_blocked_flag
from nextstop.operators.samples import distinct_dates
from nextstop.schemas import ALL, CANDIDATE_KEY
from nextstop.session import map_concurrently, create_local_df, run_concurrently
from nextstop.sources.scratch import materialize, scratch_scope

# The features that each joined table contributes.
SOURCE_FEATURES = {
    "distance": ("leg_distance",),
    "order": ("weather_grade", "aoi_id", "promise_deliver_time", "estimate_pick_time"),
    "courier": ("courier_level", "courier_speed"),
}


def cross_validation_report(
    features_df: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Out-of-fold AUC, top-1 accuracy and time error on shared folds, per fold and pooled."""
    spark = features_df.sparkSession
    folds = assign_wave_folds(features_df.filter(is_train()), boosting.n_folds)

    def evaluate_classifier() -> DataFrame:
        training_set = TrainingSet.folded(
            features_df, is_train(), NEXT_ACTION, boosting, folds
        )
        scores_df = materialize(
            out_of_fold_scores(cross_validate(training_set, NEXT_ACTION, boosting))
        )
        return _ranking_metrics(with_total_group(scores_df, "fold"), "fold")

    def evaluate_regressor() -> DataFrame:
        true_next_df = features_df.filter("target = 1").select(
            *CANDIDATE_KEY, "action_type", "expect_time"
        )
        times_df = predict_out_of_fold_times(
            materialize(true_next_df.distinct()), boosting, folds=folds
        ).rows
        mae = mean_abs_error(col("expect_time"), col("predicted_time"))
        per_fold = with_total_group(times_df, "fold").groupBy("fold")
        return per_fold.agg(count("*").alias("n_labels"), mae.alias("mae"))

    ranking_df, timing_df = run_concurrently(
        spark, evaluate_classifier, evaluate_regressor
    )
    report_df = ranking_df.join(timing_df, "fold", "left").select(
        "fold", "n_waves", "n_labels", "auc", "wave_accuracy", "mae"
    )
    return ensure_report_rows(report_df, fold=[*map(str, range(boosting.n_folds)), ALL])


def tune_classifier(
    features_df: DataFrame,
    leaf_counts: Sequence[int] = (16, 64),
    learning_rate_percents: Sequence[int] = (5, 10),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run a cross-validated grid search and flag the best AUC. Ties go to the simpler model."""
    grid = sorted(product(leaf_counts, learning_rate_percents))
    trials = [
        (
            NEXT_ACTION,
            replace(boosting, max_leaves=n_leaves, learning_rate=percent / 100),
        )
        for n_leaves, percent in grid
    ]
    results = _evaluate_trials(classifier_training_set(features_df, boosting), trials)
    aucs = [auc for _, auc, _ in results]
    best_index = aucs.index(max(aucs))
    return create_local_df(
        features_df.sparkSession,
        [(*grid[i], *result, i == best_index) for i, result in enumerate(results)],
        "max_leaves int, learning_rate_percent int, n_waves bigint, auc double, "
        "wave_accuracy double, is_best boolean",
    )


def feature_source_ablation(
    features_df: DataFrame,
    sources: Mapping[str, Sequence[str]] = SOURCE_FEATURES,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Cross-validate the classifier with all features, then without each source's features."""
    tasks = {ALL: NEXT_ACTION}
    tasks.update(
        {
            f"no_{name}": NEXT_ACTION.without(dropped)
            for name, dropped in sources.items()
        }
    )
    return _compare_tasks(
        classifier_training_set(features_df, boosting), tasks, boosting
    )


def feature_addition_trials(
    features_df: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Cross-validate the classifier with inputs that trees cannot derive from the base features.

    `slack` adds the time from the last known action to the order's deadlines, which generalizes
    to later days, unlike epoch seconds. `blocked` adds a flag for deliveries whose pickup is
    still pending.
    """
    tasks = {
        "none": NEXT_ACTION,
        "slack": NEXT_ACTION.extended(differences=SLACK_DIFFERENCES),
        "blocked": NEXT_ACTION.extended(["is_blocked"]),
        "both": NEXT_ACTION.extended(["is_blocked"], SLACK_DIFFERENCES),
    }
    flagged_df = materialize(with_blocked_flag(features_df))
    training_set = classifier_training_set(flagged_df, boosting, tasks["both"])
    return _compare_tasks(training_set, tasks, boosting)


def later_days_backtest(
    features_df: DataFrame, n_days: int = 7, boosting: Boosting = Boosting()
) -> DataFrame:
    """Hold out the last `n_days` training days, fit on the rest and report daily top-1 accuracy."""
    train_df = features_df.filter(is_train())
    days = distinct_dates(train_df)
    if len(days) <= n_days:
        raise ValueError(
            f"holding out {n_days} of {len(days)} days leaves none to learn from"
        )
    is_before_cutoff = col("file_date") < days[-n_days]
    model = Ensemble.fit(train_df.filter(is_before_cutoff), NEXT_ACTION, boosting)
    return holdout_accuracy(model, train_df.filter(~is_before_cutoff), ["file_date"])


def holdout_accuracy(
    model: Ensemble, labelled_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """A classifier's top-1 accuracy on labelled feature rows."""
    return top1_accuracy(
        top1_hit(score_candidates(model, labelled_df, ["target"])), group_cols
    )


def _compare_tasks(
    training_set: TrainingSet, tasks: Mapping[str, Task], boosting: Boosting
) -> DataFrame:
    results = _evaluate_trials(
        training_set, [(task, boosting) for task in tasks.values()]
    )
    return create_local_df(
        training_set.rows.sparkSession,
        [
            (name, len(tasks[name].input_names), *result)
            for name, result in zip(tasks, results)
        ],
        "variant string, n_features int, n_waves bigint, auc double, wave_accuracy double",
    )


def _evaluate_trials(
    training_set: TrainingSet, trials: Sequence[tuple[Task, Boosting]]
) -> list[tuple]:
    """Per trial, its number of waves and its pooled out-of-fold AUC and top-1 accuracy.

    A trial is measured, and its scores are freed, while slower ones are still growing trees.
    """

    @scratch_scope()
    def run_trial(trial_index: int) -> tuple:
        scores_df = out_of_fold_scores(
            cross_validate(training_set, *trials[trial_index])
        )
        scores_df = materialize(scores_df.withColumn("trial", lit(trial_index)))
        [metrics] = _ranking_metrics(scores_df, "trial").collect()
        return metrics[1:]

    return map_concurrently(
        training_set.rows.sparkSession, run_trial, range(len(trials))
    )


def _ranking_metrics(scores_df: DataFrame, group_col: str) -> DataFrame:
    accuracy_df = top1_accuracy(top1_hit(scores_df, [group_col]), [group_col])
    return accuracy_df.join(roc_auc(scores_df, [group_col]), group_col).select(
        group_col, "n_waves", "auc", "wave_accuracy"
    )
