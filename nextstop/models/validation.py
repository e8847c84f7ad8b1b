"""Grouped cross-validation that keeps the fold models and their out-of-fold predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer

from nextstop.models.block_scores import predict_assigned_booster
from nextstop.models.boosting import Booster
from nextstop.models.curves import compute_staged_metrics, round_metrics
from nextstop.models.ensemble import Ensemble
from nextstop.models.growth import (
    MARGIN_COL,
    BoostingTrainer,
    MarginTracker,
    compute_fit_stats,
)
from nextstop.models.histograms import boost_folds
from nextstop.models.inputs import VECTOR_COL, TrainingSet
from nextstop.models.packed import PackedFolds
from nextstop.models.settings import Boosting, Task
from nextstop.models.trees import Tree
from nextstop.operators.auc_bounds import auc_bounds, select_best_by_auc
from nextstop.operators.joins import union_tables
from nextstop.operators.metrics import mean_abs_error, roc_auc
from nextstop.schemas import WAVE_KEY
from nextstop.session import map_concurrently, create_local_df, run_concurrently
from nextstop.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_PROGRESS_LOG_FORMAT = (
    "%s, fold %d, round %d: train %s; best validation in round %d: %s"
)


class MetricCurve(NamedTuple):
    """A fold's exact AUC or MAE for each boosting round that was evaluated."""

    train: list[float | None]
    valid: list[float | None]


class EarlyStoppingResult(NamedTuple):
    best_round: int
    last_round: int


class FoldProgress(NamedTuple):
    """A fold's metrics after a batch of rounds. AUC values may be close approximations."""

    last_round: int
    train_metric: float | None
    best_round: int
    best_valid_metric: float | None


class FoldFit(NamedTuple):
    """A fold's untruncated booster (`grown`), early stopping result and training history."""

    grown: Booster
    stop: EarlyStoppingResult
    curve: MetricCurve
    progress: list[FoldProgress]


def best_iteration(
    curve: Sequence[float | None], higher_is_better: bool, patience: int
) -> EarlyStoppingResult:
    """Find the best and last rounds, stopping after `patience` rounds of no strict improvement."""
    sign = 1 if higher_is_better else -1
    best_round = 1
    for round_no, value in enumerate(curve, 1):
        if value is not None and sign * value > sign * curve[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return EarlyStoppingResult(best_round, round_no)
    return EarlyStoppingResult(best_round, len(curve))


@dataclass(frozen=True)
class CrossValidationResult:
    """The fold models, each truncated at its best boosting round, and their training data."""

    model: Ensemble
    training: TrainingSet
    fits: list[FoldFit]

    def out_of_fold(self) -> DataFrame:
        """Return each training row with the `prediction` of the model that held out its fold."""
        bins = self.training.bins
        input_names = self.model.task.input_names
        if self.model.scores_by_columns:
            boosters = self.model.boosters
            fold = col("fold")
            df = self.training.rows.filter(fold.isin(*range(len(boosters))))
            prediction = predict_assigned_booster(
                boosters, bins.numbers(input_names), fold
            )
            return df.withColumn("prediction", prediction).drop(*bins.columns())
        df = self.training.rows.withColumn(VECTOR_COL, bins.vector(input_names))
        fold_dfs = [
            booster.with_prediction(
                df.filter(f"fold = {fold}"), "prediction", bins.numbers(input_names)
            )
            for fold, booster in enumerate(self.model.ready_boosters)
        ]
        return union_tables(*fold_dfs).drop(VECTOR_COL, *bins.columns())

    def learning_curve(self) -> DataFrame:
        """Return the train and validation AUC or MAE per fold and round. Requires `trace=True`."""
        if not all(fit.curve.train for fit in self.fits):
            raise ValueError("only a validation with trace=True has a learning curve")
        rows = [
            (fold, round_no, train, valid, round_no == fit.stop.best_round)
            for fold, fit in enumerate(self.fits)
            for round_no, (train, valid) in enumerate(zip(*fit.curve), 1)
        ]
        metric = "auc" if self.model.task.is_classifier else "mae"
        schema = f"fold int, round_no int, train_{metric} double, valid_{metric} double, is_best boolean"
        return create_local_df(self.training.rows.sparkSession, rows, schema)

    def stops(self) -> DataFrame:
        """Summarize early stopping for each fold.

        Includes the wave count, the best and last rounds, and the exact validation metric at the
        first, best and last rounds.
        """
        spark = self.training.rows.sparkSession
        waves = self.training.rows.select("fold", *WAVE_KEY).distinct()
        wave_counts = dict(waves.groupBy("fold").count().collect())
        metrics = map_concurrently(spark, self._metrics_at_stop, range(len(self.fits)))
        return create_local_df(
            spark,
            [
                (fold, wave_counts.get(fold, 0), *fit.stop, *metrics[fold])
                for fold, fit in enumerate(self.fits)
            ],
            "fold int, n_waves bigint, best_round int, last_round int, "
            "first_metric double, best_metric double, last_metric double",
        )

    def _held_out(self, fold: int) -> DataFrame:
        return self.training.vectors(self.model.task).filter(col("fold") == fold)

    def _metrics_at_stop(self, fold: int) -> list[float | None]:
        fit, task = self.fits[fold], self.model.task
        rounds = [1, *fit.stop]
        if fit.curve.valid:
            return [fit.curve.valid[round_no - 1] for round_no in rounds]
        valid_df = self._held_out(fold).select(
            VECTOR_COL, col(task.label).alias("target")
        )
        scored_dfs = [
            fit.grown.rounds_after(0, round_no)
            .with_prediction(valid_df, "score")
            .withColumn("no", lit(round_no))
            for round_no in set(rounds)
        ]
        return _exact_metrics(task, union_tables(*scored_dfs), rounds)


def cross_validate(
    training: TrainingSet, task: Task, boosting: Boosting, trace: bool = False
) -> CrossValidationResult:
    """Fit one model per fold with early stopping on AUC or MAE, truncating it at its best round.

    A fold cannot stop early until `patience` rounds after its best round. It therefore trains to
    that point, evaluates the new rounds in one pass, and continues only if one of them improves the
    metric. No trees are built past the stopping round, so a large `max_rounds` adds no cost. With
    `trace`, the exact train and validation metrics are recorded for every round.
    """
    spark = training.rows.sparkSession
    folds = range(boosting.n_folds)
    fit_stats = compute_fit_stats(training, task, folds)
    trainers = [
        BoostingTrainer(training, task, boosting, fold, fit_stats[fold])
        for fold in folds
    ]
    if all(trainer.can_share_rows() for trainer in trainers):
        fits = _fit_folds_jointly(training, trainers, trace)
    else:
        fits = map_concurrently(
            spark, lambda fold: _fit_fold(training, trainers[fold], fold, trace), folds
        )
    boosters = [fit.grown.cut(fit.stop.best_round) for fit in fits]
    return CrossValidationResult(
        Ensemble(task, training.vocabulary, training.bins, boosters), training, fits
    )


@scratch_scope()
def _fit_fold(
    training: TrainingSet, trainer: BoostingTrainer, fold: int, trace: bool
) -> FoldFit:
    task, boosting = trainer.task, trainer.boosting
    label = col(task.label).alias("target")
    is_held_out = (col("fold") == fold).alias("held_out")
    margin_tracker = MarginTracker(
        training.vectors(task).select(VECTOR_COL, label, is_held_out)
    )
    curve, progress, best_round, last_round = MetricCurve([], []), [], 1, 0

    def evaluate_train(scores: _StagedScores, rounds: range) -> float | None:
        if not trace:
            return _approx_metric(task, scores.of([rounds[-1]]))
        curve.train.extend(_exact_metrics(task, scores.of(rounds), rounds))
        return curve.train[-1]

    def evaluate_valid(
        scores: _StagedScores, rounds: range
    ) -> tuple[int, float | None]:
        if task.is_classifier and not trace:
            return select_best_by_auc(scores.of, "no", sorted({best_round, *rounds}))
        curve.valid.extend(_exact_metrics(task, scores.of(rounds), rounds))
        new_best_round, _ = best_iteration(
            curve.valid, task.is_classifier, boosting.patience
        )
        return new_best_round, curve.valid[new_best_round - 1]

    while last_round < (
        eval_round := min(best_round + boosting.patience, boosting.max_rounds)
    ):
        if trainer.is_packed(eval_round):
            return _fit_packed(
                _PackedFit(training, trainer, fold, trace, curve, progress)
            )
        booster, rounds = trainer.grow_to(eval_round), range(
            last_round + 1, eval_round + 1
        )
        df = margin_tracker.after(booster, best_round - 1)
        recent = booster.rounds_after(best_round - 1, eval_round)
        with scratch_scope():
            train_metric, (best_round, best_metric) = run_concurrently(
                df.sparkSession,
                partial(
                    evaluate_train,
                    _StagedScores(df.filter("NOT held_out"), best_round - 1, recent),
                    rounds,
                ),
                partial(
                    evaluate_valid,
                    _StagedScores(df.filter("held_out"), best_round - 1, recent),
                    rounds,
                ),
            )
        last_round = eval_round
        progress.append(FoldProgress(last_round, train_metric, best_round, best_metric))
        log.info(_PROGRESS_LOG_FORMAT, task.label, fold, *progress[-1])
    return FoldFit(
        trainer.booster, EarlyStoppingResult(best_round, last_round), curve, progress
    )


class _PackedFit:
    """Training state for a fold that resumes from `progress` and finishes on packed rows."""

    def __init__(
        self,
        training: TrainingSet,
        trainer: BoostingTrainer,
        fold: int,
        trace: bool,
        curve: MetricCurve,
        progress: list[FoldProgress],
        packed_folds: PackedFolds | None = None,
    ) -> None:
        self.growth = trainer
        self.fold = fold
        self._spark = training.rows.sparkSession
        self.trees: list[Tree] = []
        self._trace = trace
        self._curve = curve
        self._progress = progress
        valid_df, train_df = (
            training.rows.filter(f"fold {op} {fold}") for op in ("=", "!=")
        )
        self._held_out = trainer.pack(valid_df, trainer.n_held_out, trainer.task.label)
        # The rows used for training keep only the latest margins, but tracing needs every round's.
        self._shared = None if trace else packed_folds
        if not self._shared:
            trainer_rows = None if trace else trainer.own_rows()
            self._train = trainer_rows or trainer.pack(
                train_df, trainer.n_rows, trainer.task.label
            )

    @property
    def stop(self) -> EarlyStoppingResult:
        if not self._progress:
            return EarlyStoppingResult(1, 0)
        return EarlyStoppingResult(
            self._progress[-1].best_round, self._progress[-1].last_round
        )

    @property
    def due(self) -> int:
        """The next round to evaluate at, which is the earliest at which the fold can stop."""
        boosting = self.growth.boosting
        return min(self.stop.best_round + boosting.patience, boosting.max_rounds)

    @property
    def goes_on(self) -> bool:
        return self.stop.last_round < self.due

    def judge(self) -> None:
        """Evaluate the newly added rounds. `trees` must already have reached round `due`."""
        task = self.growth.task
        trees = self.trees
        valid_curve = self._curve.valid
        train_metrics, valid_metrics = run_concurrently(
            self._spark,
            self._train_metrics,
            partial(
                round_metrics,
                self._held_out,
                task.is_classifier,
                trees,
                len(valid_curve) + 1,
            ),
        )
        if self._trace:
            self._curve.train.extend(train_metrics)
        valid_curve.extend(valid_metrics)
        best_round, _ = best_iteration(
            valid_curve, task.is_classifier, self.growth.boosting.patience
        )
        self._progress.append(
            FoldProgress(
                len(trees), train_metrics[-1], best_round, valid_curve[best_round - 1]
            )
        )
        log.info(_PROGRESS_LOG_FORMAT, task.label, self.fold, *self._progress[-1])

    def result(self) -> FoldFit:
        return FoldFit(
            self.growth.booster_of(self.trees), self.stop, self._curve, self._progress
        )

    def _train_metrics(self) -> list[float | None]:
        is_classifier = self.growth.task.is_classifier
        if self._shared:
            blocks = self._shared.blocks_of(self.fold)
            new_trees = self.trees[self._shared.n_rounds :]
            return compute_staged_metrics(
                blocks, self.growth.n_rows, is_classifier, new_trees
            )
        first_round = self.stop.last_round + 1 if self._trace else len(self.trees)
        return round_metrics(self._train, is_classifier, self.trees, first_round)


def _fit_packed(fit: _PackedFit) -> FoldFit:
    while fit.goes_on:
        fit.trees = fit.growth.trees_to(fit.due)
        fit.judge()
    return fit.result()


@scratch_scope()
def _fit_folds_jointly(
    training: TrainingSet, trainers: Sequence[BoostingTrainer], trace: bool
) -> list[FoldFit]:
    """Train all folds on one shared copy of the rows, with independent early stopping per fold."""
    spark = training.rows.sparkSession
    task = trainers[0].task
    tree_params = trainers[0].rules
    columns = training.bins.columns(task.input_names)
    df = training.rows.select(*columns, col(task.label).alias("label"), "fold")
    packed_folds = PackedFolds(df, columns, tree_params.n_bins, len(trainers))

    def init_fit(fold: int) -> _PackedFit:
        return _PackedFit(
            training, trainers[fold], fold, trace, MetricCurve([], []), [], packed_folds
        )

    fits = map_concurrently(spark, init_fit, range(len(trainers)))
    while active_fits := [fit for fit in fits if fit.goes_on]:
        eval_round = min(fit.due for fit in active_fits)
        trees_by_fold = boost_folds(
            packed_folds,
            tree_params,
            {fit.fold: fit.trees for fit in active_fits},
            eval_round,
        )
        for fit in active_fits:
            fit.trees = trees_by_fold[fit.fold]
        map_concurrently(
            spark,
            _PackedFit.judge,
            [fit for fit in active_fits if fit.due == eval_round],
        )
    return [fit.result() for fit in fits]


class _StagedScores(NamedTuple):
    """Rows with their margins after `n_before` rounds, plus a booster of the subsequent rounds."""

    rows: DataFrame
    n_before: int
    recent: Booster

    def of(self, rounds: Sequence[int]) -> DataFrame:
        """Return each row's `target` and `score` after each of `rounds`, with the round in `no`."""
        if list(rounds) == [self.n_before + self.recent.n_rounds]:
            predicted_df = self.recent.with_mllib_prediction(self.rows, "step")
            return predicted_df.selectExpr(
                "target", f"{rounds[0]} AS no", f"{MARGIN_COL} + step AS score"
            )
        staged_df = self.recent.with_staged_margins(
            self.rows, "margins", col(MARGIN_COL)
        )
        # An outer explode avoids the empty-array filter, which would score each row a second time.
        scored_df = staged_df.select(
            "target", posexplode_outer("margins").alias("no", "score")
        )
        scored_df = scored_df.withColumn("no", col("no") + self.n_before)
        return scored_df.filter(f"no IN ({', '.join(map(str, rounds))})")


@scratch_scope()
def _exact_metrics(
    task: Task, scored_df: DataFrame, rounds: Sequence[int]
) -> list[float | None]:
    if task.is_classifier:
        metrics_df = roc_auc(scored_df, ["no"]).select("no", "auc")
    else:
        metrics_df = scored_df.groupBy("no").agg(
            mean_abs_error(col("target"), col("score"))
        )
    return list(map(dict(metrics_df.collect()).get, rounds))


def _approx_metric(task: Task, scored_df: DataFrame) -> float | None:
    """Compute one round's approximate AUC or exact MAE without sorting the rows."""
    if task.is_classifier:
        return (
            auc_bounds(scored_df, ["no"]).selectExpr("(lower + upper) / 2").first()[0]
        )
    return scored_df.agg(mean_abs_error(col("target"), col("score"))).first()[0]
