"""Retrain both models as completed days arrive, promoting only versions that perform better."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextstop.functions.actions import in_wave, is_train
from nextstop.functions.days import storage_day_from_string
from nextstop.models.action_time import gap_labelled, seconds_error
from nextstop.models.ensemble import Ensemble
from nextstop.models.experiments import holdout_accuracy
from nextstop.models.settings import NEXT_ACTION, SECONDS_TO_ACTION, Boosting, Task
from nextstop.operators.features import features_from_actions, prune_lookups
from nextstop.operators.samples import distinct_dates
from nextstop.schemas import CANDIDATE_KEY, STOP_KEY
from nextstop.session import map_concurrently, create_local_df, run_concurrently
from nextstop.sources.filesystem import Location, ManagedFolder
from nextstop.sources.inputs import LookupTables
from nextstop.sources.tables import Stage
from nextstop.streaming.job import StreamJob, append_batch, is_batch_committed
from nextstop.streaming.scoring import LiveForecast


@dataclass(frozen=True)
class ModelSpec:
    """The task, labelling function and evaluation metric of a model used in live scoring."""

    name: str
    task: Task
    labelled: Callable[[DataFrame], DataFrame]
    metric: str
    measure: Callable[[Ensemble, DataFrame], float | None]

    def beats(self, new_value: float | None, live_value: float | None) -> bool:
        if new_value is None or live_value is None:
            return False
        return (
            new_value > live_value
            if self.task.is_classifier
            else new_value < live_value
        )


def _wave_accuracy(model: Ensemble, features: DataFrame) -> float | None:
    return holdout_accuracy(model, features).first()["wave_accuracy"]


CLASSIFIER = ModelSpec(
    "next_action", NEXT_ACTION, lambda df: df, "wave_accuracy", _wave_accuracy
)
TIME_REGRESSOR = ModelSpec(
    "seconds_to_action", SECONDS_TO_ACTION, gap_labelled, "mae", seconds_error
)


class ModelTrial(NamedTuple):
    """A comparison of a new version with the live version on days held out from both."""

    model: str
    version: int
    trained_through: str
    tested_through: str
    metric: str
    new_value: float | None
    live_value: float | None
    promoted: bool
    live_version: int
    folder: str


TRIAL_COLUMNS = (
    "model string, version bigint, trained_through string, tested_through string, metric string, "
    "new_value double, live_value double, promoted boolean, live_version bigint, folder string"
)


class ModelRegistry:
    """A log of model trials in a staging folder. Its commit metadata tracks the live versions."""

    def __init__(self, stage: Stage) -> None:
        self.trials = stage.table("model_trials")
        self.models = Location(stage.spark, stage.path("models"))
        self._loaded: dict[str, tuple[str, Ensemble]] = {}

    def live_trial(self, spec: ModelSpec) -> ModelTrial | None:
        """Return the trial that promoted the live version, if any."""
        trial_fields = self.trials.notes.get(spec.name)
        return ModelTrial(*trial_fields) if trial_fields else None

    def live_model(self, spec: ModelSpec = CLASSIFIER) -> Ensemble:
        """Return the live model, cached until the next promotion."""
        trial = self.live_trial(spec)
        if trial is None:
            raise LookupError(f"no {spec.name} model has been promoted yet")
        folder, model = self._loaded.get(spec.name, (None, None))
        if folder != trial.folder:
            model = Ensemble.load(self.models.spark, (self.models / trial.folder).path)
            self._loaded[spec.name] = trial.folder, model
        return model

    def record(self, trials: list[ModelTrial], batch_id: int) -> None:
        """Log trials and activate the promoted versions in a single commit."""
        promotions = {trial.model: trial for trial in trials if trial.promoted}
        trials_df = create_local_df(self.models.spark, trials, TRIAL_COLUMNS)
        self.trials.append(trials_df, batch_id=batch_id, **promotions)

    def is_ready(self) -> bool:
        return all(map(self.live_trial, (CLASSIFIER, TIME_REGRESSOR)))

    def live_forecast(self, stage: Stage, lookups: LookupTables) -> LiveForecast:
        """Create a scoring job that always uses the latest promoted version of each model."""
        return LiveForecast(
            stage, lookups, self.live_model, partial(self.live_model, TIME_REGRESSOR)
        )


class ModelRefresh(StreamJob):
    """Train new model versions on each micro-batch of records from completed days.

    A day may span several batches, so its records are stored and relabelled when more arrive.
    The latest `n_test_days` are held out from training and used to compare new and live
    versions. The first version of a model has no baseline and is always promoted.

    `before_switch` is called after a batch's versions are evaluated and before any is promoted.
    It may block to let concurrent scoring finish with the versions it started with.
    """

    def __init__(
        self,
        stage: Stage,
        lookups: LookupTables,
        n_test_days: int = 3,
        boosting: Boosting = Boosting(),
        before_switch: Callable[[], None] | None = None,
    ) -> None:
        super().__init__(stage)
        self.lookups = lookups
        self.n_test_days = n_test_days
        self.boosting = boosting
        self.before_switch = before_switch
        day = storage_day_from_string(col("file_date"))
        self.lines = stage.table("finished_lines", day)
        self.features = stage.table("labelled_features", day)
        self.registry = ModelRegistry(stage)

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_train() & in_wave()).select(
            *CANDIDATE_KEY, *STOP_KEY, "expect_time"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.registry.trials, batch_id):
            return
        append_batch(self.lines, batch, batch_id)
        if not is_batch_committed(self.features, batch_id):
            affected_days = self.lines.days_of(batch)
            actions = self.lines.read(affected_days)
            labelled = features_from_actions(
                actions, prune_lookups(actions, self.lookups)
            )
            self.features.replace_days(labelled, affected_days, batch_id=batch_id)
        features = self.features.read()
        days = distinct_dates(features)
        specs = (CLASSIFIER, TIME_REGRESSOR) if len(days) > self.n_test_days else ()
        trials = map_concurrently(
            self.stage.spark,
            lambda spec: self._try(spec, batch_id + 1, features, days),
            specs,
        )
        if self.before_switch:
            self.before_switch()
        self.registry.record([trial for trial in trials if trial], batch_id)

    def result(self) -> DataFrame:
        return self.registry.trials.read().drop("folder")

    def _try(
        self, spec: ModelSpec, version: int, features: DataFrame, days: list[str]
    ) -> ModelTrial | None:
        trained_through = days[-self.n_test_days - 1]
        train_df = spec.labelled(features.filter(col("file_date") <= trained_through))
        holdout_df = features.filter(col("file_date") > trained_through)
        if train_df.isEmpty():
            return None
        live_trial = self.registry.live_trial(spec)
        folder = ManagedFolder(self.registry.models, spec.name)

        def train_and_evaluate() -> float | None:
            model = Ensemble.fit(train_df, spec.task, self.boosting)
            steps = partial(spec.measure, model, holdout_df), partial(
                model.save, folder.path
            )
            return run_concurrently(self.stage.spark, *steps)[0]

        def evaluate_live() -> float | None:
            return (
                spec.measure(self.registry.live_model(spec), holdout_df)
                if live_trial
                else None
            )

        new_value, live_value = run_concurrently(
            self.stage.spark, train_and_evaluate, evaluate_live
        )
        promoted = live_trial is None or spec.beats(new_value, live_value)
        return ModelTrial(
            model=spec.name,
            version=version,
            trained_through=trained_through,
            tested_through=days[-1],
            metric=spec.metric,
            new_value=new_value,
            live_value=live_value,
            promoted=promoted,
            live_version=version if promoted else live_trial.version,
            folder=folder.name,
        )
