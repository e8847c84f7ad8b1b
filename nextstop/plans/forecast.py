"""End-to-end forecast pipeline, from daily files through staged tables to daily result files.

    daily files -> actions, orders, distances, couriers -> candidates, history
                -> features -> next_action_ids -> next_actions -> forecast -> result files

Each step reads its inputs from the stage folder and writes one table there. Each table records
its lineage (input versions and settings), so a restart skips exactly the steps that are complete
and up to date. A step frees all of its scratch space once its table is written.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextstop.models.action_time import (
    ActionTimePredictions,
    out_of_fold_seconds,
    predict_action_time,
    predict_time_of_day,
    prefer_relative_times,
)
from nextstop.models.next_action import predict_next_action
from nextstop.models.settings import (
    ACTION_TIME,
    NEXT_ACTION,
    SECONDS_TO_ACTION,
    SLACK_DIFFERENCES,
    TIME_OF_DAY,
    Boosting,
)
from nextstop.operators.features import build_features
from nextstop.operators.ranking import next_action_rows, with_blocked_flag
from nextstop.operators.samples import Samples, SplitRule, build_samples
from nextstop.plans import ingest
from nextstop.plans.ingest import (
    COURIERS,
    DISTANCES,
    ORDERS,
    DatasetRoots,
    read_staged_table,
)
from nextstop.schemas import ALL, DISTANCE_KEY, TEST, TRAIN
from nextstop.session import create_local_df, run_concurrently
from nextstop.sources.buckets import BucketSpec
from nextstop.sources.counts import Counts
from nextstop.sources.daily_files import LINE_KEY
from nextstop.sources.filesystem import Location
from nextstop.sources.inputs import Inputs, LookupTables
from nextstop.sources.results import ResultFiles, result_folder, write_daily
from nextstop.sources.scratch import materialize, create_scratch_folder, scratch_scope
from nextstop.sources.tables import Stage, Table

log = logging.getLogger(__name__)

CANDIDATES = "candidates"
HISTORY = "history"
FEATURES = "features"
CHOICES = "wave_choices"
NEXT_ACTION_IDS = "next_action_ids"
NEXT_ACTIONS = "next_actions"
FORECAST = "forecast"

STAGED_INPUTS = (CANDIDATES, HISTORY, DISTANCES, ORDERS, COURIERS)


@dataclass(frozen=True)
class ForecastSettings:
    """Configuration for a forecast run.

    `all_columns` also uses undeclared columns of the action, distance and courier files as
    features. `derived_features` adds classifier features for how soon an order is due and whether
    it has been picked up. `relative_time` predicts each action's time as an offset from the last
    known action. `stage_format` is the file format of the staged tables, `parquet` or `csv`.

    `unique_lookups` fails the run if duplicate lookup keys would fan out a candidate row. With
    `distance_buckets`, the distances are shuffled once when staged and not again by later runs.
    """

    split: SplitRule = SplitRule()
    boosting: Boosting = Boosting()
    all_columns: bool = False
    derived_features: bool = False
    relative_time: bool = False
    compressed_copy: bool = False
    stage_format: str = "parquet"
    unique_lookups: bool = False
    distance_buckets: int = 0


@dataclass(frozen=True)
class Forecast:
    """Predicted next action and time per open wave, with result files and out-of-fold metrics."""

    rows: DataFrame
    files: ResultFiles
    accuracy: float | None
    mae: float


def forecast_from_files(
    spark: SparkSession,
    train_root: str,
    test_root: str,
    output_root: str,
    stage_root: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> Forecast:
    """Run the full pipeline. Without `stage_root`, staged tables last until the application ends."""
    if not Location(spark, train_root).exists():
        raise FileNotFoundError(f"the train folder does not exist: {train_root}")
    stage_root = stage_root or create_scratch_folder(spark, "stage")
    stage = Stage(spark, stage_root, settings.stage_format)
    stage_files({TRAIN: train_root, TEST: test_root}, stage, settings)
    return forecast_from_stage(spark, stage_root, output_root, settings)


def forecast_from_stage(
    spark: SparkSession,
    stage_root: str,
    output_root: str,
    settings: ForecastSettings = ForecastSettings(),
    stop_after: str | None = None,
) -> Forecast | None:
    """Run or resume the forecast from staged inputs, stopping at the `stop_after` table if given."""
    if stop_after not in (None, *STEPS):
        raise ValueError(f"stop_after must be one of {list(STEPS)}: {stop_after}")
    stage = Stage(spark, stage_root, settings.stage_format)
    _require_inputs(stage)
    for name, step in STEPS.items():
        lineage = {table: stage.table(table).commit.write_id for table in step.tables}
        lineage.update(
            {option: repr(getattr(settings, option)) for option in step.options}
        )
        if stage.table(name).notes.get("made_from") == lineage:
            log.info("reusing %s", name)
        else:
            step.run(stage, settings, made_from=lineage)
        if name == stop_after:
            return None
    return publish(stage, output_root, settings)


@scratch_scope()
def stage_files(
    roots: DatasetRoots, stage: Stage, settings: ForecastSettings = ForecastSettings()
) -> None:
    """Stage the five forecast inputs from daily files."""
    for dataset, root in roots.items():
        if not Location(stage.spark, root).exists():
            log.warning("the %s folder does not exist: %s", dataset, root)

    def load_samples() -> Samples:
        ingest.ingest_action_lines(roots, stage, settings.all_columns)
        lines = read_staged_table(stage, ingest.ACTION_LINES, settings.all_columns)
        return stage_samples(build_samples(lines, settings.split, LINE_KEY), stage)

    def load_distances() -> None:
        distances = ingest.ingest_distances(roots, stage, settings.all_columns)
        if settings.distance_buckets:
            stage_bucketed_distances(distances, stage, settings.distance_buckets)

    run_concurrently(
        stage.spark,
        load_samples,
        partial(ingest.ingest_orders, roots, stage),
        load_distances,
        partial(ingest.ingest_couriers, roots, stage, settings.all_columns),
    )


@scratch_scope()
def stage_tables(
    inputs: Inputs,
    stage: Stage,
    rule: SplitRule = SplitRule(),
    distance_buckets: int = 0,
) -> None:
    """Stage the five forecast inputs from typed tables. Parquet lookups are referenced in place."""
    stage_samples(build_samples(inputs.actions, rule), stage)
    sources = {
        DISTANCES: "stop_distances",
        ORDERS: "delivery_orders",
        COURIERS: "courier_days",
    }
    for name, source in sources.items():
        if name == DISTANCES and distance_buckets:
            stage_bucketed_distances(inputs.distances, stage, distance_buckets)
        elif stage.file_format == "parquet":
            stage.table(name).point_to(inputs.path(source), inputs.read(source).schema)
        else:
            stage.overwrite(name, inputs.read(source))


def stage_bucketed_distances(
    distances: DataFrame, stage: Stage, n_buckets: int
) -> DataFrame:
    """Stage the distances bucketed by wave and stops, so that long waves do not cause skew."""
    return stage.table(
        DISTANCES, buckets=BucketSpec(DISTANCE_KEY, n_buckets)
    ).overwrite(distances)


def stage_samples(samples: Samples, stage: Stage) -> Samples:
    """Write the candidate and history tables and return them read back from the stage."""
    split_id = uuid.uuid4().hex
    return Samples._make(
        run_concurrently(
            stage.spark,
            partial(stage.overwrite, CANDIDATES, samples.candidates, split_id=split_id),
            partial(stage.overwrite, HISTORY, samples.history, split_id=split_id),
        )
    )


@scratch_scope()
def stage_features(
    stage: Stage, settings: ForecastSettings = ForecastSettings(), **metadata: Any
) -> DataFrame:
    """Join the staged samples and lookups into the feature table."""
    candidates = stage.table(CANDIDATES)
    history = stage.table(HISTORY)
    if (
        len(
            {
                table.notes.get("split_id")
                for table in (candidates, history)
                if table.exists()
            }
        )
        > 1
    ):
        raise ValueError(
            f"{CANDIDATES} and {HISTORY} are from different runs; stage them again"
        )
    _require_inputs(stage)
    samples = Samples(candidates.read(), history.read())
    lookup_dfs = [
        read_staged_table(stage, name, settings.all_columns).drop(*LINE_KEY, "wave_key")
        for name in (DISTANCES, ORDERS, COURIERS)
    ]
    lookups = LookupTables(
        *lookup_dfs, is_bucketed=bool(stage.table(DISTANCES).commit.buckets)
    )

    # Left joins preserve every candidate, so any extra rows come from duplicate lookup keys.
    def check_join_fanout(counts: Counts) -> None:
        n_added = counts[ALL] - _get_row_count(candidates)
        log.info(
            "feature rows: %s, of which repeated lookup keys add %d", counts, n_added
        )
        if n_added and settings.unique_lookups:
            raise ValueError(
                f"repeated lookup keys add {n_added} rows; see lookup_key_conflicts"
            )

    return stage.table(FEATURES).overwrite(
        build_features(samples, lookups), check_join_fanout, **metadata
    )


@scratch_scope()
def stage_choices(
    stage: Stage, settings: ForecastSettings = ForecastSettings(), **metadata: Any
) -> DataFrame:
    """Train the classifier and stage its predicted actions, their IDs and feature importances."""
    features = stage.read(FEATURES)
    task = NEXT_ACTION.on_all(features)
    if settings.derived_features:
        features = materialize(with_blocked_flag(features))
        task = task.extended(["is_blocked"], SLACK_DIFFERENCES)
    predictions = predict_next_action(features, settings.boosting, task)
    log.info("out-of-fold top-1 accuracy: %.4f", predictions.accuracy)
    choices, _ = run_concurrently(
        stage.spark,
        partial(stage.overwrite, CHOICES, predictions.choices),
        partial(
            stage.overwrite,
            "importance/next_action",
            predictions.model.feature_importance(),
        ),
    )
    stage.overwrite(
        NEXT_ACTION_IDS, choices.select("id"), accuracy=predictions.accuracy, **metadata
    )
    return choices


def stage_next_actions(
    stage: Stage, settings: ForecastSettings = ForecastSettings(), **metadata: Any
) -> DataFrame:
    """Stage the candidate row for each predicted ID, and fail if the row and ID counts differ."""
    ids_table = stage.table(NEXT_ACTION_IDS)

    def check_row_count(counts: Counts) -> None:
        if counts[ALL] != (n_ids := _get_row_count(ids_table)):
            raise ValueError(f"{n_ids} chosen ids fetched {counts[ALL]} candidate rows")
        log.info("next actions: %s", counts)

    next_actions = next_action_rows(ids_table.read(), stage.read(CANDIDATES))
    return stage.table(NEXT_ACTIONS).overwrite(
        next_actions, check_row_count, **metadata
    )


@scratch_scope()
def stage_times(
    stage: Stage, settings: ForecastSettings = ForecastSettings(), **metadata: Any
) -> DataFrame:
    """Train the time model and stage its open wave predictions and feature importances."""
    next_actions = stage.read(NEXT_ACTIONS)
    if settings.relative_time:
        features = stage.read(FEATURES)
        boosting = settings.boosting
        predict_fallback = partial(
            predict_time_of_day,
            next_actions,
            boosting,
            TIME_OF_DAY.on_all(next_actions),
        )
        task = SECONDS_TO_ACTION.on_all(features)
        predict_relative = partial(out_of_fold_seconds, features, boosting, task)
        predictions = prefer_relative_times(
            *run_concurrently(stage.spark, predict_fallback, predict_relative), features
        )
        forecast_df = predictions.rows
    else:
        predictions = predict_action_time(
            next_actions, settings.boosting, ACTION_TIME.on_all(next_actions)
        )
        forecast_df = predictions.rows.withColumn("mae", lit(predictions.mae))
    stage.overwrite("importance/action_time", predictions.model.feature_importance())
    return stage.overwrite(FORECAST, forecast_df, mae=predictions.mae, **metadata)


def stage_validation(stage: Stage, predictions: ActionTimePredictions) -> DataFrame:
    """Stage a time model's pooled out-of-fold MAE as `errors/<label>` and return its predictions."""
    label = predictions.model.task.label
    metrics = [(label, predictions.rows.count(), predictions.mae)]
    report = create_local_df(
        stage.spark, metrics, "label string, n_rows bigint, mae double"
    )
    stage.overwrite(f"errors/{label}", report)
    return predictions.rows


def publish(
    stage: Stage, output_root: str, settings: ForecastSettings = ForecastSettings()
) -> Forecast:
    """Write the staged forecast as daily files, in a folder named after its MAE."""
    table = stage.table(FORECAST)
    forecast_df = table.read()
    mae = table.notes["mae"]
    files = write_daily(
        forecast_df, result_folder(output_root, mae), settings.compressed_copy
    )
    return Forecast(
        forecast_df, files, stage.table(NEXT_ACTION_IDS).notes.get("accuracy"), mae
    )


def staged_counts(stage: Stage, table_names: Sequence[str]) -> DataFrame:
    """Return row counts of staged tables from commit metadata alone, or null if not recorded."""
    counts_by_table = {name: stage.table(name).commit.counts for name in table_names}
    return create_local_df(
        stage.spark,
        [
            (name, *map(counts.get, (ALL, TRAIN, TEST)))
            for name, counts in counts_by_table.items()
        ],
        "table_name string, n_rows bigint, n_train bigint, n_test bigint",
    )


def _get_row_count(table: Table) -> int:
    counts = table.commit.counts
    return counts[ALL] if counts else table.read().count()


def _require_inputs(stage: Stage) -> None:
    missing = [name for name in STAGED_INPUTS if not stage.table(name).exists()]
    if missing:
        raise FileNotFoundError(
            f"staged tables missing from {stage.root}: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class PipelineStep:
    """A function that builds a table, with the input `tables` and settings (`options`) it uses."""

    run: Callable[..., DataFrame]
    tables: tuple[str, ...]
    options: tuple[str, ...] = ()


STEPS = {
    FEATURES: PipelineStep(
        stage_features, STAGED_INPUTS, ("all_columns", "unique_lookups")
    ),
    NEXT_ACTION_IDS: PipelineStep(
        stage_choices, (FEATURES,), ("boosting", "derived_features")
    ),
    NEXT_ACTIONS: PipelineStep(stage_next_actions, (NEXT_ACTION_IDS, CANDIDATES)),
    FORECAST: PipelineStep(
        stage_times, (NEXT_ACTIONS, FEATURES), ("boosting", "relative_time")
    ),
}
