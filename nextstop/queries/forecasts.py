"""Queries that run the forecast pipeline end to end or one step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextstop.functions.actions import is_test
from nextstop.models.settings import Boosting
from nextstop.operators.features import (
    ORDER_FEATURES,
    numbered_features,
    with_leg_length,
)
from nextstop.operators.joins import union_tables
from nextstop.operators.ranking import next_action_ids
from nextstop.operators.samples import (
    STATE_COLUMN_MAPPING,
    assign_ids,
    candidates_with_state,
)
from nextstop.plans import forecast
from nextstop.queries.common import create_temp_stage, unpack_datasets
from nextstop.reports.baselines import prefer_nearest_band, nearest_stop_forecast
from nextstop.reports.columns import column_profile
from nextstop.schemas import (
    ACTION,
    DAY_WAVE_KEY,
    LAST_STOP_KEY,
    STOP_KEY,
    TEST,
    TRAIN,
    WAVE_KEY,
)
from nextstop.sources.daily_files import LINE_KEY
from nextstop.sources.inputs import Inputs
from nextstop.sources.results import write_daily
from nextstop.sources.scratch import create_scratch_folder
from nextstop.sources.tables import Stage

# Maps the table names used by downstream CSV consumers to the staged tables.
EXCHANGED_STAGES = {
    "courier": forecast.COURIERS,
    "order": forecast.ORDERS,
    "distance": forecast.DISTANCES,
    "action_history": forecast.HISTORY,
    "base_feature": forecast.CANDIDATES,
    "part1_feature": forecast.FEATURES,
}


def forecast_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each open wave's next action and time from raw files and write daily results."""
    dataset_dirs = unpack_datasets(spark, data_dir)
    output_dir = create_scratch_folder(spark, "results")
    paths = dataset_dirs[TRAIN], dataset_dirs[TEST], output_dir
    result = forecast.forecast_from_files(spark, *paths, settings=_settings(spark))
    return result.files.read().drop("file_name")


def forecast_from_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast from staged tables, stopping after the classifier and then resuming."""
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    output_dir = create_scratch_folder(spark, "results")
    settings = _settings(spark)
    forecast.stage_tables(inputs, stage)
    forecast.forecast_from_stage(
        spark, stage.root, output_dir, settings, forecast.NEXT_ACTION_IDS
    )
    forecast_df = forecast.forecast_from_stage(
        spark, stage.root, output_dir, settings
    ).rows
    return forecast_df.select(
        *dict.fromkeys([*DAY_WAVE_KEY, "line_id", *ACTION.columns])
    )


def forecast_relative_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast, predicting each time as an offset from the courier's last known action.

    If that action has no timestamp, fall back to predicting the second of the wave's day.
    `timed_by` identifies the model used for a row, and `mae` is that model's out-of-fold error.
    """
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    forecast.stage_tables(inputs, stage)
    settings = _settings(spark, relative_time=True)
    result = forecast.forecast_from_stage(
        spark, stage.root, stage.path("results"), settings
    )
    return result.rows.select(
        *DAY_WAVE_KEY, "line_id", *STOP_KEY, "expect_time", "timed_by", "mae"
    )


def prepare_features_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled candidate feature table from the raw files of all four entities."""
    stage = create_temp_stage(spark)
    forecast.stage_files(unpack_datasets(spark, data_dir), stage)
    candidate_cols = [*LINE_KEY, *WAVE_KEY, *STOP_KEY, "expect_time", "target"]
    courier_cols = ["courier_level", "courier_speed", "vehicle"]
    return forecast.stage_features(stage).select(
        *candidate_cols,
        "last_time",
        *LAST_STOP_KEY,
        "leg_distance",
        *ORDER_FEATURES,
        *courier_cols,
    )


def exchange_csv_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inputs and features as CSV, then read them back and profile their columns."""
    stage_dir = create_scratch_folder(spark, "stage")
    forecast.stage_tables(
        Inputs(spark, data_dir, all_columns=True), Stage(spark, stage_dir, "csv")
    )
    consumer_stage = Stage(spark, stage_dir, "csv")
    forecast.stage_features(consumer_stage)
    profiles = [
        column_profile(consumer_stage.read(table)).select(lit(name).alias("stage"), "*")
        for name, table in EXCHANGED_STAGES.items()
    ]
    return union_tables(*profiles)


def features_from_bucketed_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, bucketing the distances so later joins do not shuffle them."""
    stage = create_temp_stage(spark)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    forecast.stage_tables(Inputs(spark, data_dir), stage, distance_buckets=n_buckets)
    return forecast.stage_features(stage)


def staged_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-dataset row counts of the staged samples and features, recorded at write time."""
    stage = create_temp_stage(spark)
    forecast.stage_tables(Inputs(spark, data_dir), stage)
    forecast.stage_features(stage)
    return forecast.staged_counts(
        stage, [forecast.CANDIDATES, forecast.HISTORY, forecast.FEATURES]
    )


def predict_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one action per wave with a classifier validated on five folds grouped by wave."""
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    stage.overwrite(
        forecast.FEATURES, numbered_features(inputs.actions, inputs.lookups)
    )
    return forecast.stage_choices(stage, _settings(spark)).drop("id")


def select_next_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select time model inputs: true next actions of train waves, nearby stops of open waves."""
    return _stage_next_actions_by_nearness(
        Inputs(spark, data_dir), create_temp_stage(spark)
    )


def predict_action_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each open wave's next action time using five fold models and write daily results."""
    stage = create_temp_stage(spark)
    _stage_next_actions_by_nearness(Inputs(spark, data_dir), stage)
    forecast.stage_times(stage, _settings(spark))
    result = forecast.publish(stage, create_scratch_folder(spark, "results"))
    return result.rows.select("file_date", *ACTION.columns, "mae")


def write_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nearest-stop forecast as one file per day plus a gzip copy, and read it back."""
    inputs = Inputs(spark, data_dir)
    forecast_df = nearest_stop_forecast(inputs.actions, inputs.distances)
    result_files = write_daily(
        forecast_df, create_scratch_folder(spark, "results"), compressed_copy=True
    )
    return result_files.read().drop("file_date")


def _settings(spark: SparkSession, **options: bool) -> forecast.ForecastSettings:
    return forecast.ForecastSettings(boosting=Boosting.of(spark), **options)


def _stage_next_actions_by_nearness(inputs: Inputs, stage: Stage) -> DataFrame:
    with_state_df = assign_ids(candidates_with_state(inputs.actions))
    candidates = stage.overwrite(
        forecast.CANDIDATES, with_state_df.drop(*STATE_COLUMN_MAPPING)
    )
    with_distance_df = with_leg_length(
        with_state_df.filter(is_test()), inputs.distances
    )
    stage.overwrite(
        forecast.NEXT_ACTION_IDS,
        next_action_ids(candidates, with_distance_df, prefer_nearest_band()),
    )
    return forecast.stage_next_actions(stage)
