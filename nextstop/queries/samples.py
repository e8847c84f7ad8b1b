"""Queries that build the forecast's training data: candidates, history and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextstop.models.settings import CANDIDATE_FEATURES
from nextstop.operators import features, folds, samples
from nextstop.operators.encoding import Vocabulary, label_encode, text_columns
from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import head_rows
from nextstop.operators.track_records import historical_delay_features
from nextstop.plans.forecast import FEATURES, HISTORY, stage_samples
from nextstop.queries.common import feature_rows, create_temp_stage
from nextstop.schemas import CANDIDATE_KEY, DAY_WAVE_KEY, STOP_KEY, TRAIN, WAVE_KEY
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import scratch_scope


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage candidates and history, and return each wave's labelled candidates with their IDs."""
    wave_samples = samples.build_samples(Inputs(spark, data_dir).actions)
    return stage_samples(wave_samples, create_temp_stage(spark)).candidates


def build_action_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the known actions of every retained wave, excluding its candidates."""
    return create_temp_stage(spark).overwrite(HISTORY, _history(spark, data_dir))


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five known actions, sorted train before test, then by day, wave and line."""
    history_df = _history(spark, data_dir).select(
        "line_id", *WAVE_KEY, *STOP_KEY, "expect_time"
    )
    return head_rows(history_df, samples.sample_order())


def wave_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop and time of each wave's last known action."""
    return samples.last_state(_history(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each candidate to its wave's last state, its leg, its order and its courier.

    Extra columns in the distance and courier tables are passed through.
    """
    inputs = Inputs(spark, data_dir, all_columns=True)
    features_df = features.numbered_features(inputs.actions, inputs.lookups)
    return create_temp_stage(spark).overwrite(FEATURES, features_df)


def backfill_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each candidate's shop, area and courier delay features as of its forecast time."""
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    with scratch_scope():
        candidates = samples.candidates_with_state(inputs.actions)
        delay_features_df = historical_delay_features(
            candidates, inputs.actions, inputs.orders
        )
        return stage.overwrite("track_records", delay_features_df)


def encode_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the classifier's allowed features and label-encode the string columns."""
    features_df = feature_rows(spark, data_dir).select(
        "line_id", "dataset", "target", *CANDIDATE_FEATURES
    )
    return label_encode(features_df, CANDIDATE_FEATURES)


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one encoding vocabulary for train and test, with value counts for each dataset."""
    features_df = feature_rows(spark, data_dir)
    vocabulary = Vocabulary.fit(
        features_df, text_columns(features_df, [*CANDIDATE_FEATURES, "shop_id"])
    )
    return create_temp_stage(spark).overwrite("vocabulary", vocabulary.entries)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the train candidates in a reproducible random order."""
    shuffled_df = folds.seeded_shuffle(_train_candidates(spark, data_dir))
    return shuffled_df.select("line_id", *DAY_WAVE_KEY, "target", "shuffle_no")


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the train candidates to five balanced validation folds, grouped by wave."""
    candidates = _train_candidates(spark, data_dir)
    with_folds_df = lookup_join(
        candidates, folds.assign_wave_folds(candidates), WAVE_KEY
    )
    return with_folds_df.select(
        "line_id", *DAY_WAVE_KEY, col("n_rows").alias("n_candidates"), "fold"
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.history_rows(samples.split_waves(Inputs(spark, data_dir).actions))


def _train_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = samples.filter_split(Inputs(spark, data_dir).actions, TRAIN)
    return samples.candidate_rows(samples.split_waves(train_df)).select(
        *CANDIDATE_KEY, "target"
    )
