"""Data quality checks and profiles of the typed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextstop.operators.features import features_from_actions
from nextstop.operators.joins import union_tables
from nextstop.operators.samples import candidates_with_state, filter_split
from nextstop.queries.common import feature_rows, create_temp_stage
from nextstop.reports import leg_filter, lookups, sketches, waves
from nextstop.schemas import TRAIN
from nextstop.sources.inputs import Inputs


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate, history and dropped action rows per dataset and day."""
    return waves.split_counts(Inputs(spark, data_dir).actions)


def split_ratio_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the waves and candidates available for training at split ratios of 55% and 60%."""
    return waves.split_ratio_comparison(Inputs(spark, data_dir).actions)


def wave_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave's string key and the number of waves that collide without separators."""
    inputs = Inputs(spark, data_dir)
    return waves.wave_key_collisions(inputs.actions, inputs.distances)


def wave_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves whose line order or content would produce incorrect labels."""
    return waves.wave_integrity(Inputs(spark, data_dir).actions)


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lookup tables for duplicate join keys, which would fan out candidate rows."""
    return lookups.key_conflicts(
        Inputs(spark, data_dir).lookups, create_temp_stage(spark)
    )


def feature_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates per day that the feature joins leave unmatched or duplicate."""
    inputs = Inputs(spark, data_dir)
    return lookups.join_coverage(candidates_with_state(inputs.actions), inputs.lookups)


def leg_filter_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distance rows the feature join would shuffle with Bloom filters of four sizes."""
    inputs = Inputs(spark, data_dir)
    return leg_filter.leg_filter_sizing(
        candidates_with_state(inputs.actions), inputs.distances
    )


def distance_matrix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each wave's distance matrix for missing or asymmetric legs."""
    inputs = Inputs(spark, data_dir)
    return lookups.distance_matrix_audit(inputs.actions, inputs.distances)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between train and test."""
    return lookups.feature_drift(feature_rows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 255 equal-frequency bins for each numeric feature."""
    inputs = Inputs(spark, data_dir)
    return union_tables(
        sketches.quantile_cuts(inputs.distances, ["leg_distance"]),
        sketches.quantile_cuts(
            inputs.orders, ["promise_deliver_time", "estimate_pick_time"]
        ),
        sketches.quantile_cuts(inputs.couriers, ["courier_speed"]),
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, areas and shops per day and overall from stored daily sketches."""
    orders = Inputs(spark, data_dir).orders
    daily_sketches = sketches.daily_key_sketches(
        orders, ["tracking_id", "aoi_id", "shop_id"]
    )
    return sketches.approx_distinct_counts(
        create_temp_stage(spark).overwrite("key_sketches", daily_sketches)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find couriers and shops that account for at least 1% of rows, such as shared accounts."""
    inputs = Inputs(spark, data_dir)
    return union_tables(
        sketches.find_heavy_hitters(inputs.distances, "courier_id"),
        sketches.find_heavy_hitters(inputs.orders, "shop_id"),
    )


def approx_courier_leg_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate leg distance percentiles per courier to detect unusual areas and unit errors."""
    return sketches.courier_leg_percentiles(Inputs(spark, data_dir).distances)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen simple next-action signals using an inexpensive binned ROC AUC."""
    inputs = Inputs(spark, data_dir)
    labelled_df = features_from_actions(
        filter_split(inputs.actions, TRAIN), inputs.lookups
    )
    return sketches.compute_binned_auc(labelled_df, sketches.next_action_signals())
