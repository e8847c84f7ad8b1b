"""Rule-based baseline forecasts and their evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextstop.reports import baselines
from nextstop.schemas import DAY_WAVE_KEY, STOP_KEY
from nextstop.sources.inputs import Inputs


def nearest_pending_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending stop nearest to the courier's last stop for each open wave."""
    inputs = Inputs(spark, data_dir)
    return baselines.nearest_pending_stop(inputs.actions, inputs.distances).select(
        *DAY_WAVE_KEY,
        "line_id",
        *STOP_KEY,
        "leg_distance",
        "last_line_id",
        "last_time",
        "n_candidates",
    )


def flag_most_urgent_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending actions, flagging the one that is due first in each wave."""
    inputs = Inputs(spark, data_dir)
    return baselines.flag_most_urgent(inputs.actions, inputs.orders).drop("dataset")


def baseline_wave_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-1 accuracy of the nearest-stop rule against chance, per day and overall."""
    inputs = Inputs(spark, data_dir)
    metrics = baselines.nearness_accuracy(inputs.actions, inputs.distances)
    return metrics.selectExpr(
        "file_date", "n_waves", "wave_accuracy AS accuracy", "chance"
    )


def baseline_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of proximity as a next-action score, per day and overall."""
    inputs = Inputs(spark, data_dir)
    return baselines.nearness_auc(inputs.actions, inputs.distances)


def next_stop_rank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the true next action is the nearest stop, the second nearest, and so on."""
    inputs = Inputs(spark, data_dir)
    return baselines.nearness_rank_profile(inputs.actions, inputs.distances)


def travel_time_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of estimating travel time as distance / rated speed, per day and overall."""
    inputs = Inputs(spark, data_dir)
    return baselines.travel_time_error(
        inputs.actions, inputs.distances, inputs.couriers
    )
