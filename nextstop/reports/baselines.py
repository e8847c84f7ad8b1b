"""Heuristic baseline forecasts that the models must beat, and their evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    try_divide,
    when,
)

from nextstop.functions.actions import is_delivery, is_pickup, has_valid_time
from nextstop.operators.features import order_deadlines, with_leg_length
from nextstop.operators.joins import lookup_join
from nextstop.operators.metrics import (
    mean_abs_error,
    roc_auc,
    top1_accuracy,
    top1_hit,
    ensure_report_rows,
    with_total_group,
)
from nextstop.operators.ordering import group_min
from nextstop.operators.ranking import best_per_wave, flag_best, prefer_lowest
from nextstop.operators.samples import (
    candidates_with_state,
    filter_split,
    ordered_waves,
    pending_candidates,
)
from nextstop.schemas import ALL, COURIER_DAY_KEY, TRAIN, UNKNOWN_LEG_METRES, WAVE_KEY

TYPICAL_METRES_PER_SECOND = 4.0
DISTANCE_BAND_METRES = 500


def nearest_pending_stop(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the candidate closest to the last known stop for each open wave."""
    candidates = with_leg_length(pending_candidates(actions), distances)
    return best_per_wave(candidates, prefer_lowest(col("leg_distance")))


def nearest_stop_forecast(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Predict the nearest pending stop, with `expect_time` as the arrival at a typical speed."""
    travel_seconds = coalesce("leg_distance", lit(0.0)) / TYPICAL_METRES_PER_SECOND
    nearest_df = nearest_pending_stop(actions, distances)
    return nearest_df.withColumn("expect_time", col("last_time") + travel_seconds)


def prefer_nearest_band() -> list[Column]:
    """Return sort keys that rank nearer stops first, with ties within each 500-metre band."""
    distance_metres = coalesce("leg_distance", lit(UNKNOWN_LEG_METRES))
    return [floor(distance_metres / DISTANCE_BAND_METRES)]


def flag_most_urgent(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return pending actions with their `due_time`, setting `label` to 1 on each wave's earliest."""
    with_deadlines_df = lookup_join(
        pending_candidates(actions), order_deadlines(orders), ["tracking_id"]
    )
    due_time = when(is_pickup(), col("estimate_time")).when(
        is_delivery(), col("promise_time")
    )
    pending_df = with_deadlines_df.select(
        "line_id", *WAVE_KEY, "tracking_id", "action_type", due_time.alias("due_time")
    )
    return flag_best(pending_df, prefer_lowest(col("due_time")))


def nearness_accuracy(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Compute the top-1 accuracy of the nearest-stop baseline, per day and overall."""
    hits_df = with_total_group(
        top1_hit(_scored_by_nearness(actions, distances)), "file_date"
    )
    return ensure_report_rows(top1_accuracy(hits_df, ["file_date"]), file_date=[ALL])


def nearness_auc(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Compute the ROC AUC of negated leg distance as a next-action score, per day and overall."""
    scored_df = with_total_group(_scored_by_nearness(actions, distances), "file_date")
    return ensure_report_rows(roc_auc(scored_df, ["file_date"]), file_date=[ALL])


def nearness_rank_profile(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Count waves by the distance rank of their true next stop. Ties take the worst rank."""
    true_distance = when(col("target") == 1, col("leg_distance"))
    annotated_df = ordered_waves(actions).annotate(
        _scored_by_nearness(actions, distances), true_length=group_min(true_distance)
    )
    is_within_true_distance = isnull("true_length") | (
        col("leg_distance") <= col("true_length")
    )
    ranks_df = annotated_df.groupBy(*WAVE_KEY).agg(
        count_if(is_within_true_distance).alias("true_rank")
    )
    # k distinct ranks require about k * k / 2 candidates, so this table stays small at any scale.
    rank_counts_df = ranks_df.groupBy("dataset", "true_rank").agg(
        count("*").alias("n_waves")
    )
    window = Window.partitionBy("dataset")
    cumulative_share = F.sum("n_waves").over(window.orderBy("true_rank")) / F.sum(
        "n_waves"
    ).over(window)
    return rank_counts_df.select(
        "true_rank", "n_waves", cumulative_share.alias("top_k_share")
    )


def travel_time_error(
    actions: DataFrame, distances: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Compute the MAE of arrival times estimated as distance / rated speed, per day and overall."""
    true_next_df = _train_candidates(actions).filter("target = 1")
    speeds_df = couriers.groupBy(*COURIER_DAY_KEY).agg(
        F.max("courier_speed").alias("speed")
    )
    joined_df = lookup_join(
        with_leg_length(true_next_df, distances), speeds_df, COURIER_DAY_KEY
    )
    is_valid = has_valid_time() & (col("last_time") > 0) & (col("speed") > 0)
    arrival_time = when(
        is_valid, col("last_time") + try_divide("leg_distance", "speed")
    )
    errors_df = (
        with_total_group(joined_df.withColumn("arrival", arrival_time), "file_date")
        .groupBy("file_date")
        .agg(
            count("*").alias("n_waves"),
            count("arrival").alias("n_scored"),
            mean_abs_error(col("expect_time"), col("arrival")).alias("mae"),
        )
    )
    return ensure_report_rows(errors_df, file_date=[ALL])


def _train_candidates(actions: DataFrame) -> DataFrame:
    train_df = filter_split(actions, TRAIN)
    return candidates_with_state(
        train_df.drop("courier_wave_start_lng", "courier_wave_start_lat")
    )


def _scored_by_nearness(actions: DataFrame, distances: DataFrame) -> DataFrame:
    with_distance_df = with_leg_length(_train_candidates(actions), distances)
    return with_distance_df.withColumn("score", 0.0 - col("leg_distance"))
