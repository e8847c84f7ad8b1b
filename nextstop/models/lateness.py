"""Predict which pending deliveries will miss their promised time.

Features are limited to what a dispatcher knows at prediction time: the time remaining, the workload
due earlier, the distance to the stop, the weather and the courier. To avoid target leakage, they
exclude a candidate's own time and its position in the line order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    try_divide,
    when,
)

from nextstop.functions.actions import (
    is_delivery,
    is_pickup,
    is_test,
    has_valid_time,
    is_train,
)
from nextstop.models.ensemble import Ensemble
from nextstop.models.inputs import TrainingSet
from nextstop.models.settings import Boosting, Task
from nextstop.models.validation import cross_validate
from nextstop.operators.features import with_leg_length
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.metrics import roc_auc
from nextstop.operators.ordering import annotate_groups, group_sum, running_sum
from nextstop.operators.ranking import with_blocked_flag
from nextstop.operators.samples import candidates_with_state
from nextstop.schemas import CANDIDATE_KEY, COURIER_DAY_KEY, STOP_KEY, WAVE_KEY
from nextstop.sources.inputs import LookupTables
from nextstop.sources.scratch import materialize, scratch_result

log = logging.getLogger(__name__)

LATE_DELIVERY = Task(
    "late",
    True,
    (
        "seconds_left",
        "seconds_per_stop",
        "pickup_seconds_left",
        "is_blocked",
        "n_due_by_then",
        "n_pending",
        "n_pickups_pending",
        "leg_distance",
        "mean_leg_distance",
        "weather_grade",
        "courier_level",
        "courier_speed",
    ),
)


@dataclass(frozen=True)
class LateRisks:
    """Each promised delivery with its `risk`, the out-of-fold ROC `auc`, and the fold models."""

    rows: DataFrame
    auc: float | None
    model: Ensemble


def delivery_features(actions: DataFrame, lookups: LookupTables) -> DataFrame:
    """Build one feature row per candidate delivery that has a promised time.

    Train rows are labelled, and are dropped if they have no valid time.
    """
    candidates_df = candidates_with_state(
        actions.select(*CANDIDATE_KEY, *STOP_KEY, "expect_time")
    )
    orders_df = lookups.orders.groupBy("tracking_id").agg(
        F.min("promise_deliver_time").alias("promise_time"),
        F.min("estimate_pick_time").alias("estimate_time"),
        F.min("weather_grade").alias("weather_grade"),
    )
    couriers_df = lookups.couriers.groupBy(*COURIER_DAY_KEY).agg(
        *[F.max(name).alias(name) for name in ("courier_level", "courier_speed")]
    )
    due_time = when(is_pickup(), col("estimate_time")).otherwise(col("promise_time"))
    stops_df = lookup_join(
        with_leg_length(candidates_df, lookups.distances), orders_df, ["tracking_id"]
    )
    stops_df = materialize(stops_df.withColumn("due", due_time))

    deliveries_df = with_blocked_flag(stops_df).filter(
        is_delivery() & isnotnull("promise_time") & (is_test() | has_valid_time())
    )
    enriched_df = lookup_join(
        lookup_join(deliveries_df, _compute_workload(stops_df), [*WAVE_KEY, "due"]),
        couriers_df,
        COURIER_DAY_KEY,
    )
    as_of_time = when(col("last_time") > 0, col("last_time").cast("double"))
    return enriched_df.withColumns(
        {
            "seconds_left": col("promise_time") - as_of_time,
            "seconds_per_stop": (col("promise_time") - as_of_time)
            / col("n_due_by_then"),
            "pickup_seconds_left": when(
                col("is_blocked"), col("estimate_time") - as_of_time
            ),
            "late": when(is_train(), expr("int(expect_time > promise_time)")),
        }
    ).select(
        *CANDIDATE_KEY, "tracking_id", "promise_time", "late", *LATE_DELIVERY.features
    )


def predict_late_deliveries(
    actions: DataFrame, lookups: LookupTables, boosting: Boosting = Boosting()
) -> LateRisks:
    """Score train deliveries out of fold, and test deliveries with the ensemble of fold models."""
    features_df = scratch_result(
        partial(delivery_features, actions, lookups), "deliveries"
    )
    passthrough_cols = ["tracking_id", "promise_time"]
    training = TrainingSet.folded(
        features_df, is_train(), LATE_DELIVERY, boosting, keep=passthrough_cols
    )
    cv_result = cross_validate(training, LATE_DELIVERY, boosting)
    scored_df = union_tables(
        cv_result.out_of_fold(), cv_result.model.predict(features_df.filter(is_test()))
    )
    risks_df = materialize(
        scored_df.selectExpr(
            *CANDIDATE_KEY, *passthrough_cols, "late", "fold", "prediction AS risk"
        )
    )
    labelled_df = risks_df.filter(is_train()).selectExpr(
        "dataset", "late AS target", "risk AS score"
    )
    auc = roc_auc(labelled_df, ["dataset"]).first()["auc"]
    log.info("out-of-fold ROC AUC of lateness: %s", auc)
    return LateRisks(risks_df, auc, cv_result.model)


def _compute_workload(stops_df: DataFrame) -> DataFrame:
    """Compute the cumulative stop count and wave-level pending totals per wave and `due` time."""
    by_due_time_df = stops_df.groupBy(*WAVE_KEY, "due").agg(
        count("*").alias("n_stops"),
        count_if(is_pickup()).alias("n_pickups"),
        count("leg_distance").alias("n_legs"),
        F.sum("leg_distance").alias("metres"),
    )
    totals_df = annotate_groups(
        by_due_time_df,
        WAVE_KEY,
        ["due"],
        n_due_by_then=running_sum(col("n_stops")),
        n_pending=group_sum(col("n_stops")),
        n_pickups_pending=group_sum(col("n_pickups")),
        all_legs=group_sum(col("n_legs")),
        all_metres=group_sum(col("metres")),
    )
    mean_leg_distance = try_divide("all_metres", "all_legs").alias("mean_leg_distance")
    return totals_df.select(
        *WAVE_KEY,
        "due",
        "n_due_by_then",
        "n_pending",
        "n_pickups_pending",
        mean_leg_distance,
    )
