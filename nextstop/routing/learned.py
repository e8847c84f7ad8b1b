"""Model-based routing: repeatedly select the top-scoring stop and predict its arrival time."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from nextstop.models.action_time import cross_validate_relative_model
from nextstop.models.ensemble import Ensemble
from nextstop.models.inputs import numeric_name, with_numeric_features
from nextstop.models.next_action import classifier_training_set
from nextstop.models.scorer import Scorer
from nextstop.models.settings import NEXT_ACTION, Boosting
from nextstop.models.validation import cross_validate
from nextstop.operators.features import join_courier, join_order
from nextstop.operators.joins import lookup_join
from nextstop.operators.samples import pending_candidates
from nextstop.routing.batches import WaveBatchPlan
from nextstop.routing.open_waves import ROUTE_COLUMNS, get_pending_legs, leg_key_columns
from nextstop.schemas import DAY_WAVE_KEY, LAST_STOP_KEY, LEG_KEY, STOP_KEY
from nextstop.session import run_concurrently
from nextstop.sources.inputs import LookupTables
from nextstop.sources.scratch import materialize, create_scratch_folder, scratch_table

# Visited lines are tracked in the wave state and pruned from the candidates at this interval.
STEPS_PER_REWRITE = 16

_LAST_ORDER, _LAST_TYPE, _LAST_TIME = map(numeric_name, (*LAST_STOP_KEY, "last_time"))

# Maps each wave state column to its source column in the selected candidate.
_STATE_COLUMN_MAP = {
    **dict(zip(LAST_STOP_KEY, STOP_KEY)),
    _LAST_ORDER: "order_as_last",
    _LAST_TYPE: "type_as_last",
    _LAST_TIME: "predicted_time",
}


@dataclass(frozen=True)
class RouteModels:
    """A next-action classifier and a regressor for the seconds until it, sharing one vocabulary."""

    classifier: Ensemble
    timer: Ensemble

    @classmethod
    def train(cls, features: DataFrame, boosting: Boosting = Boosting()) -> RouteModels:
        """Cross-validate both models on a materialized feature table."""
        training_set = classifier_training_set(features, boosting)
        classifier_cv, regressor_cv = run_concurrently(
            features.sparkSession,
            lambda: cross_validate(training_set, NEXT_ACTION, boosting),
            lambda: cross_validate_relative_model(
                features, boosting, vocabulary=training_set.vocabulary
            ),
        )
        return cls(classifier_cv.model, regressor_cv.model)


def predict_routes(
    actions: DataFrame, lookups: LookupTables, models: RouteModels
) -> DataFrame:
    """Return every pending action with its `step_no`, `score`, `leg_distance` and `predicted_time`.

    Predicted times are null if the wave's last known action has no time. Waves are routed in
    batches inside tasks. Only those too large for a task fall back to a round of joins per step.
    """
    spark = actions.sparkSession
    vocabulary = models.classifier.vocabulary
    pending = materialize(pending_candidates(actions))
    enriched = join_courier(join_order(pending, lookups.orders), lookups.couriers)
    encoded = with_numeric_features(
        enriched, NEXT_ACTION.without(["leg_distance"]).features, vocabulary
    )
    encoded = encoded.withColumns(
        {
            "order_as_last": expr("double(tracking_id)"),
            "type_as_last": col("action_type"),
        }
    )
    encoded = vocabulary.encode_column(encoded, "type_as_last", "last_action_type")
    legs = get_pending_legs(pending, lookups.distances).select(*LEG_KEY, "leg_distance")
    candidates, legs, classifier, regressor = run_concurrently(
        spark,
        lambda: scratch_table(encoded, "candidates"),
        lambda: scratch_table(legs, "legs"),
        models.classifier.scorer,
        models.timer.scorer,
    )
    batch_plan = WaveBatchPlan.by_row_count(candidates, legs)
    routes = _predict_routes_in_batches(
        candidates, legs, batch_plan, classifier, regressor
    )
    if not batch_plan.has_oversized:
        return routes
    oversized = [
        scratch_table(batch_plan.oversized(df), "oversized")
        for df in (candidates, legs)
    ]
    return routes.unionByName(_predict_routes_with_joins(*oversized, models))


def _predict_routes_in_batches(
    candidates: DataFrame,
    legs: DataFrame,
    batch_plan: WaveBatchPlan,
    classifier: Scorer,
    regressor: Scorer,
) -> DataFrame:
    feature_cols = map(numeric_name, NEXT_ACTION.without(["leg_distance"]).features)
    candidates = candidates.where(isnotnull("line_id")).select(
        "line_id",
        *DAY_WAVE_KEY,
        *leg_key_columns(),
        *feature_cols,
        "order_as_last",
        "type_as_last",
    )
    # Flag NaN distances explicitly, because pandas cannot distinguish them from nulls.
    legs = legs.select(
        *DAY_WAVE_KEY,
        *leg_key_columns(),
        "leg_distance",
        expr("int(isnan(leg_distance)) AS is_nan"),
    )
    cogrouped = batch_plan.batched(candidates).cogroup(batch_plan.batched(legs))
    steps = cogrouped.applyInPandas(
        lambda candidates_pdf, legs_pdf: _predict_batch_routes(
            candidates_pdf, legs_pdf, classifier, regressor
        ),
        f"{ROUTE_COLUMNS}, score double, leg_distance double, predicted_time double, is_nan double",
    )
    leg_distance = expr("coalesce(leg_distance, if(is_nan = 1, double('nan'), NULL))")
    return steps.withColumn("leg_distance", leg_distance).drop("is_nan")


def _predict_batch_routes(
    unvisited: pd.DataFrame, legs: pd.DataFrame, classifier: Scorer, regressor: Scorer
) -> pd.DataFrame:
    """Predict routes for a batch of waves, advancing every wave by one step per iteration."""
    if unvisited.empty:
        return pd.DataFrame()
    unvisited = unvisited.assign(
        wave=unvisited.groupby(list(DAY_WAVE_KEY)).ngroup(),
        line=unvisited.groupby([*DAY_WAVE_KEY, "line_id"]).ngroup(),
    )
    legs = legs[["origin", "stop", "leg_distance", "is_nan"]]
    steps = []
    while not unvisited.empty:
        legs = legs[legs["stop"].isin(unvisited["stop"])]
        outgoing_legs = legs[legs["origin"].isin(unvisited["origin"])]
        candidates = unvisited.merge(outgoing_legs, "left", ["origin", "stop"])
        candidates[numeric_name("leg_distance")] = candidates["leg_distance"]
        candidates["score"] = classifier.predict(candidates)
        ranked = candidates.sort_values(["score", "line_id"], ascending=[False, True])
        best = ranked.drop_duplicates("wave").set_index("wave")

        selected_rows = candidates.merge(best[["line", "stop"]])
        per_wave = selected_rows.assign(
            seconds=regressor.predict(selected_rows)
        ).groupby("wave")
        departure = best[_LAST_TIME].where(best[_LAST_TIME] > 0)
        arrival = departure + per_wave["seconds"].mean().clip(lower=0)
        steps.append(
            best[["line_id", *DAY_WAVE_KEY, "score"]].assign(
                step_no=len(steps) + 1,
                leg_distance=per_wave["leg_distance"].min(),
                is_nan=per_wave["is_nan"].max(),
                predicted_time=arrival,
            )
        )
        state = {
            "origin": best["stop"],
            _LAST_ORDER: best["order_as_last"],
            _LAST_TYPE: best["type_as_last"],
            _LAST_TIME: arrival,
        }
        unvisited = unvisited[~unvisited["line"].isin(best["line"])].drop(
            columns=list(state)
        )
        unvisited = unvisited.join(pd.DataFrame(state), "wave")
    return pd.concat(steps, ignore_index=True)


def _predict_routes_with_joins(
    candidates: DataFrame, legs: DataFrame, models: RouteModels
) -> DataFrame:
    """Predict routes with one round of joins and MLlib scoring per step of the longest route."""
    spark = candidates.sparkSession
    wave_sizes = candidates.groupBy(*DAY_WAVE_KEY).agg(
        count_distinct("line_id").alias("n_lines")
    )
    (n_steps,) = wave_sizes.agg(F.max("n_lines")).first()
    state = candidates.select(*DAY_WAVE_KEY, *_STATE_COLUMN_MAP).distinct()
    state = state.withColumn("visited", array().cast("array<bigint>"))
    candidates = candidates.drop(*_STATE_COLUMN_MAP)
    folder = create_scratch_folder(spark, "route-steps")
    for step_no in range(1, (n_steps or 1) + 1):
        unvisited = lookup_join(candidates, state, DAY_WAVE_KEY, "inner")
        unvisited = unvisited.where("NOT array_contains(visited, line_id)")
        if step_no % STEPS_PER_REWRITE == 0:
            unvisited = unvisited.withColumn("visited", F.slice("visited", 1, 0))
            unvisited = scratch_table(unvisited, "candidates")
            candidates = unvisited.select(candidates.columns)
        selected = _select_best_candidates(
            lookup_join(unvisited, legs, LEG_KEY), models
        )
        path = f"{folder}/step_no={step_no}"
        selected.write.parquet(path)
        state_exprs = [
            f"{source} AS {name}" for name, source in _STATE_COLUMN_MAP.items()
        ]
        state = spark.read.schema(selected.schema).parquet(path)
        state = state.selectExpr(
            *DAY_WAVE_KEY, *state_exprs, "array_append(visited, line_id) AS visited"
        )
    output_exprs = [
        "bigint(step_no) AS step_no",
        "score",
        "leg_distance",
        "predicted_time",
    ]
    return spark.read.parquet(folder).selectExpr(
        "line_id", *DAY_WAVE_KEY, *output_exprs
    )


def _select_best_candidates(candidates: DataFrame, models: RouteModels) -> DataFrame:
    """Score the feature rows of the unvisited candidates and return the top candidate per wave."""
    candidates = candidates.withColumn(
        numeric_name("leg_distance"), col("leg_distance")
    )
    scored = models.classifier.predict_numeric(candidates).withColumnRenamed(
        "prediction", "score"
    )
    departure = when(F.max(_LAST_TIME) > 0, F.max(_LAST_TIME))
    candidate_cols = ["line_id", *STOP_KEY, "order_as_last", "type_as_last", "visited"]
    per_candidate = (
        models.timer.predict_numeric(scored)
        .groupBy(*DAY_WAVE_KEY, *candidate_cols)
        .agg(
            F.max("score").alias("score"),
            F.min("leg_distance").alias("leg_distance"),
            (departure + greatest(avg("prediction"), lit(0.0))).alias("predicted_time"),
        )
    )
    row = struct(*candidate_cols, "score", "leg_distance", "predicted_time")
    best = min_by(row, struct(-col("score"), "line_id")).alias("best")
    return (
        per_candidate.groupBy(*DAY_WAVE_KEY).agg(best).select(*DAY_WAVE_KEY, "best.*")
    )
