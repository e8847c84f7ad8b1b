"""Queries that use actual courier outcomes to evaluate forecasts and close open waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from nextstop.plans.closing import OpenWaves
from nextstop.queries.common import create_temp_stage
from nextstop.reports.baselines import nearest_stop_forecast
from nextstop.reports.outcomes import forecast_accuracy, route_accuracy
from nextstop.routing.greedy import build_greedy_routes
from nextstop.schemas import DAY_WAVE_KEY, STOP_KEY
from nextstop.sources.inputs import Inputs
from nextstop.sources.results import write_daily
from nextstop.sources.scratch import create_scratch_folder

N_BATCHES = 3


def forecast_accuracy_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published nearest-stop forecast's top-1 accuracy and time error.

    Metrics are reported per day and overall.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = create_scratch_folder(spark, "results")
    write_daily(nearest_stop_forecast(inputs.actions, inputs.distances), output_dir)
    return forecast_accuracy(output_dir, inputs.actions, inputs.outcomes)


def route_accuracy_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each open wave's greedy route with the courier's actual stop sequence."""
    inputs = Inputs(spark, data_dir)
    routes = build_greedy_routes(inputs.actions, inputs.distances)
    return route_accuracy(routes, inputs.actions, inputs.outcomes)


def close_waves_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all outcome reports into the open waves in batches and export closed waves as files."""
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    OpenWaves(stage).store(inputs.actions)
    for batch_id in range(N_BATCHES):
        OpenWaves(stage).merge(
            inputs.outcomes.filter(pmod("report_id", N_BATCHES) == batch_id)
        )
    waves = OpenWaves(stage)
    waves.release(stage.path("finished"))
    outcome_cols = ["expect_time", "report_id", "closed"]
    return waves.table.read().select(
        "line_id", *DAY_WAVE_KEY, "seq", *STOP_KEY, *outcome_cols
    )
