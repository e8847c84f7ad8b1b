"""Queries that build full remaining routes and complete their distance matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextstop.models.settings import Boosting
from nextstop.queries.common import feature_table
from nextstop.routing import greedy, learned, missing_legs, shortest
from nextstop.sources.inputs import Inputs


def greedy_route_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each open wave's route by always choosing the nearest feasible stop."""
    inputs = Inputs(spark, data_dir)
    return greedy.build_greedy_routes(inputs.actions, inputs.distances)


def shortest_remaining_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a short feasible route for each open wave, optimal for up to eight pending stops."""
    inputs = Inputs(spark, data_dir)
    return shortest.build_shortest_routes(inputs.actions, inputs.distances)


def model_route_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sequence and times of all pending stops by applying both models iteratively."""
    inputs = Inputs(spark, data_dir)
    models = learned.RouteModels.train(
        feature_table(spark, data_dir), Boosting.of(spark)
    )
    return learned.predict_routes(inputs.actions, inputs.lookups, models)


def fill_missing_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing legs in each wave's distance matrix using shortest paths over known legs."""
    return missing_legs.fill_missing_legs(Inputs(spark, data_dir).distances)
