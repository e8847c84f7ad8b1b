"""Queries that report courier activity and planned versus actual order times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextstop.reports import operations, pickup_error, waves
from nextstop.sources.inputs import Inputs


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs that couriers actually travelled, with distance, duration and speed."""
    inputs = Inputs(spark, data_dir)
    return operations.route_legs(inputs.actions, inputs.distances)


def wave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each wave's size, duration and peak number of orders carried at once."""
    return waves.wave_summary(Inputs(spark, data_dir).actions)


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned and actual pickup and delivery times per order, keeping unmatched orders."""
    inputs = Inputs(spark, data_dir)
    return operations.order_timeline(inputs.actions, inputs.orders)


def late_delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate by weather and courier level, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return operations.late_delivery_rollup(
        inputs.actions, inputs.orders, inputs.couriers
    )


def courier_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each courier's daily deliveries and lateness with their last week and their peers."""
    inputs = Inputs(spark, data_dir)
    return operations.courier_scorecard(inputs.actions, inputs.orders)


def pickup_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error between estimated and actual pickup times per shop."""
    inputs = Inputs(spark, data_dir)
    return pickup_error.pickup_estimate_error(inputs.actions, inputs.orders)
