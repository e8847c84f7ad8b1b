"""Queries that load tables incrementally in batches, simulating a daily schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextstop.operators.samples import filter_days
from nextstop.plans import incremental
from nextstop.plans.incremental import day_batches
from nextstop.queries.common import create_temp_stage
from nextstop.sources.inputs import Inputs

N_BATCHES = 3


def upsert_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one current row per order so that revised records do not duplicate candidates."""
    orders = Inputs(spark, data_dir).orders
    stage = create_temp_stage(spark)
    for days in _batches_with_retry(orders):
        incremental.upsert_orders(stage, filter_days(orders, days))
    return stage.read(incremental.CURRENT_ORDERS)


def courier_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each courier's level and speed, with validity dates."""
    couriers = Inputs(spark, data_dir).couriers
    stage = create_temp_stage(spark)
    for days in _batches_with_retry(couriers):
        incremental.merge_courier_history(stage, filter_days(couriers, days))
    return stage.read(incremental.COURIER_HISTORY)


def incremental_daily_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidates with their orders' latest planned times, applying late-arriving records."""
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    actions, orders = inputs.actions, inputs.orders
    for days in _batches_with_retry(actions, orders):
        incremental.update_daily_candidates(
            stage, filter_days(actions, days), filter_days(orders, days)
        )
    return stage.read(incremental.DAILY_CANDIDATES)


def _batches_with_retry(*tables: DataFrame) -> list[list[str]]:
    """Batch the days, repeating the last batch to simulate a retry after an unrecorded success."""
    batches = day_batches(N_BATCHES, *tables)
    return [*batches, batches[-1]]
