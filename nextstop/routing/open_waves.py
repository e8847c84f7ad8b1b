"""Helpers for the stops and legs of open waves, shared by all routing strategies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit

from nextstop.functions.actions import all_not_null, wave_key
from nextstop.operators.features import rekey_distance
from nextstop.operators.joins import filter_by_keys
from nextstop.operators.samples import filter_days, rows_per_date
from nextstop.schemas import DAY_WAVE_KEY, LAST_STOP_KEY, LEG_KEY, STOP_KEY

ROUTE_COLUMNS = "line_id bigint, file_date string, courier_id bigint, wave_index bigint, step_no bigint"

# Key for a stop with a null order id or action type. It never matches a leg.
NULL_STOP_KEY = ""


def stop_key(order_id: Column | str, action_type: Column | str) -> Column:
    """Build a string key that uniquely identifies a stop across all waves."""
    separator = lit(":")
    return coalesce(
        concat(wave_key(), separator, order_id, separator, action_type),
        lit(NULL_STOP_KEY),
    )


def leg_key_columns() -> list[Column]:
    """Return the `origin` and `stop` key columns for a leg or for the first move to a candidate."""
    return [stop_key(*LAST_STOP_KEY).alias("origin"), stop_key(*STOP_KEY).alias("stop")]


def get_pending_legs(pending: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the rekeyed distance rows whose destination is a pending stop."""
    daily_counts = rows_per_date(pending)
    legs = rekey_distance(filter_days(distances, daily_counts)).filter(
        all_not_null(*LEG_KEY)
    )
    return filter_by_keys(
        legs, pending, [*DAY_WAVE_KEY, *STOP_KEY], sum(daily_counts.values())
    )
