"""Rank and select candidates within each wave.

`order_by` is a list of sort expressions. A wave's best candidate is the one that sorts first by
them, with `line_id` as the tiebreaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, min_by, struct

from nextstop.functions.actions import is_delivery, is_pickup
from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import (
    annotate_groups,
    order_keys_numeric_first,
    row_position,
)
from nextstop.schemas import WAVE_KEY


def prefer_lowest(value: Column) -> list[Column]:
    """Return sort expressions for ascending order with nulls last."""
    return [value.isNull(), value]


def prefer_highest(value: Column) -> list[Column]:
    """Return sort expressions for descending order with nulls last."""
    return prefer_lowest(-value)


def best_per_wave(
    candidates: DataFrame, order_by: Sequence[Column], *extra_aggs: Column
) -> DataFrame:
    """Return each wave's top-ranked row, with `n_candidates` and any per-wave `extra_aggs`."""
    non_key_cols = [name for name in candidates.columns if name not in WAVE_KEY]
    best_row = min_by(struct(*non_key_cols), _sort_key(order_by)).alias("_best")
    by_wave = candidates.groupBy(*order_keys_numeric_first(candidates, WAVE_KEY))
    waves = by_wave.agg(best_row, count("*").alias("n_candidates"), *extra_aggs)
    return waves.select(*WAVE_KEY, "_best.*", *waves.drop(*WAVE_KEY, "_best").columns)


def rank_in_wave(candidates: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `wave_rank`, a unique rank within the wave, starting at 1 for the best candidate."""
    keyed = candidates.withColumn("_preference", _sort_key(order_by))
    return annotate_groups(
        keyed, WAVE_KEY, ["_preference"], wave_rank=row_position()
    ).drop("_preference")


def flag_best(candidates: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `label`: 1 for the single top-ranked candidate in each wave, 0 otherwise."""
    ranked = rank_in_wave(candidates, order_by)
    return ranked.withColumn("label", (col("wave_rank") == 1).cast("int")).drop(
        "wave_rank"
    )


def with_blocked_flag(candidates: DataFrame) -> DataFrame:
    """Add `is_blocked`: true for a delivery whose pickup is also a candidate in the same wave."""
    join_keys = [*WAVE_KEY, "tracking_id"]
    pickups = (
        candidates.filter(is_pickup())
        .groupBy(join_keys)
        .agg(count("*").alias("n_pickups"))
    )
    is_blocked = is_delivery() & isnotnull("n_pickups")
    return (
        lookup_join(candidates, pickups, join_keys)
        .withColumn("is_blocked", is_blocked)
        .drop("n_pickups")
    )


def next_action_ids(
    labelled: DataFrame, pending: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Return one `id` per wave: the true next action if labelled, else the top-ranked candidate."""
    best_pending = best_per_wave(pending, order_by)
    return labelled.filter("target = 1").select("id").union(best_pending.select("id"))


def next_action_rows(ids: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate rows with the given ids."""
    return lookup_join(ids, candidates, ["id"], "inner")


def _sort_key(order_by: Sequence[Column]) -> Column:
    return struct(
        *[key.alias(f"key_{index}") for index, key in enumerate(order_by)], "line_id"
    )
