"""Enrich each candidate with its wave's last state and its leg, order and courier features.

All joins are left joins on explicit keys. Unmatched candidates get nulls, and a candidate with
multiple matches produces one row per combination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextstop.functions.actions import quoted
from nextstop.operators.joins import (
    lookup_join,
    skew_safe_lookup_join,
    filter_by_keys,
    prefilter_by_keys,
)
from nextstop.operators.samples import (
    Samples,
    SplitRule,
    assign_ids,
    candidates_with_state,
    last_state,
    filter_days,
    rows_per_date,
)
from nextstop.schemas import COURIER_DAY_KEY, LEG_KEY, WAVE_KEY
from nextstop.sources.inputs import LookupTables
from nextstop.sources.scratch import materialize

ORDER_FEATURES = (
    "weather_grade",
    "aoi_id",
    "shop_id",
    "promise_deliver_time",
    "estimate_pick_time",
)

# Maps the distance table's source and target stop columns to the candidate column names.
LEG_COLUMN_MAPPING = {
    "tracking_id": "last_tracking_id",
    "source_type": "last_action_type",
    "target_tracking_id": "tracking_id",
    "target_type": "action_type",
}


def rekey_distance(distances: DataFrame) -> DataFrame:
    """Rename distance columns so each row is a leg from the last stop to a candidate's stop."""
    return distances.toDF(
        *[LEG_COLUMN_MAPPING.get(name, name) for name in distances.columns]
    )


def filter_legs_for_moves(moves: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the small subset of rekeyed distance rows that the materialized `moves` can match."""
    daily_counts = rows_per_date(moves)
    legs = rekey_distance(filter_days(distances, daily_counts))
    return filter_by_keys(legs, moves, LEG_KEY, sum(daily_counts.values()))


def prune_lookups(actions: DataFrame, lookups: LookupTables) -> LookupTables:
    """Filter the lookup tables to a batch of actions, so small batches avoid full-table shuffles."""
    daily_counts = rows_per_date(actions)
    order_features = lookups.orders.select("tracking_id", *ORDER_FEATURES)
    return LookupTables(
        filter_days(lookups.distances, daily_counts),
        materialize(
            filter_by_keys(
                order_features, actions, ["tracking_id"], sum(daily_counts.values())
            )
        ),
        filter_days(lookups.couriers, daily_counts),
    )


def join_last_state(candidates: DataFrame, history: DataFrame) -> DataFrame:
    return lookup_join(
        candidates, last_state(history).drop("n_history", "last_line_id"), WAVE_KEY
    )


def join_distance(
    rows: DataFrame, distances: DataFrame, is_bucketed: bool = False
) -> DataFrame:
    """Add all distance columns for the leg from the last stop to the row's stop.

    Legs are first prefiltered without a shuffle, using key hashes or a Bloom filter. If neither
    fits in a broadcast, the distances are shuffled only once, by the exact join. A bucketed
    distance table is never shuffled: `rows` is repartitioned to match its buckets.
    """
    daily_counts = rows_per_date(rows)
    legs = _prefix_conflicting_columns(
        rekey_distance(filter_days(distances, daily_counts)), rows, LEG_KEY, "distance"
    )
    prefiltered = prefilter_by_keys(legs, rows, LEG_KEY, sum(daily_counts.values()))
    if is_bucketed:
        joined = rows.join((prefiltered or legs).hint("merge"), list(LEG_KEY), "left")
        return joined.select(
            *map(quoted, dict.fromkeys([*rows.columns, *legs.columns]))
        )
    return skew_safe_lookup_join(
        rows, legs if prefiltered is None else materialize(prefiltered), LEG_KEY
    )


def join_order(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's weather, area, shop and planned times, matching order rows from any date."""
    return skew_safe_lookup_join(
        rows, orders.select("tracking_id", *ORDER_FEATURES), ["tracking_id"]
    )


def join_courier(rows: DataFrame, couriers: DataFrame) -> DataFrame:
    """Add all of the courier's attributes for the row's date."""
    return skew_safe_lookup_join(
        rows,
        _prefix_conflicting_columns(couriers, rows, COURIER_DAY_KEY, "courier"),
        COURIER_DAY_KEY,
    )


def join_lookups(candidates: DataFrame, lookups: LookupTables) -> DataFrame:
    """Join all three lookup tables to candidates that already have their last state columns."""
    return _join_all_lookups(materialize(candidates), lookups)


def build_features(samples: Samples, lookups: LookupTables) -> DataFrame:
    """Build the feature table from the candidate and history tables."""
    return join_lookups(join_last_state(samples.candidates, samples.history), lookups)


def numbered_features(
    actions: DataFrame, lookups: LookupTables, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Build the same table as `build_features` directly from actions, avoiding the history join."""
    candidates = assign_ids(candidates_with_state(actions, rule).drop("last_line_id"))
    return _join_all_lookups(candidates, lookups)


def features_from_actions(
    actions: DataFrame, lookups: LookupTables, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Like `numbered_features`, but omit `id` and `wave_key` to avoid a global sort."""
    return join_lookups(
        candidates_with_state(actions, rule).drop("last_line_id"), lookups
    )


def with_leg_length(moves: DataFrame, distances: DataFrame) -> DataFrame:
    """Add `leg_distance`, the minimum distance recorded for each move's leg, without fan-out."""
    moves = materialize(moves)
    legs = filter_legs_for_moves(moves, distances)
    return lookup_join(
        moves,
        legs.groupBy(*LEG_KEY).agg(F.min("leg_distance").alias("leg_distance")),
        LEG_KEY,
    )


def order_deadlines(orders: DataFrame) -> DataFrame:
    """Return one row per order with its earliest recorded `estimate_time` and `promise_time`."""
    return (
        orders.filter(col("tracking_id").isNotNull())
        .groupBy("tracking_id")
        .agg(
            F.min("estimate_pick_time").alias("estimate_time"),
            F.min("promise_deliver_time").alias("promise_time"),
        )
    )


def _join_all_lookups(candidates: DataFrame, lookups: LookupTables) -> DataFrame:
    with_distance = join_distance(candidates, lookups.distances, lookups.is_bucketed)
    return join_courier(join_order(with_distance, lookups.orders), lookups.couriers)


def _prefix_conflicting_columns(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], source: str
) -> DataFrame:
    """Prefix the non-key columns of `table` with `source` where they also exist in `rows`."""
    conflicting_cols = (set(table.columns) & set(rows.columns)) - set(keys)
    return table.withColumnsRenamed(
        {name: f"{source}_{name}" for name in conflicting_cols}
    )
