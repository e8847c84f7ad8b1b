"""Point-in-time historical delay features per shop, area and courier.

An order's pickup delay is known once it is picked up, and its delivery delay once it is delivered.
Each candidate gets the mean of the delays known strictly before its wave's last action, so no
future data leaks into the features. To avoid a range join, delay records and candidates are
unioned into one timeline per shop, area or courier and aggregated with running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from nextstop.functions.actions import (
    all_not_null,
    is_delivery,
    is_pickup,
    has_valid_time,
)
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.ordering import annotate_groups, running_sum
from nextstop.schemas import CANDIDATE_KEY
from nextstop.session import map_concurrently
from nextstop.sources.scratch import materialize

# Maps each dimension to its key column and the action whose delays are aggregated.
DELAY_DIMENSIONS = {
    "shop": ("shop_id", "pickup"),
    "area": ("aoi_id", "delivery"),
    "courier": ("courier_id", "delivery"),
}


def order_delay_records(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each order's shop, area, delivering courier, and `pickup` and `delivery` structs.

    Each struct holds `delay` in seconds and its `known_at` time, and is null if either is missing.
    """
    delivery_event = struct("expect_time", "line_id", "courier_id")
    completed_actions = actions.filter(has_valid_time()).select(
        "tracking_id",
        when(is_pickup(), col("expect_time")).alias("picked"),
        when(is_delivery(), delivery_event).alias("delivered"),
    )
    order_cols = ["shop_id", "aoi_id", "estimate_pick_time", "promise_deliver_time"]
    combined = union_tables(
        completed_actions, orders.select("tracking_id", *order_cols)
    )
    per_order = (
        combined.filter(all_not_null("tracking_id"))
        .groupBy("tracking_id")
        .agg(
            *[F.min(name).alias(name) for name in ("picked", "delivered", *order_cols)]
        )
    )

    def build_delay_sql(actual: str, planned: str) -> str:
        fields = f"{actual} AS known_at, {actual} - {planned} AS delay"
        return f"if({actual} - {planned} IS NULL, NULL, struct({fields}))"

    return per_order.selectExpr(
        "tracking_id",
        "shop_id",
        "aoi_id",
        "delivered.courier_id",
        f"{build_delay_sql('picked', 'estimate_pick_time')} AS pickup",
        f"{build_delay_sql('delivered.expect_time', 'promise_deliver_time')} AS delivery",
    )


def historical_delay_features(
    candidates: DataFrame, actions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute `n_<dimension>` and `<dimension>_delay` as of each candidate's `last_time`.

    Covers all `DELAY_DIMENSIONS` and always excludes the candidate's own order. Null keys never
    match, and the mean is null when there are no prior records.
    """
    records = materialize(order_delay_records(actions, orders))
    own_order_records = records.withColumnRenamed("courier_id", "delivered_by")
    df = candidates.select(*CANDIDATE_KEY, "tracking_id", "last_time")
    df = materialize(lookup_join(df, own_order_records, ["tracking_id"]))

    def compute_totals(dimension: str) -> DataFrame:
        return _prior_delay_totals(df, records, *DELAY_DIMENSIONS[dimension])

    totals = map_concurrently(df.sparkSession, compute_totals, DELAY_DIMENSIONS)
    for (dimension, (key, action)), totals_df in zip(DELAY_DIMENSIONS.items(), totals):
        record_key = "delivered_by" if dimension == "courier" else key
        includes_own_order = (
            f"coalesce({record_key} = {key} AND {action}.known_at < last_time, false)"
        )
        n_other_orders = f"coalesce(n_before, 0) - int({includes_own_order})"
        delay_sum = f"delay_before - if({includes_own_order}, {action}.delay, 0)"
        features = {
            f"n_{dimension}": expr(n_other_orders),
            f"{dimension}_delay": expr(f"try_divide({delay_sum}, {n_other_orders})"),
        }
        df = lookup_join(df, totals_df, [key, "last_time"]).withColumns(features)
        df = df.drop("n_before", "delay_before")
    return df.drop(*own_order_records.columns)


def _prior_delay_totals(
    df: DataFrame, records: DataFrame, key: str, action: str
) -> DataFrame:
    """Return the count and sum of strictly earlier delays for each `key` and `last_time` in `df`."""
    delay_events = records.select(key, f"{action}.*").withColumnRenamed(
        "known_at", "last_time"
    )
    timeline = (
        union_tables(delay_events, df.select(key, "last_time"))
        .filter(all_not_null(key, "last_time"))
        .groupBy(key, "last_time")
        .agg(
            count("delay").alias("n"),
            expr("coalesce(sum(delay), 0) AS total"),
            expr("bool_or(delay IS NULL) AS is_asked"),
        )
    )
    running_sums = {
        f"{name}_through": running_sum(col(name)) for name in ("n", "total")
    }
    cumulative = annotate_groups(timeline, [key], ["last_time"], **running_sums).filter(
        "is_asked"
    )
    return cumulative.selectExpr(
        key,
        "last_time",
        "n_through - n AS n_before",
        "total_through - total AS delay_before",
    )
