"""Error between estimated and actual pickup times, per shop.

Every pickup of an order is compared with every estimate for it. Duplicate rows are first
collapsed into one weighted row. If both sides still have a hot key, such as a placeholder order
ID, the same metrics are computed from running sums instead of a many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    try_add,
    when,
)

from nextstop.functions.actions import all_not_null, is_pickup, has_valid_time
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.ordering import (
    WindowAggregate,
    annotate_groups,
    group_max,
    group_min,
    group_sum,
    running_sum,
)
from nextstop.session import map_concurrently
from nextstop.sources.scratch import materialize

# Use the pairwise join only if one side has at most this many rows per order, which bounds the
# join output to this multiple of the other side's row count.
MAX_PAIRWISE_JOIN_ROWS = 64

# Each iteration of the median search splits its range into about this many intervals.
MEDIAN_SEARCH_INTERVALS = 16

MAX_BIGINT = 2**63 - 1


def pickup_estimate_error(
    actions: DataFrame,
    orders: DataFrame,
    max_rows_to_pair: int = MAX_PAIRWISE_JOIN_ROWS,
) -> DataFrame:
    """Compute `n_pairs` per shop, with `mae`, `bias` and exact lower `median_error` in seconds."""
    valid_pickups = actions.filter(
        is_pickup() & has_valid_time() & all_not_null("tracking_id")
    )
    valid_orders = orders.filter(
        (col("estimate_pick_time") > 0) & all_not_null("tracking_id", "shop_id")
    )
    time = expr("expect_time AS time")
    estimate = expr("estimate_pick_time AS estimate")
    weighted_dfs = [
        valid_pickups.groupBy("tracking_id", time).agg(count("*").alias("n_pickups")),
        valid_orders.groupBy("tracking_id", "shop_id", estimate).agg(
            count("*").alias("n_listings")
        ),
    ]
    pickups, estimates = map_concurrently(
        actions.sparkSession, materialize, weighted_dfs
    )
    use_pairwise_join = any(
        side.groupBy("tracking_id")
        .count()
        .filter(col("count") > max_rows_to_pair)
        .isEmpty()
        for side in (estimates, pickups)
    )
    return (
        _error_stats_from_pairs if use_pairwise_join else _error_stats_from_running_sums
    )(pickups, estimates)


def _error_stats_from_pairs(pickups: DataFrame, estimates: DataFrame) -> DataFrame:
    errors = (
        lookup_join(pickups, estimates, ["tracking_id"], "inner")
        .groupBy("shop_id", expr("time - estimate AS error"))
        .agg(expr("sum(n_pickups * n_listings) AS weight"))
    )
    weight = col("weight")
    cumulative = annotate_groups(
        errors,
        ["shop_id"],
        ["error"],
        upto=running_sum(weight),
        total=group_sum(weight),
    )
    return cumulative.groupBy("shop_id").agg(
        expr("sum(weight) AS n_pairs"),
        expr("sum(abs(double(error)) * weight) / sum(weight) AS mae"),
        expr("sum(double(error) * weight) / sum(weight) AS bias"),
        expr("min(error) FILTER (WHERE 2 * upto >= total) AS median_error"),
    )


def _error_stats_from_running_sums(
    pickups: DataFrame, estimates: DataFrame
) -> DataFrame:
    n_pickups = coalesce("n_pickups", lit(0))
    weighted_time = n_pickups * col("time").cast("decimal(19, 0)")
    pickup_time = when(n_pickups > 0, col("time"))
    with_pickup_stats = _aggregate_pickups_as_of(
        estimates.withColumn("time", col("estimate")),
        pickups,
        n_early=running_sum(n_pickups),
        n_all=group_sum(n_pickups),
        seconds_early=running_sum(weighted_time),
        seconds_all=group_sum(weighted_time),
        first=group_min(pickup_time),
        last=group_max(pickup_time),
    )
    estimate = col("estimate").cast("decimal(19, 0)")
    n_listings = col("n_listings")
    error_sum = col("seconds_all") - estimate * col("n_all")
    early_error_sum = col("seconds_early") - estimate * col("n_early")
    abs_error_sum = error_sum - 2 * early_error_sum
    n_pairs = F.sum(n_listings * col("n_all"))
    shop_stats = materialize(
        with_pickup_stats.filter("n_all > 0")
        .groupBy("shop_id")
        .agg(
            n_pairs.alias("n_pairs"),
            (F.sum(abs_error_sum.cast("double") * n_listings) / n_pairs).alias("mae"),
            (F.sum(error_sum.cast("double") * n_listings) / n_pairs).alias("bias"),
            expr("min(first - estimate) AS low"),
            expr("max(last - estimate) AS high"),
        )
    )
    while not (unconverged := shop_stats.filter("low < high")).isEmpty():
        narrowed = _narrow_median_bounds(unconverged, pickups, estimates)
        shop_stats = materialize(shop_stats.filter("low = high").unionByName(narrowed))
    return shop_stats.drop("high").withColumnRenamed("low", "median_error")


def _narrow_median_bounds(
    shop_stats: DataFrame, pickups: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Narrow each `low` to `high` range using cumulative pair counts at thresholds within it."""
    step = f"greatest(high DIV {MEDIAN_SEARCH_INTERVALS} - low DIV {MEDIAN_SEARCH_INTERVALS}, 1)"
    thresholds = shop_stats.withColumn(
        "error", explode(expr(f"sequence(low, high, {step})"))
    )
    cutoff_time = coalesce(try_add("estimate", "error"), lit(MAX_BIGINT))
    probes = lookup_join(estimates, thresholds, ["shop_id"], "inner").withColumn(
        "time", cutoff_time
    )
    cumulative = _aggregate_pickups_as_of(
        probes, pickups, n_upto=running_sum(coalesce("n_pickups", lit(0)))
    )
    return (
        cumulative.groupBy(thresholds.columns)
        .agg(expr("2 * sum(n_listings * n_upto) >= n_pairs AS has_half"))
        .groupBy(shop_stats.drop("low", "high").columns)
        .agg(
            expr("max(if(has_half, low, error + 1)) AS low"),
            expr("min(if(has_half, error, high)) AS high"),
        )
    )


def _aggregate_pickups_as_of(
    probes: DataFrame, pickups: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    """Add window aggregates over each probe's order pickups, as of its `time` (inclusive)."""
    combined = union_tables(pickups, probes).withColumn("is_probe", isnull("n_pickups"))
    annotated = annotate_groups(
        combined, ["tracking_id"], ["time", "is_probe"], **aggregates
    )
    return annotated.filter("is_probe")
