"""Completeness and key uniqueness of the lookup tables, and their impact on the features."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from nextstop.functions.actions import all_not_null, is_test, is_train
from nextstop.operators.features import filter_legs_for_moves
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.metrics import ensure_report_rows
from nextstop.operators.ordering import annotate_groups, group_sum, running_sum
from nextstop.operators.skew import find_skewed_groups
from nextstop.schemas import (
    COURIER_DAY_KEY,
    DATASETS,
    DAY_WAVE_KEY,
    DISTANCE_KEY,
    LEG_KEY,
    STOP_KEY,
    WAVE_KEY,
)
from nextstop.session import map_concurrently
from nextstop.sources.inputs import LookupTables
from nextstop.sources.scratch import materialize
from nextstop.sources.tables import Stage

DRIFT_FEATURES = (
    "leg_distance",
    "courier_level",
    "courier_speed",
    "last_time",
    "promise_deliver_time",
    "estimate_pick_time",
)

# A leg more than this many times as long as its reverse is treated as a unit error.
SKEW_FACTOR = 10

# Target number of distance rows per task when pairing legs. Tasks grow to four times this size
# before the partition count exceeds the limit for Spark's unbuffered (bypass merge) shuffle.
LEGS_PER_TASK = 500_000
UNBUFFERED_PARTITIONS = 200


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate non-null keys, with `n_rows` and whether their rows conflict."""
    column_conflicts = [
        coalesce(F.min(name) != F.max(name), lit(False))
        | count(name).between(1, count("*") - 1)
        for name in df.columns
        if name not in key
    ]
    has_conflict = reduce(operator.or_, column_conflicts, lit(False))
    per_key = df.filter(all_not_null(*key)).groupBy(*key)
    key_counts = per_key.agg(
        count("*").alias("n_rows"), has_conflict.alias("conflicting")
    )
    return key_counts.filter("n_rows > 1")


def key_conflicts(lookups: LookupTables, stage: Stage) -> DataFrame:
    """Summarize join key uniqueness per lookup table and write the duplicate keys to `stage`."""

    def check_table(spec: tuple[str, DataFrame, Sequence[str]]) -> DataFrame:
        name, df, key = spec
        duplicates = stage.overwrite(
            f"repeated_keys/{name}", find_duplicate_keys(df, key)
        )
        combined = union_tables(
            df.select(all_not_null(*key).alias("has_key")),
            duplicates.select(col("n_rows").alias("copies"), "conflicting"),
        )
        n_with_key = count_if("has_key")
        return combined.agg(
            lit(name).alias("table_name"),
            count("has_key").alias("n_rows"),
            count_if(~col("has_key")).alias("n_null_key"),
            (n_with_key - coalesce(F.sum(col("copies") - 1), lit(0))).alias("n_keys"),
            count("copies").alias("n_repeated"),
            count_if("conflicting").alias("n_conflicting"),
            coalesce(F.max("copies"), least(n_with_key, lit(1))).alias("max_rows"),
        )

    table_specs = [
        ("delivery_orders", lookups.orders, ["tracking_id"]),
        ("stop_distances", lookups.distances, DISTANCE_KEY),
        ("courier_days", lookups.couriers, COURIER_DAY_KEY),
    ]
    return union_tables(*map_concurrently(stage.spark, check_table, table_specs))


def join_coverage(candidates: DataFrame, lookups: LookupTables) -> DataFrame:
    """Count the candidates per day that are unmatched or fan out in the feature joins.

    Matches are pre-aggregated per join key, so the fanned-out rows are never built.
    """
    joined = candidates = materialize(
        candidates.select("dataset", "last_line_id", *LEG_KEY)
    )
    for count_col, lookup, key in (
        ("n_legs", filter_legs_for_moves(candidates, lookups.distances), LEG_KEY),
        ("n_listings", lookups.orders, ["tracking_id"]),
        ("n_rosters", lookups.couriers, COURIER_DAY_KEY),
    ):
        joined = lookup_join(
            joined, lookup.groupBy(*key).agg(count("*").alias(count_col)), key
        )
    fan_out = expr(
        "coalesce(n_legs, 1) * coalesce(n_listings, 1) * coalesce(n_rosters, 1)"
    )
    return joined.groupBy("dataset", "file_date").agg(
        count("*").alias("n_candidates"),
        count_if(isnull("last_line_id")).alias("n_no_state"),
        count_if(isnull("n_legs")).alias("n_no_distance"),
        count_if(isnull("n_listings")).alias("n_no_order"),
        count_if(isnull("n_rosters")).alias("n_no_courier"),
        count_if(fan_out > 1).alias("n_multiplied"),
        F.sum(fan_out).alias("n_feature_rows"),
    )


def distance_matrix_audit(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Count the known, missing and highly asymmetric legs between the stops of each wave."""
    n_tasks = math.ceil(distances.count() / LEGS_PER_TASK)
    shuffle_partitions = int(
        distances.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions, min(n_tasks, UNBUFFERED_PARTITIONS), math.ceil(n_tasks / 4)
    )

    def repartition_by_stop(df: DataFrame, *stop_cols: str) -> DataFrame:
        # An explicit count also prevents AQE from coalescing partitions by their compressed size.
        return df.repartition(
            *([n_partitions] if n_tasks > 1 else []), *DAY_WAVE_KEY, *stop_cols
        )

    stop = when(all_not_null(*STOP_KEY), _stop_struct(*STOP_KEY))
    stops = actions.filter(all_not_null(*DAY_WAVE_KEY)).select(
        *WAVE_KEY, stop.alias("stop")
    )
    stops = repartition_by_stop(stops, "stop").distinct()

    # Aggregate both directions of a leg into one row to halve the table and avoid a self-join.
    source = _stop_struct("tracking_id", "source_type")
    target = _stop_struct("target_tracking_id", "target_type")
    low = least(source, target).alias("low")
    high = greatest(source, target).alias("high")
    legs = distances.filter(
        all_not_null(*DISTANCE_KEY, "leg_distance") & (source != target)
    )
    legs = legs.select(
        *DAY_WAVE_KEY, low, high, (source < target).alias("is_out"), "leg_distance"
    )
    low_stops = stops.withColumnRenamed("stop", "low")
    low_key = [*DAY_WAVE_KEY, "low"]

    forward = F.min(when(col("is_out"), col("leg_distance")))
    backward = F.min(when(~col("is_out"), col("leg_distance")))
    directions = (forward, backward), (backward, forward)
    n_directions = sum(leg.isNotNull().cast("int") for leg, _ in directions)
    n_asymmetric = sum(
        (leg > SKEW_FACTOR * reverse).cast("int") for leg, reverse in directions
    )

    def aggregate_pairs(*stop_cols: str) -> DataFrame:
        per_pair = repartition_by_stop(legs, *stop_cols).groupBy(*low_key, "high")
        return per_pair.agg(n_directions.alias("known"), n_asymmetric.alias("lopsided"))

    if find_skewed_groups(distances, DAY_WAVE_KEY) is None:
        # No wave is skewed, so the aggregation and the join can share one shuffle.
        pairs = aggregate_pairs("low").join(low_stops, low_key)
    else:
        pairs = lookup_join(aggregate_pairs("low", "high"), low_stops, low_key, "inner")
    sums = [F.sum(name).alias(name) for name in ("known", "lopsided")]
    high_stops = stops.withColumnRenamed("stop", "high")
    high_key = [*WAVE_KEY, "high"]
    pairs = (
        repartition_by_stop(pairs.drop("low"), "high")
        .groupBy(high_key)
        .agg(*sums)
        .join(high_stops, high_key)
    )

    n_stops = count("stop")
    n_known = coalesce(F.sum("known"), lit(0))
    return (
        union_tables(stops, pairs.select(*WAVE_KEY, "known", "lopsided"))
        .groupBy(*WAVE_KEY)
        .agg(
            n_stops.alias("n_stops"),
            n_known.alias("n_known"),
            (n_stops * (n_stops - 1) - n_known).alias("n_missing"),
            coalesce(F.sum("lopsided"), lit(0)).alias("n_lopsided"),
        )
    )


def feature_drift(
    features: DataFrame, feature_cols: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute each numeric feature's null rate and mean in train and test, and the exact
    Kolmogorov-Smirnov distance (`max_gap`) between the two distributions.
    """
    numeric = features.select(
        "dataset", *[col(name).cast("double") for name in feature_cols]
    )
    value_counts = (
        numeric.unpivot("dataset", list(feature_cols), "feature", "value")
        .groupBy("feature", "value")
        .agg(count_if(is_train()).alias("train"), count_if(is_test()).alias("test"))
    )
    non_null_counts = {
        name: when(isnotnull("value"), col(name)).otherwise(0) for name in DATASETS
    }
    cumulative = annotate_groups(
        value_counts,
        ["feature"],
        ["value"],
        **{f"{name}_upto": running_sum(non_null_counts[name]) for name in DATASETS},
        **{f"{name}_total": group_sum(non_null_counts[name]) for name in DATASETS},
    )
    cdf_diff = try_divide("train_upto", "train_total") - try_divide(
        "test_upto", "test_total"
    )
    null_rates = [
        try_divide(F.sum(col(name) - n_non_null), F.sum(name)).alias(
            f"{name}_null_share"
        )
        for name, n_non_null in non_null_counts.items()
    ]
    means = [
        try_divide(F.sum(col("value") * n_non_null), F.sum(n_non_null)).alias(
            f"{name}_mean"
        )
        for name, n_non_null in non_null_counts.items()
    ]
    ks_distance = F.max(F.abs(cdf_diff)).alias("max_gap")
    drift = cumulative.groupBy("feature").agg(*null_rates, *means, ks_distance)
    return ensure_report_rows(drift, feature=feature_cols)


def _stop_struct(order_col: str, type_col: str) -> Column:
    return struct(col(order_col).alias("order"), col(type_col).alias("kind"))
