"""Approximate profiles of full tables from mergeable sketches with documented error bounds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from nextstop.functions.actions import all_not_null
from nextstop.functions.arrays import array_literal, with_binary_search_index
from nextstop.operators.metrics import roc_auc, ensure_report_rows, with_total_group
from nextstop.sources.scratch import materialize

# A global aggregation merges one partial sketch per task, so cap the number of partitions.
MAX_SUMMARIES = 8192

# A quantile sketch with accuracy n has a relative rank error of at most 1/n. Per-courier
# sketches use a lower accuracy because there are many of them.
QUANTILE_ACCURACY = 2500
COURIER_QUANTILE_ACCURACY = 500

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

# Frequent-items sketches of this size have a count error below 0.1% of the total count.
TRACKED_ITEMS = 4096

AUC_BINS = 256


def quantile_cuts(
    df: DataFrame, features: Sequence[str], n_bins: int = 255
) -> DataFrame:
    """Return the `n_bins - 1` equal-frequency bin boundaries of each feature that has values."""
    values = df.select(*[col(name).cast("double") for name in features])
    summaries = [
        struct(
            lit(name).alias("feature"),
            _quantile_boundaries(col(name), n_bins).alias("cuts"),
            count(name).alias("n_values"),
        )
        for name in features
    ]
    aggregated = values.coalesce(MAX_SUMMARIES).agg(
        array(*summaries).alias("summaries")
    )
    boundaries = aggregated.select(inline("summaries")).select("*", posexplode("cuts"))
    return boundaries.select(
        "feature",
        (col("pos") + 1).alias("cut_no"),
        col("col").alias("cut_value"),
        "n_values",
    )


def courier_leg_percentiles(distances: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum leg distance per courier."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "leg_distance", [*quantiles.values()], COURIER_QUANTILE_ACCURACY
    )
    return (
        distances.filter(all_not_null("courier_id", "leg_distance"))
        .groupBy("courier_id")
        .agg(
            count("*").alias("n_legs"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("leg_distance").alias("max_distance"),
        )
    )


def daily_key_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog `sketch` and the exact `n_values` count per column and day."""
    # Hash the values first because the sketch would ignore empty strings.
    hashes = [when(isnotnull(name), xxhash64(name)).alias(name) for name in columns]
    return (
        df.select("file_date", *hashes)
        .unpivot("file_date", list(columns), "column_name", "value")
        .groupBy("column_name", "file_date")
        .agg(
            count("value").alias("n_values"),
            hll_sketch_agg("value", HLL_PRECISION).alias("sketch"),
        )
    )


def approx_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and overall distinct counts per column from `daily_key_sketches` output."""
    return (
        with_total_group(sketches, "file_date")
        .groupBy("column_name", "file_date")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_frequency: float = 0.01
) -> DataFrame:
    """Return all values with relative frequency of at least `min_frequency`, none below half it."""
    cutoff = 0.75 * min_frequency
    max_items_tracked = max(TRACKED_ITEMS, round(40 / min_frequency))
    top_k = expr(
        f"approx_top_k(`{column}`, {round(2 / min_frequency)}, {max_items_tracked})"
    )
    values = df.select(column).filter(all_not_null(column)).coalesce(MAX_SUMMARIES)
    summary = values.agg(top_k.alias("top"), count("*").alias("n_values"))
    item_counts = summary.select("n_values", inline("top"))
    return item_counts.filter(col("count") >= cutoff * col("n_values")).select(
        lit(column).alias("column_name"),
        col("item").cast("string").alias("key_value"),
        col("count").alias("n_rows"),
        "n_values",
    )


def next_action_signals() -> dict[str, Column]:
    """Return baseline signals over the feature table; a smaller value predicts the next action."""
    last_time = col("last_time")
    return {
        "leg_distance": col("leg_distance"),
        "courier_speed": col("courier_speed"),
        "promise_slack": col("promise_deliver_time").cast("double") - last_time,
        "pick_slack": col("estimate_pick_time").cast("double") - last_time,
    }


def compute_binned_auc(labelled: DataFrame, signals: Mapping[str, Column]) -> DataFrame:
    """Compute each signal's ROC AUC to within 0.003, where a smaller value predicts `target` 1.

    Values are binned at quantiles of the positives, and a value equal to a boundary gets its own
    bin. Only pairs that share a bin between two boundaries are miscounted, by half a pair each,
    and such a bin holds at most about 1/256 of the positives, regardless of outliers.
    """
    columns = [value.cast("double").alias(name) for name, value in signals.items()]
    values = materialize(labelled.select("target", *columns))
    values = values.unpivot("target", list(signals), "signal_name", "value").dropna()
    boundaries = (
        values.filter("target = 1")
        .coalesce(MAX_SUMMARIES)
        .groupBy("signal_name")
        .agg(_quantile_boundaries(col("value"), AUC_BINS).alias("cuts"))
    )
    with_boundaries = values.join(broadcast(boundaries), "signal_name", "left")
    indexed = with_binary_search_index(
        with_boundaries, "place", col("cuts"), col("value"), AUC_BINS - 1
    )
    is_on_boundary = get("cuts", col("place") - 1).eqNullSafe(col("value"))
    binned = indexed.withColumn("score", is_on_boundary.cast("int") - 2 * col("place"))
    return ensure_report_rows(
        roc_auc(binned, ["signal_name"]), signal_name=list(signals)
    )


def _quantile_boundaries(value: Column, n_bins: int) -> Column:
    probabilities = array_literal(
        [i / n_bins for i in range(1, n_bins)], "array<double>"
    )
    return percentile_approx(value, probabilities, QUANTILE_ACCURACY)
