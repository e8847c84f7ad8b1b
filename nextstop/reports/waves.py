"""Row counts for the history/candidate split, and checks for waves that would be mislabelled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from nextstop.functions.actions import (
    all_not_null,
    in_wave,
    is_delivery,
    is_pending,
    is_pickup,
    is_test,
    has_valid_time,
    is_train,
    wave_key,
)
from nextstop.operators.metrics import ensure_report_rows
from nextstop.operators.ordering import (
    OrderedGroups,
    group_min,
    max_before,
    running_sum,
)
from nextstop.operators.samples import SplitRule, ordered_waves
from nextstop.schemas import ALL, DAY_WAVE_KEY, STOP_KEY, WAVE_KEY

INTEGRITY_ERROR_COLUMNS = (
    "n_repeated",
    "n_backward",
    "n_untimed",
    "n_odd_stop",
    "n_unpicked",
)


def split_counts(actions: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Count every row as candidate, history, short-wave or null-key, with subtotals."""
    wave_sizes = actions.groupBy(*WAVE_KEY).agg(
        count("*").alias("size"), count_if(is_pending()).alias("n_pending")
    )
    size = col("size")
    is_eligible = in_wave() & (is_test() | rule.keeps(size))
    n_candidates = when(is_test(), col("n_pending")).otherwise(rule.n_candidates(size))
    counts = wave_sizes.rollup("dataset", "file_date").agg(
        F.sum(size).alias("n_rows"),
        count_if(in_wave()).alias("n_waves"),
        _sum_if(is_eligible, n_candidates).alias("n_candidates"),
        _sum_if(is_eligible, size - n_candidates).alias("n_history"),
        _sum_if(in_wave() & ~is_eligible, size).alias("n_short"),
        _sum_if(~in_wave(), size).alias("n_keyless"),
    )
    return ensure_report_rows(counts.fillna(ALL), dataset=[ALL], file_date=[ALL])


def split_ratio_comparison(
    actions: DataFrame, percents: Sequence[int] = (55, 60)
) -> DataFrame:
    """Count the train waves, candidates and history rows retained per split ratio and day."""
    wave_sizes = (
        actions.filter(is_train() & in_wave())
        .groupBy(*WAVE_KEY)
        .agg(count("*").alias("size"))
    )
    n_candidates = expr("size * ratio_percent DIV 100")
    is_eligible = n_candidates >= SplitRule().min_candidates
    return (
        wave_sizes.withColumn("ratio_percent", explode(lit(list(percents))))
        .groupBy("ratio_percent", "file_date")
        .agg(
            count("*").alias("n_waves"),
            count_if(is_eligible).alias("n_kept"),
            _sum_if(is_eligible, n_candidates).alias("n_candidates"),
            _sum_if(is_eligible, col("size") - n_candidates).alias("n_history"),
        )
    )


def wave_key_collisions(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Return each wave's string key and how many waves would share it without separators."""
    waves = (
        actions.select(*DAY_WAVE_KEY)
        .union(distances.select(*DAY_WAVE_KEY))
        .filter(in_wave())
        .distinct()
    )
    with_keys = waves.withColumns({"wave_key": wave_key(), "legacy_key": wave_key("")})
    # Window partitions stay small: a key has at most one courier/wave split per digit.
    return with_keys.withColumn(
        "n_sharing", count("*").over(Window.partitionBy("legacy_key"))
    )


def wave_integrity(actions: DataFrame) -> DataFrame:
    """Find waves with duplicate, out-of-order, untimed or malformed actions, or missing pickups."""
    wave_actions = actions.filter(in_wave())
    timed_record = when(has_valid_time(), struct("line_id", "expect_time"))
    annotated = ordered_waves(actions).annotate(
        wave_actions, previous=max_before(timed_record)
    )
    annotated = OrderedGroups(
        actions, [*WAVE_KEY, "tracking_id"], ["line_id"]
    ).annotate(annotated, first_pickup=group_min(when(is_pickup(), col("line_id"))))
    has_order = col("tracking_id").isNotNull()
    has_prior_pickup = coalesce(col("first_pickup") < col("line_id"), lit(False))
    is_out_of_order = has_valid_time() & (
        col("expect_time") < col("previous.expect_time")
    )
    per_stop = annotated.groupBy(*WAVE_KEY, *STOP_KEY).agg(
        count("*").alias("n_rows"),
        when(all_not_null(*STOP_KEY), count("*") - 1).otherwise(0).alias("n_repeated"),
        count_if(is_out_of_order).alias("n_backward"),
        count_if(~has_valid_time() & ~is_pending()).alias("n_untimed"),
        count_if(~has_order | ~(is_pickup() | is_delivery())).alias("n_odd_stop"),
        count_if(
            has_valid_time() & is_delivery() & has_order & ~has_prior_pickup
        ).alias("n_unpicked"),
    )
    per_wave = per_stop.groupBy(*WAVE_KEY).agg(
        *[F.sum(c).alias(c) for c in ("n_rows", *INTEGRITY_ERROR_COLUMNS)]
    )
    return per_wave.filter(greatest(*INTEGRITY_ERROR_COLUMNS) > 0)


def wave_summary(actions: DataFrame) -> DataFrame:
    """Summarize each wave's size, time span, and peak and final load (orders being carried)."""
    valid_time = when(has_valid_time(), col("expect_time"))
    affects_load = has_valid_time() & col("tracking_id").isNotNull()
    first_load_line_id = F.min(when(affects_load, col("line_id")))
    stops = (
        actions.filter(in_wave())
        .groupBy(*WAVE_KEY, *STOP_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min(valid_time).alias("start_time"),
            F.max(valid_time).alias("end_time"),
            coalesce(first_load_line_id, F.min("line_id")).alias("line_id"),
            bool_or(affects_load).alias("moves_load"),
        )
    )
    load_delta = (
        when(~col("moves_load"), 0).when(is_pickup(), 1).when(is_delivery(), -1)
    )
    with_load = ordered_waves(actions).annotate(stops, load=running_sum(load_delta))
    return with_load.groupBy(*WAVE_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("tracking_id").alias("n_orders"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        greatest(F.max("load"), lit(0)).alias("peak_load"),
        F.sum(load_delta.otherwise(0)).alias("end_load"),
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
