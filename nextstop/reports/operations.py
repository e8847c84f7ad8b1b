"""Operational reports on the legs couriers traveled and on planned versus actual order times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from nextstop.functions.actions import (
    all_not_null,
    in_wave,
    is_delivery,
    is_pickup,
    has_valid_time,
)
from nextstop.functions.days import parse_day
from nextstop.operators.features import order_deadlines, with_leg_length
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.ordering import max_before
from nextstop.operators.samples import state_struct, ordered_waves
from nextstop.schemas import ALL, COURIER_DAY_KEY, MISSING_TEXT, STOP_KEY, WAVE_KEY
from nextstop.sources.scratch import materialize

# Grain labels for the cube over weather and courier level, indexed by grouping ID.
ROLLUP_LEVELS = ("both", "weather", "level", "total")

WEEK_DAYS = 7


def route_legs(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Return each leg between a wave's consecutive timestamped actions, with distance and speed."""
    timed_actions = actions.filter(in_wave() & has_valid_time()).select(
        "line_id", *WAVE_KEY, *STOP_KEY, "expect_time"
    )
    with_origin = ordered_waves(actions).annotate(
        timed_actions, origin=max_before(state_struct())
    )
    moves = with_origin.filter(isnotnull("origin")).select(
        *timed_actions.columns, "origin.*"
    )
    duration = col("expect_time") - col("last_time")
    return with_leg_length(moves, distances).select(
        "line_id",
        col("last_line_id").alias("from_line_id"),
        *WAVE_KEY,
        "leg_distance",
        duration.alias("duration_seconds"),
        when(duration > 0, col("leg_distance") / duration).alias("speed"),
    )


def order_timeline(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the planned and actual times of every order in `orders`, `actions` or both."""
    actual = actions.select(
        "tracking_id",
        lit(False).alias("listed"),
        when(has_valid_time() & is_pickup(), col("expect_time")).alias("pick_time"),
        when(has_valid_time() & is_delivery(), col("expect_time")).alias(
            "deliver_time"
        ),
    )
    planned = orders.select(
        "tracking_id",
        lit(True).alias("listed"),
        col("estimate_pick_time").alias("estimate_time"),
        col("promise_deliver_time").alias("promise_time"),
    )
    time_cols = ("estimate_time", "promise_time", "pick_time", "deliver_time")
    timeline = (
        union_tables(actual, planned)
        .filter(all_not_null("tracking_id"))
        .groupBy("tracking_id")
        .agg(
            bool_or("listed").alias("listed"),
            count_if(~col("listed")).alias("n_actions"),
            *[F.min(name).alias(name) for name in time_cols],
        )
    )
    status = (
        when(isnotnull("deliver_time"), "delivered")
        .when(isnotnull("pick_time"), "picked")
        .when(col("n_actions") > 0, "waiting")
        .otherwise("unassigned")
    )
    late_seconds = col("deliver_time") - col("promise_time")
    return timeline.withColumns({"late_seconds": late_seconds, "status": status})


def first_deliveries(actions: DataFrame) -> DataFrame:
    """Return the courier, day and `deliver_time` of each order's first timestamped delivery row."""
    deliveries = actions.filter(
        is_delivery() & has_valid_time() & all_not_null("tracking_id")
    )
    record = struct(*COURIER_DAY_KEY, col("expect_time").alias("deliver_time"))
    first_records = deliveries.groupBy("tracking_id").agg(
        min_by(record, "line_id").alias("line")
    )
    return first_records.select("tracking_id", "line.*")


def late_delivery_rollup(
    actions: DataFrame, orders: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Compute late delivery rate and mean delay by weather and courier level, with subtotals."""
    deadlines = orders.groupBy("tracking_id").agg(
        F.min("promise_deliver_time").alias("promise_time"),
        coalesce(F.min("weather_grade"), lit(MISSING_TEXT)).alias("weather_grade"),
    )
    delay = col("deliver_time") - col("promise_time")
    # Pre-aggregate per courier and day before joining the couriers table, so a shared account
    # (a hot key) contributes a few rows to that join instead of all its orders.
    per_courier_day = (
        first_deliveries(actions)
        .join(deadlines.filter(all_not_null("promise_time")), "tracking_id")
        .groupBy(*COURIER_DAY_KEY, "weather_grade")
        .agg(
            count("*").alias("n_orders"),
            count_if(delay > 0).alias("n_late"),
            F.sum(when(delay > 0, delay.cast("double"))).alias("late_seconds"),
        )
    )
    level = F.max("courier_level").cast("string").alias("courier_level")
    with_level = lookup_join(
        per_courier_day, couriers.groupBy(*COURIER_DAY_KEY).agg(level), COURIER_DAY_KEY
    )
    cube = (
        with_level.fillna(MISSING_TEXT, ["courier_level"])
        .cube("weather_grade", "courier_level")
        .agg(
            lit(list(ROLLUP_LEVELS))[grouping_id().cast("int")].alias("grain"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_late").alias("n_late"),
            (F.sum("n_late") / F.sum("n_orders")).alias("late_share"),
            try_divide(F.sum("late_seconds"), F.sum("n_late")).alias(
                "mean_late_seconds"
            ),
        )
    )
    return cube.fillna(ALL).select(
        "grain", *[name for name in cube.columns if name != "grain"]
    )


def courier_scorecard(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Count total and late deliveries per courier and day, with trailing-week sums and day rank."""
    daily_counts = materialize(
        first_deliveries(actions)
        .filter(all_not_null("courier_id"))
        .join(order_deadlines(orders), "tracking_id", "left")
        .groupBy(*COURIER_DAY_KEY)
        .agg(
            count("*").alias("n_deliveries"),
            count_if(col("deliver_time") > col("promise_time")).alias("n_late"),
        )
    )
    # Rank from a histogram of the counts to avoid shuffling all of a day's couriers to one task.
    rank_window = Window.partitionBy("file_date").orderBy(desc("n_deliveries"))
    day_rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = daily_counts.groupBy("file_date", "n_deliveries").count()
    ranks = ranks.select("file_date", "n_deliveries", day_rank.alias("day_rank"))

    epoch_day = unix_date(parse_day(col("file_date")))
    week_window = (
        Window.partitionBy("courier_id").orderBy(epoch_day).rangeBetween(-WEEK_DAYS, -1)
    )
    with_week_totals = daily_counts.withColumns(
        {
            "week_deliveries": coalesce(
                F.sum("n_deliveries").over(week_window), lit(0)
            ),
            "week_late": coalesce(F.sum("n_late").over(week_window), lit(0)),
        }
    )
    return lookup_join(with_week_totals, ranks, ["file_date", "n_deliveries"])
