"""Evaluate forecasts and routes against actual courier outcomes.

A stop's outcome is its earliest positive reported time, so duplicate reports have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    try_divide,
)

from nextstop.functions.actions import all_not_null, is_pending
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.metrics import (
    mean_abs_error,
    ensure_report_rows,
    with_total_group,
)
from nextstop.operators.ordering import (
    annotate_groups,
    group_size,
    row_position,
    running_sum,
)
from nextstop.schemas import ALL, DAY_WAVE_KEY, STOP_KEY
from nextstop.sources.results import ResultFiles
from nextstop.sources.scratch import materialize

WAVE_STOP = (*DAY_WAVE_KEY, *STOP_KEY)


def stop_outcomes(reports: DataFrame) -> DataFrame:
    """Return the earliest `done_time` per wave and stop, and the first `report_id` to report it."""
    valid_reports = reports.filter(all_not_null(*WAVE_STOP) & (col("done_time") > 0))
    earliest = valid_reports.groupBy(*WAVE_STOP).agg(
        F.min(struct("done_time", "report_id")).alias("at")
    )
    return earliest.select(*WAVE_STOP, "at.*")


def forecast_accuracy(
    result_folder: str, actions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute top-1 accuracy and time error for a published result folder, per day and overall.

    A forecast is scored if any pending stop in its wave has an outcome. It is a hit if its stop
    was completed first (including ties). Its time is compared with the wave's earliest outcome.
    """
    forecasts = ResultFiles.in_folder(actions.sparkSession, result_folder).read()
    pending = actions.filter(is_pending()).select(*WAVE_STOP).distinct()
    completed = materialize(
        lookup_join(pending, stop_outcomes(reports), WAVE_STOP, "inner")
    )
    next_times = completed.groupBy(*DAY_WAVE_KEY).agg(
        F.min("done_time").alias("next_time")
    )
    with_outcomes = lookup_join(
        lookup_join(forecasts, next_times, DAY_WAVE_KEY), completed, WAVE_STOP
    )

    predicted = col("expect_time")
    actual = col("next_time")
    n_hits = count_if(col("done_time") == actual)
    report = (
        with_total_group(with_outcomes, "file_date")
        .groupBy("file_date")
        .agg(
            count("*").alias("n_forecasts"),
            count(actual).alias("n_scored"),
            n_hits.alias("n_hits"),
            try_divide(n_hits, count(actual)).alias("accuracy"),
            count(predicted - actual).alias("n_timed"),
            mean_abs_error(actual, predicted).alias("mae"),
        )
    )
    return ensure_report_rows(report, file_date=[ALL])


def route_accuracy(
    routes: DataFrame, actions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute the rank correlation between `step_no` order and actual stop order for each wave.

    Each step is identified by its stop key or by the `line_id` of its pending row in `actions`.
    Only stops with an outcome are scored, each at its first step. `agreement` is Goodman and
    Kruskal's gamma, from -1 to 1. `n_right_start` is the length of the correctly ordered prefix.
    """
    if not set(WAVE_STOP) <= set(routes.columns):
        stops = actions.filter(is_pending()).select("line_id", *WAVE_STOP)
        routes = routes.select("line_id", "step_no").join(stops, "line_id")
    first_steps = routes.groupBy(*WAVE_STOP).agg(F.min("step_no").alias("step_no"))
    matched = lookup_join(first_steps, stop_outcomes(reports), WAVE_STOP, "inner")
    matched = annotate_groups(
        matched, DAY_WAVE_KEY, ["step_no"], forecast=row_position(), n=group_size()
    )
    ranked = materialize(
        annotate_groups(
            matched, DAY_WAVE_KEY, ["done_time", "step_no"], rode=row_position()
        )
    )

    ties = ranked.groupBy(*DAY_WAVE_KEY, "done_time").count()
    ties = ties.selectExpr(*DAY_WAVE_KEY, "count * (count - 1) DIV 2 AS n_tied")
    combined = union_tables(
        ranked.select(*DAY_WAVE_KEY, "forecast", "rode"),
        ties,
        _count_inversions(ranked),
    )
    totals = combined.groupBy(*DAY_WAVE_KEY).agg(
        expr("count(rode) AS n_stops"),
        expr("count(rode) * (count(rode) - 1) DIV 2 - sum(n_tied) AS n_untied"),
        expr("coalesce(sum(n_inverted), 0) AS n_discordant"),
        expr("avg(abs(forecast - rode)) AS mean_place_error"),
        expr("min(forecast - 1) FILTER (WHERE forecast != rode) AS n_before_error"),
    )
    return totals.selectExpr(
        *DAY_WAVE_KEY,
        "n_stops",
        "n_untied - n_discordant AS n_concordant",
        "n_discordant",
        "try_divide(n_untied - 2 * n_discordant, n_untied) AS agreement",
        "mean_place_error",
        "coalesce(n_before_error, n_stops) AS n_right_start",
    )


def _count_inversions(ranked: DataFrame) -> DataFrame:
    """Return rows whose `n_inverted` sums to each wave's inversion count, without a self-join.

    Any two actual ranks have one highest differing bit. Among stops that share all higher bits,
    each stop with that bit clear is inverted with every earlier-forecast stop that has it set.
    """
    rank_bits = ranked.withColumn(
        "bit", explode(sequence(lit(0), length(F.bin("n")) - 1))
    )
    rank_bits = rank_bits.selectExpr(
        *DAY_WAVE_KEY,
        "forecast",
        "bit",
        "shiftright(rode, bit + 1) AS above",
        "shiftright(rode, bit) & 1 AS digit",
    )
    running_set_bits = running_sum(col("digit"))
    inversions = annotate_groups(
        rank_bits,
        [*DAY_WAVE_KEY, "bit", "above"],
        ["forecast"],
        n_inverted=running_set_bits,
    )
    return inversions.filter("digit = 0").select(*DAY_WAVE_KEY, "n_inverted")
