"""Streaming next-action forecasts for every open wave."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextstop.functions.actions import in_wave, is_test
from nextstop.functions.days import storage_day_from_string
from nextstop.models.action_time import predict_relative_times
from nextstop.models.ensemble import Ensemble
from nextstop.models.next_action import score_candidates
from nextstop.operators.features import ORDER_FEATURES, join_lookups, prune_lookups
from nextstop.operators.ranking import best_per_wave, prefer_highest
from nextstop.operators.samples import pending_candidates
from nextstop.schemas import CANDIDATE_KEY, DAY_WAVE_KEY, STOP_KEY, WAVE_KEY
from nextstop.sources.by_order import copy_to_order_range_table, read_matching_ranges
from nextstop.sources.inputs import LookupTables
from nextstop.sources.scratch import materialize
from nextstop.sources.tables import Stage, Table
from nextstop.streaming.job import StreamJob, append_batch, is_batch_committed


class LiveForecast(StreamJob):
    """Rescore a wave whenever one of its lines arrives, and upsert its top-scoring candidate.

    `current_model` is called for each micro-batch, so a newly promoted classifier is picked up
    without a restart. The optional `current_timer` is also called per batch; it returns a model of
    the seconds until the next action, used to add `predicted_time`. This job only runs inference.
    """

    def __init__(
        self,
        stage: Stage,
        lookups: LookupTables,
        current_model: Callable[[], Ensemble],
        current_timer: Callable[[], Ensemble] | None = None,
    ) -> None:
        super().__init__(stage)
        self.lookups = lookups
        self.current_model = current_model
        self.current_timer = current_timer
        partition_day = storage_day_from_string(col("file_date"))
        self.lines = stage.table("open_wave_lines", partition_day)
        self.forecasts = stage.table("live_forecasts", partition_day)

    @cached_property
    def _orders(self) -> Table:
        order_features = self.lookups.orders.select("tracking_id", *ORDER_FEATURES)
        return copy_to_order_range_table(self.stage, "order_features", order_features)

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_test() & in_wave()).select(
            *CANDIDATE_KEY, *STOP_KEY, "expect_time"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.forecasts, batch_id):
            return
        append_batch(self.lines, batch, batch_id)

        days = self.lines.days_of(batch)
        changed_waves = batch.select(*DAY_WAVE_KEY).distinct()
        lines = materialize(
            self.lines.read(days).join(changed_waves, list(DAY_WAVE_KEY), "left_semi")
        )
        lookups = prune_lookups(
            lines,
            self.lookups._replace(orders=read_matching_ranges(self._orders, lines)),
        )
        features = materialize(join_lookups(pending_candidates(lines), lookups))
        scored = score_candidates(self.current_model(), features, ["last_line_id"])
        forecasts = best_per_wave(scored, prefer_highest(col("score"))).select(
            *WAVE_KEY, "n_candidates", "last_line_id", "line_id", "score"
        )
        if self.current_timer:
            forecasts = predict_relative_times(
                self.current_timer(), materialize(forecasts), features
            )
        forecasts = forecasts.drop("dataset")
        if days & self.forecasts.days():
            unchanged = self.forecasts.read(days).join(
                changed_waves, list(DAY_WAVE_KEY), "left_anti"
            )
            forecasts = forecasts.unionByName(unchanged)
        self.forecasts.replace_days(forecasts, days, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.forecasts.read()
