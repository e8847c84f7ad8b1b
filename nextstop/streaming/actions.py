"""Streaming jobs that depend only on action records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from nextstop.functions.actions import (
    all_not_null,
    in_wave,
    is_delivery,
    is_pending,
    is_pickup,
    has_valid_time,
)
from nextstop.functions.days import (
    SECONDS_PER_DAY,
    period_index,
    storage_day_from_string,
    storage_day_from_epoch,
)
from nextstop.operators.joins import lookup_join, filter_by_keys
from nextstop.operators.samples import STATE_COLUMN_MAPPING, state_struct
from nextstop.schemas import STOP_KEY, WAVE_KEY
from nextstop.sources.tables import Stage
from nextstop.streaming.job import StreamJob, append_batch, merge_batch

SECONDS_PER_HOUR = 3600


class WaveState(StreamJob):
    """Track each wave's known and pending row counts and its latest known action by `line_id`."""

    def __init__(self, stage: Stage) -> None:
        super().__init__(stage)
        self.waves = stage.table(
            "wave_state", storage_day_from_string(col("file_date"))
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        df = stream.filter(in_wave()).withColumn(
            "state", when(~is_pending(), state_struct())
        )
        return df.select(
            *WAVE_KEY,
            (~is_pending()).cast("long").alias("n_known"),
            is_pending().cast("long").alias("n_pending"),
            "state.*",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        merge_batch(self.waves, batch, self._per_wave, batch_id)

    def result(self) -> DataFrame:
        return self.waves.read()

    @staticmethod
    def _per_wave(df: DataFrame) -> DataFrame:
        waves = df.groupBy(*WAVE_KEY).agg(
            F.sum("n_known").alias("n_known"),
            F.sum("n_pending").alias("n_pending"),
            F.max(struct(*STATE_COLUMN_MAPPING)).alias("state"),
        )
        return waves.select(*WAVE_KEY, "n_known", "n_pending", "state.*")


class HourlyActions(StreamJob):
    """Count pickups, deliveries and other actions per courier and event-time hour."""

    COUNTS = ("n_pickups", "n_deliveries", "n_other")

    def __init__(self, stage: Stage) -> None:
        super().__init__(stage)
        self.hours = stage.table(
            "hourly_actions", storage_day_from_epoch(col("hour_start"))
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        hour_start = (
            period_index(col("expect_time"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        type_flags = (is_pickup(), is_delivery(), ~(is_pickup() | is_delivery()))
        return stream.filter(has_valid_time() & all_not_null("courier_id")).select(
            hour_start.alias("hour_start"),
            "courier_id",
            *[
                flag.cast("long").alias(name)
                for name, flag in zip(self.COUNTS, type_flags)
            ],
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        merge_batch(self.hours, batch, self._per_hour, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()

    def _per_hour(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self.COUNTS]
        return df.groupBy("hour_start", "courier_id").agg(*sums)


class DistinctActions(StreamJob):
    """Deduplicate completed actions. Duplicates share a timestamp, so only that day is scanned."""

    KEY = ("courier_id", *STOP_KEY, "expect_time")

    def __init__(self, stage: Stage) -> None:
        super().__init__(stage)
        self.actions = stage.table(
            "distinct_actions", storage_day_from_epoch(col("expect_time"))
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        completed = stream.filter(has_valid_time() & all_not_null(*self.KEY))
        return completed.select(*self.KEY, "line_id", "file_date")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        first_line = F.min(struct("line_id", "file_date")).alias("line")
        deduped = batch.groupBy(*self.KEY).agg(first_line).select(*self.KEY, "line.*")
        existing = self.actions.read_like(batch, self.actions.days_of(batch))
        append_batch(
            self.actions, deduped.join(existing, list(self.KEY), "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.actions.read()


class PickupDeliveryPairs(StreamJob):
    """Join pickups to deliveries of the same order and courier up to `max_ride_seconds` later.

    Either event may arrive first. The join key includes a time bucket, so events for the same
    order that are far apart in time are never compared.
    """

    KEY = ("tracking_id", "courier_id")

    def __init__(
        self, stage: Stage, max_ride_seconds: int = 4 * SECONDS_PER_HOUR
    ) -> None:
        super().__init__(stage)
        if not 0 < max_ride_seconds <= SECONDS_PER_DAY:
            raise ValueError("max_ride_seconds must be positive and at most a day")
        self.max_ride_seconds = max_ride_seconds
        self.seen = stage.table(
            "timed_actions", storage_day_from_epoch(col("expect_time"))
        )
        self.pairs = stage.table("pairs", storage_day_from_epoch(col("pick_time")))

    def narrow(self, stream: DataFrame) -> DataFrame:
        is_valid = (
            has_valid_time() & (is_pickup() | is_delivery()) & all_not_null(*self.KEY)
        )
        return stream.filter(is_valid).select(
            "line_id", *self.KEY, "action_type", "expect_time"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        days = {
            day + offset for day in self.seen.days_of(batch) for offset in (-1, 0, 1)
        }
        existing = filter_by_keys(
            self.seen.read_like(batch, days), batch, self.KEY, batch.count()
        )
        pairs = self._pair(batch, batch.unionByName(existing)).union(
            self._pair(existing, batch)
        )
        # Commit pairs first so a retry never builds them from a `seen` that includes this batch.
        append_batch(self.pairs, pairs, batch_id)
        append_batch(self.seen, batch, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pair(self, pickup_source: DataFrame, delivery_source: DataFrame) -> DataFrame:
        period = period_index(col("expect_time"), self.max_ride_seconds)
        pickups = pickup_source.filter(is_pickup()).select(
            *self.KEY,
            explode(array(period, period + 1)).alias("period"),
            col("line_id").alias("pick_line_id"),
            col("expect_time").alias("pick_time"),
        )
        deliveries = delivery_source.filter(is_delivery()).withColumn("period", period)
        pairs = lookup_join(pickups, deliveries, [*self.KEY, "period"], "inner").select(
            "pick_line_id",
            col("line_id").alias("deliver_line_id"),
            *self.KEY,
            "pick_time",
            (col("expect_time") - col("pick_time")).alias("ride_seconds"),
        )
        return pairs.filter(col("ride_seconds").between(0, self.max_ride_seconds))
