"""Gap-based sessionization of courier actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from nextstop.functions.actions import all_not_null, has_valid_time
from nextstop.functions.days import period_index, storage_day, storage_day_from_epoch
from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import OrderedGroups, max_before, running_sum
from nextstop.session import run_concurrently
from nextstop.sources.tables import Stage, Table
from nextstop.streaming.job import StreamJob, append_batch, is_batch_committed

SLOT_KEY = ("courier_id", "slot_no", "file_date", "wave_index")


class CourierSessions(StreamJob):
    """Group each courier's actions into sessions, splitting on gaps longer than `gap_seconds`.

    Actions are pre-aggregated into slots of `gap_seconds`, so no session boundary falls within a
    slot. Each batch reopens its couriers' sessions from their earliest new action onward and
    recomputes them from the slots, so a late-arriving action can extend a session or merge two.
    """

    def __init__(self, stage: Stage, gap_seconds: int = 1800) -> None:
        super().__init__(stage)
        self.gap_seconds = gap_seconds
        self.slots = stage.table(
            "action_slots", storage_day_from_epoch(col("start_time"))
        )
        self.sessions = stage.table("sessions", storage_day_from_epoch(col("end_time")))

    def narrow(self, stream: DataFrame) -> DataFrame:
        event_time = col("expect_time")
        slot_columns = {
            "slot_no": period_index(event_time, self.gap_seconds),
            "start_time": event_time,
            "end_time": event_time,
            "n_actions": lit(1),
        }
        valid_actions = stream.filter(
            has_valid_time() & all_not_null("courier_id")
        ).withColumns(slot_columns)
        return valid_actions.select(*SLOT_KEY, "start_time", "end_time", "n_actions")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.sessions, batch_id):
            return
        if not self.sessions.exists():
            append_batch(self.slots, _aggregate_by_slot(batch), batch_id)
            self.sessions.append(self._chain(self.slots.read()), batch_id=batch_id)
            return

        _, recent_sessions = run_concurrently(
            batch.sparkSession,
            lambda: append_batch(self.slots, _aggregate_by_slot(batch), batch_id),
            lambda: _read_since(self.sessions, batch, self.gap_seconds),
        )
        is_reopened = coalesce(col("end_time") >= col("since"), lit(False))
        reopened = recent_sessions.filter(is_reopened)
        start_times = batch.unionByName(reopened, allowMissingColumns=True)
        days, recomputed = run_concurrently(
            batch.sparkSession,
            lambda: self.sessions.days_of(reopened),
            lambda: self._chain(
                _read_since(self.slots, start_times).filter("start_time >= since")
            ),
        )
        unchanged = recent_sessions.filter(
            ~is_reopened & self.sessions.day.isin(days)
        ).drop("since")
        self.sessions.replace_days(
            unchanged.unionByName(recomputed), days, batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _chain(self, slots: DataFrame) -> DataFrame:
        """Merge slots into sessions, scaling to any number of slots per courier."""
        courier_groups = OrderedGroups(
            slots, ["courier_id"], ["start_time", "file_date", "wave_index"]
        )
        # Re-aggregate slots written by multiple batches so that the sort order has no ties.
        with_previous_end = courier_groups.annotate(
            _aggregate_by_slot(slots), busy_until=max_before(col("end_time"))
        )
        is_new_session = col("start_time") - col("busy_until") > self.gap_seconds
        numbered = courier_groups.annotate(
            with_previous_end, session_no=running_sum(when(is_new_session, 1))
        )
        sessions = numbered.groupBy("courier_id", "session_no").agg(
            *_session_aggregates(),
            count_distinct("file_date", "wave_index").alias("n_waves"),
        )
        return sessions.drop("session_no")


def _session_aggregates() -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_actions").alias("n_actions"),
    ]


def _aggregate_by_slot(df: DataFrame) -> DataFrame:
    return df.groupBy(*SLOT_KEY).agg(*_session_aggregates())


def _read_since(
    table: Table, start_times: DataFrame, lookback_seconds: int = 0
) -> DataFrame:
    """Read `table` and add `since`: each courier's earliest start, if any, minus `lookback_seconds`.

    Day partitions before the earliest `since` are pruned.
    """
    since = F.min("start_time") - lookback_seconds
    earliest = start_times.agg(since).first()[0]
    days = {
        day
        for day in table.days()
        if earliest is not None and day >= storage_day(earliest)
    }
    courier_cutoffs = start_times.groupBy("courier_id").agg(since.alias("since"))
    return lookup_join(table.read(days), courier_cutoffs, ["courier_id"])
