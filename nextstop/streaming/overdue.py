"""Streaming alerts for orders that missed their promised delivery time."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from nextstop.functions.actions import is_delivery, has_valid_time
from nextstop.functions.days import storage_day, storage_day_from_epoch
from nextstop.operators.features import order_deadlines
from nextstop.operators.joins import filter_by_keys
from nextstop.sources.by_order import copy_to_order_range_table, read_matching_ranges
from nextstop.sources.scratch import materialize
from nextstop.sources.tables import Stage, Table
from nextstop.streaming.job import StreamJob, is_batch_committed


class OverdueOrders(StreamJob):
    """Track orders delivered after their deadline (`late`) or undelivered past it (`open`).

    The `clock` note holds the maximum event time seen so far. Orders and alerts are partitioned
    by promised delivery day, so each batch recomputes alerts for the days of its orders and the
    days that event time advanced through. This also retracts an alert when an on-time delivery
    is reported late.
    """

    def __init__(self, stage: Stage, listings: DataFrame) -> None:
        super().__init__(stage)
        self.listings = listings
        promise_day = storage_day_from_epoch(col("promise_time"))
        self.orders = stage.table("promised_orders", promise_day)
        self.alerts = stage.table("alerts", promise_day)

    @cached_property
    def _listings_by_order(self) -> Table:
        planned = self.listings.select(
            "tracking_id", "estimate_pick_time", "promise_deliver_time"
        )
        return copy_to_order_range_table(self.stage, "planned_times", planned)

    def narrow(self, stream: DataFrame) -> DataFrame:
        deliver_time = when(is_delivery() & has_valid_time(), col("expect_time"))
        return stream.select(
            "tracking_id", "expect_time", deliver_time.alias("deliver_time")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.orders, batch_id):
            self._update_orders(batch, batch_id)
        if not is_batch_committed(self.alerts, batch_id):
            max_event_time = self.orders.notes["clock"]
            days = self.orders.notes["days_to_renew"]
            status = when(isnull("deliver_time"), "open").otherwise("late")
            overdue = self.orders.read(days).filter(
                _overdue_seconds(max_event_time) > 0
            )
            self.alerts.replace_days(
                overdue.withColumn("status", status),
                days,
                batch_id=batch_id,
                clock=max_event_time,
            )

    def result(self) -> DataFrame:
        """Return the alerts, measuring open orders against the event time committed with them."""
        seconds = _overdue_seconds(self.alerts.notes.get("clock")).alias(
            "overdue_seconds"
        )
        alerts = self.alerts.read()
        return alerts.select(
            "tracking_id", "promise_time", "deliver_time", seconds, "status"
        )

    def _update_orders(self, batch: DataFrame, batch_id: int) -> None:
        prev_max_time = self.orders.notes.get("clock")
        max_time_expr = greatest(F.max("expect_time"), lit(prev_max_time))
        n_rows, max_event_time = batch.agg(count("*"), max_time_expr).first()
        listings = read_matching_ranges(self._listings_by_order, batch)
        deadlines = order_deadlines(
            filter_by_keys(listings, batch, ["tracking_id"], n_rows)
        )
        first_delivery = F.min("deliver_time").alias("deliver_time")
        updates = materialize(
            batch.groupBy("tracking_id")
            .agg(first_delivery)
            .join(deadlines.filter(isnotnull("promise_time")), "tracking_id")
            .select("tracking_id", "promise_time", "deliver_time")
        )
        days = self.orders.days_of(updates)
        elapsed_days = range(
            storage_day(prev_max_time or 0), storage_day(max_event_time or 0) + 1
        )
        merged = self.orders.read_like(updates, days).unionByName(updates)
        self.orders.replace_days(
            merged.groupBy("tracking_id", "promise_time").agg(first_delivery),
            days,
            batch_id=batch_id,
            clock=max_event_time,
            days_to_renew=sorted(days | self.orders.days().intersection(elapsed_days)),
        )


def _overdue_seconds(max_event_time: int | None) -> Column:
    return coalesce("deliver_time", lit(max_event_time)) - col("promise_time")
