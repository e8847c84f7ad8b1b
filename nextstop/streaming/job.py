"""Base class and helpers for streaming jobs with exactly-once writes to staging tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from nextstop.sources.scratch import scratch_scope
from nextstop.sources.tables import Stage, Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one staging folder.

    On restart, Spark replays the incomplete micro-batch with the same batch ID. Each table
    commits that ID with its rows, so `update` can skip writes that are already committed.
    Scratch space is released at the end of each micro-batch.
    """

    def __init__(self, stage: Stage) -> None:
        self.stage = stage

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, so the source can skip the rest."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the stream returned by `narrow`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. The default trigger processes all available data and stops."""
        return (
            self.narrow(stream)
            .writeStream.foreachBatch(scratch_scope()(self.update))
            .option("checkpointLocation", self.stage.path("_stream"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that picks up every new file regardless of its age."""
    return spark.readStream.option("maxFileAge", "36500d")


def is_batch_committed(table: Table, batch_id: int) -> bool:
    return table.notes.get("batch_id", -1) >= batch_id


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently."""
    if not is_batch_committed(table, batch_id):
        table.append(df, batch_id=batch_id)


def merge_batch(
    table: Table,
    updates: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge partial aggregates into the stored aggregates idempotently.

    `aggregate` must return one row per key with the same schema as its input, and the key must
    determine the day partition.
    """
    if is_batch_committed(table, batch_id):
        return
    days = table.days_of(updates) if table.exists() else set()
    merged = aggregate(table.read_like(updates, days).unionByName(updates))
    table.replace_days(merged, days, batch_id=batch_id)
