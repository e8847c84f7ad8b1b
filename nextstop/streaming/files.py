"""Ingest action files as they arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from nextstop.functions.days import storage_day_from_string
from nextstop.operators.joins import union_tables
from nextstop.schemas import ACTION
from nextstop.session import run_concurrently
from nextstop.sources.daily_files import (
    TextFiles,
    parse_lines,
    path_dataset,
    scan_folder,
    find_unreadable_files,
)
from nextstop.sources.filesystem import Location
from nextstop.sources.tables import Stage
from nextstop.streaming.job import StreamJob, append_batch, create_file_stream_reader


def watch_action_folders(
    spark: SparkSession, roots: Mapping[str, str], max_files_per_batch: int = 10_000
) -> DataFrame:
    """Return a stream of raw lines from new files in each root's action folder.

    Warns about existing files that Spark cannot read because of their names.
    """
    find_unreadable_files(spark, roots, ACTION, by_stream=True)
    streams = []
    for dataset, root in roots.items():
        folder = Location(spark, root) / ACTION.name
        folder.make_folder()
        reader = create_file_stream_reader(spark).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        streams.append(scan_folder(reader, folder, f"{dataset}/{ACTION.name}"))
    return union_tables(*streams)


class ActionFileLoader(StreamJob):
    """Append valid rows to day-partitioned `actions` and invalid rows to `quarantine/action`."""

    def __init__(self, stage: Stage) -> None:
        super().__init__(stage)
        self.actions = stage.table("actions", storage_day_from_string(col("file_date")))
        self.quarantine = stage.table(f"quarantine/{ACTION.name}")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(TextFiles.from_scan(batch), ACTION)
        valid_df = parsed.good.withColumn("dataset", path_dataset())
        run_concurrently(
            batch.sparkSession,
            lambda: append_batch(self.actions, valid_df, batch_id),
            lambda: append_batch(self.quarantine, parsed.bad, batch_id),
        )

    def result(self) -> DataFrame:
        """Return summary statistics for the ingested rows per dataset and day."""
        return (
            self.actions.read()
            .groupBy("dataset", "file_date")
            .agg(
                count_distinct("file_path").alias("n_files"),
                count("*").alias("n_rows"),
                count_distinct("courier_id", "wave_index").alias("n_waves"),
                count_if(col("expect_time") == 0).alias("n_zero_time"),
                F.max("expect_time").alias("max_time"),
            )
        )
