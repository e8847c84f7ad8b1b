"""Replay stored rows through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from nextstop.plans.incremental import day_batches
from nextstop.sources.filesystem import Location
from nextstop.sources.scratch import create_scratch_folder
from nextstop.streaming.job import StreamJob

N_REPLAY_BATCHES = 3


def replay_batch_by_day(df: DataFrame, n_batches: int = N_REPLAY_BATCHES) -> Column:
    """Return a batch index that groups whole days in chronological order."""
    start_days = [days[0] for days in day_batches(n_batches, df)[1:]]
    return sum(((col("file_date") >= day).cast("int") for day in start_days), lit(0))


def stage_replay_batches(
    df: DataFrame, batch_index: Column | None = None
) -> Iterator[DataFrame]:
    """Stage `df` in a source folder in `batch_index` order, yielding a stream after each batch."""
    spark = df.sparkSession
    folder = Location(spark, create_scratch_folder(spark, "replay"))
    pending_dir = folder / "waiting"
    source_dir = folder / "inbox"
    batched_df = df.withColumn(
        "delivery", replay_batch_by_day(df) if batch_index is None else batch_index
    )
    batched_df.write.partitionBy("delivery").parquet(pending_dir.path)
    source_dir.make_folder()

    partition_names = [
        name for name in pending_dir.names() if name.startswith("delivery=")
    ]
    for name in sorted(partition_names, key=lambda name: int(name.split("=")[1])):
        (pending_dir / name).rename(source_dir / name)
        yield spark.readStream.schema(df.schema).parquet(
            source_dir.path, recursiveFileLookup=True
        )


def replay(
    df: DataFrame,
    job_factory: Callable[[], StreamJob],
    batch_index: Column | None = None,
) -> DataFrame:
    """Replay `df` through a job using `stage_replay_batches` and return the job's result.

    For each batch, a new job instance resumes from the checkpoint, processes the available data
    and stops, as a scheduled run would.
    """
    stream = None
    for stream in stage_replay_batches(df, batch_index):
        job_factory().start(stream).awaitTermination()
    job = job_factory()
    if stream is None:
        job.update(job.narrow(df), 0)
    return job.result()
