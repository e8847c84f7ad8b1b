"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Scratch data belongs to the scope in which it is made, and is removed when that scope ends. Outside
any scope it lasts until the application ends. Threads started by `session.together` work in the
scope of their caller.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nextstop.sources.filesystem import (
    Location,
    ManagedCheckpoint,
    ManagedFolder,
    ManagedRddCheckpoint,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_Stored = TypeVar("_Stored", DataFrame, RDD)

_setup_lock = threading.Lock()
_current_scope: ContextVar[_Scope | None] = ContextVar("scratch_owner", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting one under the warehouse if none is configured."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _default_checkpoint_dir(spark))
        return sc.getCheckpointDir()


def _default_checkpoint_dir(spark: SparkSession) -> str:
    folder = Location(spark, spark.conf.get("spark.sql.warehouse.dir")) / "checkpoints"
    if folder.uri.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
        )
    return folder.path


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the current scope exits."""
    folder = ManagedFolder(Location(spark, get_checkpoint_dir(spark)), prefix)
    folder.remove_on_exit()
    register_cleanup(folder.remove)
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a reliable checkpoint, which survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    checkpoint = ManagedCheckpoint(rows)
    register_cleanup(checkpoint.remove)
    return checkpoint.rows


def materialize_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Like `materialize`, but for a persisted RDD that has not been computed yet."""
    get_checkpoint_dir(spark)
    register_cleanup(ManagedRddCheckpoint(spark, rdd).remove)
    return rdd


def scratch_table(
    rows: DataFrame, prefix: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize `rows` as shared Parquet files, which are compact and support pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_cols))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_counts(rows: DataFrame, prefix: str, *sum_cols: Column) -> tuple:
    """Return a `scratch_table`, its row count and the sum of each of `sum_cols`, in one action."""
    observation = Observation()
    sum_exprs = [
        F.sum(col).alias(f"sum_{i}") for i, col in enumerate([lit(1), *sum_cols])
    ]
    materialized_df = scratch_table(rows.observe(observation, *sum_exprs), prefix)
    metrics = observation.get
    return materialized_df, *[metrics[f"sum_{i}"] or 0 for i in range(len(sum_exprs))]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch data created in this block or decorated function, even on failure.

    Data needed after the scope exits must be written elsewhere first.
    """
    scope = _Scope()
    try:
        with scope.owning():
            yield
    finally:
        scope.free()


def scratch_result(compute_fn: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Store the result of `compute_fn` as a `scratch_table` and clean up its intermediate data."""
    temp_scope = _Scope()
    try:
        with temp_scope.owning():
            result_df = compute_fn()
        return scratch_table(result_df, prefix)
    finally:
        temp_scope.free()


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register `callback` to run when the current scope exits. No-op outside a scope."""
    if scope := _current_scope.get():
        scope.releases.append(callback)


class ScratchSlot:
    """Scratch storage that retains only the latest version of an iteratively updated table."""

    def __init__(self) -> None:
        self._held = _Scope()
        register_cleanup(lambda: self._held.free())

    def replace(self, materialize_fn: Callable[[], _Stored]) -> _Stored:
        """Retain the scratch data written by `materialize_fn`, then delete the previous version."""
        scope = _Scope()
        try:
            with scope.owning():
                result = materialize_fn()
            self._held, scope = scope, self._held
            return result
        finally:
            scope.free()


class _Scope:
    def __init__(self) -> None:
        self.releases: list[Callable[[], None]] = []

    @contextmanager
    def owning(self) -> Iterator[None]:
        token = _current_scope.set(self)
        try:
            yield
        finally:
            _current_scope.reset(token)

    def free(self) -> None:
        while self.releases:
            self.releases.pop()()
