"""Group whole waves into bounded-size batches and separate out waves too large for one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, pmod, when, xxhash64

from nextstop.operators.joins import broadcast_if_small, union_tables
from nextstop.schemas import DAY_WAVE_KEY
from nextstop.sources.scratch import materialize

MAX_WAVE_SIZE_SETTING = "spark.nextstop.maxWaveSizePerTask"
DEFAULT_MAX_WAVE_SIZE = 250_000

MIN_BATCH_SIZE = 15_000
MAX_BATCH_SIZE = 150_000


class WaveBatchPlan:
    """Assigns waves to batches, given one row per wave with its `size` in task memory.

    Routing algorithms are sequential within a wave, and nearly all waves are tiny, so they run
    inside tasks with many waves per call. An oversized wave is never loaded whole into one task:
    callers compute the same result for it from chunks of at most `limit`.
    """

    def __init__(self, wave_sizes: DataFrame) -> None:
        spark = wave_sizes.sparkSession
        self.limit = int(
            spark.conf.get(MAX_WAVE_SIZE_SETTING, str(DEFAULT_MAX_WAVE_SIZE))
        )
        size = col("size")
        within_limit = size <= self.limit
        total_size, n_oversized = wave_sizes.agg(
            F.sum(when(within_limit, size)), count_if(~within_limit)
        ).first()
        self.has_oversized = n_oversized > 0
        if self.has_oversized:
            oversized_keys = materialize(
                wave_sizes.filter(~within_limit).select(*DAY_WAVE_KEY)
            )
            self._oversized = broadcast_if_small(oversized_keys, n_oversized)

        parallelism = spark.sparkContext.defaultParallelism
        total_size = total_size or 1
        self._n_batches = max(
            min(math.ceil(total_size / MIN_BATCH_SIZE), parallelism),
            math.ceil(total_size / MAX_BATCH_SIZE),
        )
        # With few batches, extra partitions make it unlikely that two hash to the same partition.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._n_partitions = min(
            4 * self._n_batches, max(4 * parallelism, shuffle_partitions)
        )

    @classmethod
    def by_row_count(cls, *dfs: DataFrame) -> WaveBatchPlan:
        """Build a plan that sizes each wave by its total row count across `dfs`."""
        wave_keys = union_tables(*[df.select(*DAY_WAVE_KEY) for df in dfs])
        return cls(wave_keys.groupBy(*DAY_WAVE_KEY).agg(count("*").alias("size")))

    def batched(self, df: DataFrame) -> GroupedData:
        """Return the rows of waves within the size limit, grouped by batch."""
        if self.has_oversized:
            df = df.join(self._oversized, list(DAY_WAVE_KEY), "left_anti")
        with_batch = df.withColumn(
            "batch", pmod(xxhash64(*DAY_WAVE_KEY), self._n_batches)
        )
        return with_batch.repartition(self._n_partitions, "batch").groupBy("batch")

    def oversized(self, df: DataFrame) -> DataFrame:
        """Return the rows of oversized waves. Call only if `has_oversized` is true."""
        return df.join(self._oversized, list(DAY_WAVE_KEY), "left_semi")
