"""Detect skewed groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, size, sort_array, struct

from nextstop.sources.scratch import materialize

GROUP_ROWS_SETTING = "spark.nextstop.groupRowsPerTask"
DEFAULT_GROUP_ROWS = 250_000

# A group at the row limit is split into this many slices, so the load balances across tasks.
SLICES_AT_LIMIT = 5

# One split point is taken per SAMPLES_PER_SLICE sampled rows. If the total would exceed
# MAX_SPLIT_POINTS, the slices are widened so that the split points can always be broadcast.
SAMPLES_PER_SLICE = 10
MAX_SPLIT_POINTS = 100_000

SPLIT_POINTS_COL = "_cuts"


@dataclass(frozen=True)
class SkewedGroups:
    """Skewed groups, each with the sorted split points that divide it into roughly equal slices."""

    keys: Sequence[str]
    table: DataFrame
    most_cuts: int

    def with_cuts(self, df: DataFrame) -> DataFrame:
        """Add the `SPLIT_POINTS_COL` column, which is null for rows outside the skewed groups."""
        return self._join(df, "left").drop("_large_group")

    def only(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of the skewed groups."""
        return self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = struct(*self.keys) == col("_large_group")
        return df.join(broadcast(self.table), join_condition, how)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> SkewedGroups | None:
    """Count a scanned or materialized DataFrame and, if it is large, sample it for skewed groups.

    Null keys form a group. Sampling affects only how work is partitioned, never the results.
    """
    n_rows = df.count()
    row_limit = int(
        df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    if n_rows <= row_limit:
        return None
    fraction = min(1.0, SLICES_AT_LIMIT * SAMPLES_PER_SLICE / row_limit)
    group_key = struct(*keys).alias("_large_group")
    sort_key = struct(*order or keys).alias("at")
    sampled = materialize(df.select(group_key, sort_key).sample(fraction, seed=0))
    group_sizes = sampled.groupBy("_large_group").count()
    skewed_groups = group_sizes.filter(
        col("count") > SLICES_AT_LIMIT * SAMPLES_PER_SLICE / 2
    )
    n_skewed_samples = skewed_groups.agg(F.sum("count")).first()[0]
    if not n_skewed_samples:
        return None
    split_points = F.filter(
        "draws", lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    split_points_df = materialize(
        sampled.sample(
            min(1.0, MAX_SPLIT_POINTS * SAMPLES_PER_SLICE / n_skewed_samples), seed=1
        )
        .join(skewed_groups, "_large_group", "left_semi")
        .groupBy("_large_group")
        .agg(sort_array(collect_list("at")).alias("draws"))
        .filter(size("draws") >= SAMPLES_PER_SLICE)
        .select("_large_group", split_points.alias(SPLIT_POINTS_COL))
    )
    max_points_per_group = split_points_df.agg(F.max(size(SPLIT_POINTS_COL))).first()[0]
    return (
        SkewedGroups(keys, split_points_df, max_points_per_group)
        if max_points_per_group
        else None
    )
