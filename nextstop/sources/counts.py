"""Row counts collected as observed metrics during a write, avoiding an extra pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from nextstop.schemas import ALL, DATASETS

# Row counts keyed by `all`, plus `train` and `test` if the table has a `dataset` column.
Counts = dict[str, int]


class ObservedRows:
    """Count `rows` during their first action, separately for each condition in `part_filters`.

    Do not shuffle downstream: only a job's final stage counts retried tasks exactly once.
    """

    def __init__(self, rows: DataFrame, part_filters: Sequence[Column] = ()) -> None:
        group_filters = {ALL: lit(True)}
        if "dataset" in rows.columns:
            group_filters |= {name: col("dataset") == name for name in DATASETS}
        self._groups = list(group_filters)
        self._observation = Observation()
        count_exprs = [
            count_if(part_filter & group_filter).alias(f"{name}_{i}")
            for i, part_filter in enumerate(part_filters or [lit(True)])
            for name, group_filter in group_filters.items()
        ]
        self.rows = rows.observe(self._observation, *count_exprs)

    def counts(self, part_index: int = 0) -> Counts:
        """Return the row counts for one part, blocking until the action completes."""
        metrics = self._observation.get
        return {name: metrics[f"{name}_{part_index}"] for name in self._groups}
