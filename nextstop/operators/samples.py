"""Split waves into known history and candidate next actions.

A completed (train) wave is split as if it were still in progress: its last rows become candidates
and the first of those is the true next action. An open (test) wave's candidates are its
pending rows. Rows within a wave are ordered by `line_id` only, never by timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct, when

from nextstop.functions.actions import in_wave, is_pending, is_test, is_train, wave_key
from nextstop.operators.ordering import (
    OrderedGroups,
    group_max,
    group_size,
    number_rows,
    order_keys_numeric_first,
    row_position,
)
from nextstop.schemas import DAY_WAVE_KEY, WAVE_KEY

# Maps each last state column to its source column in the wave's last history row.
STATE_COLUMN_MAPPING = {
    "last_line_id": "line_id",
    "last_time": "expect_time",
    "last_tracking_id": "tracking_id",
    "last_action_type": "action_type",
}


@dataclass(frozen=True)
class SplitRule:
    """The fraction of a train wave used as candidates, and the minimum count to keep the wave."""

    ratio: float = 0.55
    min_candidates: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1 or self.min_candidates < 1:
            raise ValueError("ratio must be in (0, 1] and min_candidates at least 1")

    def n_candidates(self, n_rows: Column) -> Column:
        return floor(n_rows * float(self.ratio))

    def keeps(self, n_rows: Column) -> Column:
        return self.n_candidates(n_rows) >= self.min_candidates


class Samples(NamedTuple):
    candidates: DataFrame
    history: DataFrame


def filter_split(df: DataFrame, dataset: str) -> DataFrame:
    """Filter to the train or test split."""
    return df.filter(col("dataset") == dataset)


def rows_per_date(df: DataFrame) -> dict[str, int]:
    """Count rows per `file_date`. Safe to collect because there is only one entry per date."""
    return dict(df.groupBy("file_date").count().collect())


def distinct_dates(df: DataFrame) -> list[str]:
    return sorted(rows_per_date(df))


def filter_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    """Filter to `days`. The predicate is pushed down to the scan, skipping other days' files."""
    return df.filter(col("file_date").isin(list(days)))


def sample_order() -> list[Column | str]:
    """Return the sample sort keys: train before test, then day, courier, wave and line."""
    return [is_test().alias("is_test"), *DAY_WAVE_KEY, "line_id"]


def ordered_waves(actions: DataFrame) -> OrderedGroups:
    return OrderedGroups(actions, WAVE_KEY, ["line_id"])


def state_struct() -> Column:
    """Pack a row into a last state struct. `line_id` comes first, so the maximum is the latest."""
    return struct(
        *[col(source).alias(name) for name, source in STATE_COLUMN_MAPPING.items()]
    )


def split_waves(actions: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Return the rows of all retained waves, with `seq`, `is_candidate` and `target`."""
    return _split(actions, ordered_waves(actions), rule)


def candidate_rows(split_df: DataFrame) -> DataFrame:
    """Return the candidates from `split_waves`, dropping `seq` to prevent label leakage."""
    return split_df.filter("is_candidate").drop("seq", "is_candidate")


def history_rows(split_df: DataFrame) -> DataFrame:
    """Return the history (non-candidate) rows from `split_waves`."""
    history = split_df.filter(~col("is_candidate")).drop("is_candidate", "target")
    return _move_columns_first(
        history.withColumn("wave_key", wave_key()),
        "line_id",
        *WAVE_KEY,
        "wave_key",
        "seq",
    )


def assign_ids(candidates: DataFrame) -> DataFrame:
    """Add `wave_key` and a consecutive zero-based `id` in sample order."""
    numbered = number_rows(candidates, sample_order(), "id").withColumn(
        "wave_key", wave_key()
    )
    return _move_columns_first(numbered, "id", "line_id", *WAVE_KEY, "wave_key")


def build_samples(
    actions: DataFrame,
    rule: SplitRule = SplitRule(),
    order: Sequence[str] = ("line_id",),
) -> Samples:
    """Build the labelled, numbered candidates and the history of every retained wave.

    If `line_id` is missing, it is set to the row number by `order` from the same window pass.
    """
    split_df = _split(actions, OrderedGroups(actions, WAVE_KEY, order), rule)
    if "line_id" not in actions.columns:
        split_df = split_df.withColumn("line_id", col("seq"))
    return Samples(assign_ids(candidate_rows(split_df)), history_rows(split_df))


def last_state(history: DataFrame) -> DataFrame:
    """Return `n_history` and the last history row per wave. Nulls in that row are preserved."""
    latest = history.groupBy(*order_keys_numeric_first(history, WAVE_KEY)).agg(
        count("*").alias("n_history"), F.max(state_struct()).alias("state")
    )
    return latest.select(*WAVE_KEY, "n_history", "state.*")


def candidates_with_state(
    actions: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Return candidates with `target` and their wave's last state, using one shuffle and no join."""
    waves = ordered_waves(actions)
    return _with_last_state(_split(actions, waves, rule), waves)


def pending_candidates(actions: DataFrame) -> DataFrame:
    """Like `candidates_with_state`, but only for open waves, which need no row numbers."""
    test_actions = actions.filter(is_test() & in_wave())
    flag_cols = {"is_candidate": is_pending(), "target": lit(None).cast("double")}
    return _with_last_state(
        test_actions.withColumns(flag_cols), ordered_waves(test_actions)
    )


def _split(actions: DataFrame, waves: OrderedGroups, rule: SplitRule) -> DataFrame:
    numbered = waves.annotate(
        actions.filter(in_wave()), seq=row_position(), n_rows=group_size()
    )
    n_rows, seq = col("n_rows"), col("seq")
    next_seq = n_rows - rule.n_candidates(n_rows) + 1
    flag_cols = {
        "is_candidate": when(is_train(), seq >= next_seq).otherwise(is_pending()),
        "target": when(is_train(), (seq == next_seq).cast("double")),
    }
    return (
        numbered.filter(is_test() | rule.keeps(n_rows))
        .withColumns(flag_cols)
        .drop("n_rows")
    )


def _with_last_state(split_df: DataFrame, waves: OrderedGroups) -> DataFrame:
    history_state = when(~col("is_candidate"), state_struct())
    with_state = waves.annotate(split_df, state=group_max(history_state))
    return candidate_rows(with_state).select("*", "state.*").drop("state")


def _move_columns_first(df: DataFrame, *leading_cols: str) -> DataFrame:
    return df.select(
        *leading_cols, *[name for name in df.columns if name not in leading_cols]
    )
