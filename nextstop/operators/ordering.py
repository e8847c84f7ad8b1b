"""Skew-resistant window aggregates and row numbering.

A window function sends each group to a single task, so one shared account or one popular shop
can stall a job. `OrderedGroups` range-partitions skewed groups into slices by sort order, runs
the window per slice and merges in the partial aggregates of the other slices. The result is
identical to that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from nextstop.functions.arrays import array_literal, with_binary_search_index
from nextstop.operators.skew import SPLIT_POINTS_COL, find_skewed_groups
from nextstop.sources.scratch import materialize

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate of `value` over a window frame within the row's group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _null_safe_xor(left: Column, right: Column) -> Column:
    return coalesce(left.bitwiseXOR(right), left, right)


def running_sum(value: Column) -> WindowAggregate:
    """Return the cumulative sum within the group, including the current row."""
    return WindowAggregate(value, F.sum, _null_safe_add, _RUNNING_FRAME)


def running_xor(value: Column) -> WindowAggregate:
    """Return the cumulative bitwise XOR of an integer column, including the current row."""
    return WindowAggregate(value, bit_xor, _null_safe_xor, _RUNNING_FRAME)


def group_sum(value: Column) -> WindowAggregate:
    return WindowAggregate(value, F.sum, _null_safe_add, _FULL_FRAME)


def group_min(value: Column) -> WindowAggregate:
    return WindowAggregate(value, F.min, least, _FULL_FRAME)


def group_max(value: Column) -> WindowAggregate:
    return WindowAggregate(value, F.max, greatest, _FULL_FRAME)


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum over the group's preceding rows, excluding the current row."""
    return WindowAggregate(value, F.max, greatest, _PRECEDING_FRAME)


def row_position() -> WindowAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> WindowAggregate:
    return group_sum(lit(1))


def order_keys_numeric_first(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Put string keys last for faster sorting: numeric ids are far more selective than dates."""
    dtypes = dict(rows.dtypes)
    return sorted(keys, key=lambda key: dtypes[key] == "string")


class OrderedGroups:
    """A window partitioned by `keys` (null-safe) and sorted ascending by `order` (nulls first).

    `rows`, a table scan or materialized DataFrame, is used only to choose split points. `annotate`
    is exact for any DataFrame with these columns, and balanced for those distributed like `rows`.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._large = find_skewed_groups(rows, keys, order)

    def annotate(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate."""
        if self._large is None:
            return self._windowed(rows, self.keys, aggregates)
        combined_cols = {
            name: agg.combine(col(name), col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            self._windowed(self._sliced(rows), [*self.keys, "_slice"], aggregates)
            .withColumn("_group", struct(*self.keys))
            .join(
                broadcast(self._carried(rows, aggregates)), ["_group", "_slice"], "left"
            )
            .withColumns(combined_cols)
            .select(*rows.columns, *aggregates)
        )

    def _windowed(
        self, rows: DataFrame, keys: list[str], aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        window = Window.partitionBy(*order_keys_numeric_first(rows, keys)).orderBy(
            *self.order
        )
        return rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(window.rowsBetween(*agg.frame))
                for name, agg in aggregates.items()
            }
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the row's range index within a skewed group, or null in other groups."""
        indexed = with_binary_search_index(
            self._large.with_cuts(rows),
            "_range",
            col(SPLIT_POINTS_COL),
            struct(*self.order),
            self._large.most_cuts,
        )
        is_skewed = col(SPLIT_POINTS_COL).isNotNull()
        return indexed.select(
            *rows.columns, when(is_skewed, col("_range")).alias("_slice")
        )

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Aggregate the other slices' contributions. One row per slice keeps the size bounded."""
        per_slice = (
            self._sliced(self._large.only(rows))
            .groupBy(struct(*self.keys).alias("_group"), "_slice")
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        group_window = Window.partitionBy("_group")
        preceding_slices = group_window.orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
        following_slices = group_window.orderBy(desc("_slice")).rowsBetween(
            *_PRECEDING_FRAME
        )
        carry_cols = []
        for name, agg in aggregates.items():
            value = agg.aggregate(col(name)).over(preceding_slices)
            if agg.frame == _FULL_FRAME:
                value = agg.combine(
                    value, agg.aggregate(col(name)).over(following_slices)
                )
            carry_cols.append(value.alias(f"_carried_{name}"))
        return materialize(per_slice.select("_group", "_slice", *carry_cols))


def annotate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Materialize `rows` to avoid recomputing it, then apply `OrderedGroups.annotate`."""
    rows = materialize(rows)
    return OrderedGroups(rows, keys, order).annotate(rows, **aggregates)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive global row numbers by `order`, which should have no ties.

    The rows are range-partitioned, sorted and materialized; only partition counts are collected.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_offsets = array_literal(
        list(accumulate(ordered_sizes, initial=start)), "array<bigint>"
    )
    row_offset = col(output_col).bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        output_col, partition_offsets[partition_id] + row_offset
    )


def head_rows(rows: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first `n` rows in ascending `order`, numbered from 1 in `sort_no`."""
    keyed = rows.select(struct(*order).alias("key"), struct(*rows.columns).alias("row"))
    top_n = keyed.orderBy("key").limit(n)
    collected = top_n.agg(sort_array(collect_list(struct("key", "row"))).alias("rows"))
    return collected.select(posexplode("rows")).select(
        (col("pos") + 1).cast("long").alias("sort_no"), "col.row.*"
    )
