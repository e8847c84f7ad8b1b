"""Constant arrays, bitmaps and binary search, all evaluated in the JVM."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, get, lit, when

from nextstop.session import create_local_df

# `parity_bitmap` unrolls this many elements and checks the array size once per group.
UNROLLED_ELEMENTS = 64
GROUP_ELEMENTS = 16


def array_literal(values: Sequence[Any], ddl: str) -> Column:
    """Build a constant array from a single JSON literal instead of one expression per element."""
    return from_json(lit(json.dumps(values)), ddl)


def build_lookup_array(spark: SparkSession, values: Sequence[Any], ddl: str) -> Column:
    """Build a large constant array for random access. Select it before using it in a loop.

    A literal stores one object per element and is printed in full in every plan description the
    driver retains. A scalar subquery avoids both, and its result is a flat array that stays in the
    CPU cache.
    """
    return create_local_df(spark, [[values]], f"elements {ddl}").scalar()


def parity_bitmap(array_col: str) -> Column:
    """Return a 64-bit bitmap: the XOR of `1 << (x & 63)` over each integer `x` in `array_col`.

    Spark interprets higher-order functions but generates code for other expressions, so the
    leading elements are unrolled and only the tail of a long array goes through `aggregate`.
    """

    def unroll_group(start: int) -> str:
        indices = range(start, start + GROUP_ELEMENTS)
        xor_sql = " ^ ".join(
            f"coalesce(shiftleft(1L, get({array_col}, {i})), 0L)" for i in indices
        )
        return f"if(size({array_col}) > {start}, {xor_sql}, 0L)"

    tail_sql = f"slice({array_col}, {UNROLLED_ELEMENTS + 1}, size({array_col}))"
    tail_xor_sql = (
        f"aggregate({tail_sql}, 0L, (bits, number) -> bits ^ shiftleft(1L, number))"
    )
    return expr(
        " ^ ".join(
            [
                *map(unroll_group, range(0, UNROLLED_ELEMENTS, GROUP_ELEMENTS)),
                tail_xor_sql,
            ]
        )
    )


def with_binary_search_index(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add `output_col`, the number of elements in `sorted_array` that are at most `value`.

    The binary search is unrolled into one projection per step so that it runs in generated
    code. `max_length` is an upper bound on the array length; a null array is treated as empty.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        next_index = col(output_col) + (1 << bit)
        df = df.withColumn(
            output_col,
            when(get(sorted_array, next_index - 1) <= value, next_index).otherwise(
                col(output_col)
            ),
        )
    return df
