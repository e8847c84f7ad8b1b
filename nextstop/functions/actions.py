"""Column expressions for action rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, when

from nextstop.schemas import DAY_WAVE_KEY, DELIVERY, PICKUP, TEST, TRAIN


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Return true where all of the given columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def in_wave() -> Column:
    """Return true where the row belongs to a wave, i.e. no wave key column is null."""
    return all_not_null(*DAY_WAVE_KEY)


def is_train() -> Column:
    return col("dataset") == TRAIN


def is_test() -> Column:
    return col("dataset") == TEST


def is_pending() -> Column:
    """Return true for test actions that have not happened yet: `expect_time` is 0, not null."""
    return is_test() & col("expect_time").eqNullSafe(0)


def has_valid_time() -> Column:
    """Return true where `expect_time` is non-null and positive. The result is never null."""
    return col("expect_time").isNotNull() & (col("expect_time") > 0)


def is_pickup() -> Column:
    return col("action_type").eqNullSafe(PICKUP)


def is_delivery() -> Column:
    return col("action_type").eqNullSafe(DELIVERY)


def wave_key(separator: str = ":") -> Column:
    """Concatenate day, courier and wave number into a string key; null if any part is null."""
    return when(in_wave(), concat_ws(separator, *DAY_WAVE_KEY))
