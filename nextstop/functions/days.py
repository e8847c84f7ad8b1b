"""Time-zone-independent date expressions for file names, `yyyyMMdd` strings and epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    split,
    substring_index,
    translate,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

# Tables are partitioned by storage day (days since 1970-01-01), clamped to the years 1970 to 2099
# so that corrupt timestamps cannot create unbounded partitions. Unknown dates map to day 0.
UNKNOWN_DAY = 0
MAX_STORAGE_DAY = 47_481


def file_stem(path: Column) -> Column:
    """Return the base name of a path, up to its first dot."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def file_date(path: Column) -> Column:
    """Return the stem's second `_`-separated token: `action_20240201_h1.txt` gives `20240201`."""
    return get(split(file_stem(path), "_"), 1)


def parse_day(day: Column) -> Column:
    """Parse a `yyyyMMdd` string as a date, returning null if it is invalid."""
    iso_date = concat_ws("-", day.substr(1, 4), day.substr(5, 2), day.substr(7, 2))
    return when(day.rlike(r"\A[0-9]{8}\z"), iso_date.try_cast("date"))


def format_day(date: Column) -> Column:
    """Format a date as a `yyyyMMdd` string."""
    return translate(date.cast("string"), "-", "")


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains a positive epoch timestamp."""
    return call_function("div", epoch_seconds, lit(period_seconds))


def storage_day_from_string(day: Column) -> Column:
    """Convert a `yyyyMMdd` string to a storage day."""
    return _clamp_storage_day(unix_date(parse_day(day)))


def storage_day_from_epoch(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a storage day."""
    return _clamp_storage_day(period_index(epoch_seconds, SECONDS_PER_DAY))


def storage_day(epoch_seconds: int) -> int:
    """Equivalent of `storage_day_from_epoch` for a Python int."""
    return min(max(epoch_seconds // SECONDS_PER_DAY, UNKNOWN_DAY), MAX_STORAGE_DAY)


def _clamp_storage_day(day: Column) -> Column:
    return least(greatest(day, lit(UNKNOWN_DAY)), lit(MAX_STORAGE_DAY)).cast("int")
