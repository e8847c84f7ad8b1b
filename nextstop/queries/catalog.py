"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nextstop.queries import (
    baselines,
    files,
    forecasts,
    incremental,
    models,
    operations,
    outcomes,
    quality,
    routes,
    samples,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    forecasts,
    files,
    samples,
    models,
    baselines,
    routes,
    quality,
    operations,
    outcomes,
    incremental,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
