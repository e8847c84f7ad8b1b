"""Fill missing entries in each wave's distance matrix with shortest paths over its known legs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    expr,
    greatest,
    struct,
    xxhash64,
)

from nextstop.functions.actions import all_not_null
from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import number_rows
from nextstop.routing.batches import WaveBatchPlan
from nextstop.schemas import DAY_WAVE_KEY, DISTANCE_KEY
from nextstop.sources.scratch import scratch_table

SOURCE_KEY = ("tracking_id", "source_type")
TARGET_KEY = ("target_tracking_id", "target_type")

# A rough approximate stop count is enough, since it only determines how a wave is solved.
STOP_COUNT_ERROR = 0.15

# Relative floating-point error from summation order. Smaller gains do not count as shorter paths.
ROUNDING_TOLERANCE = 1e-14


def fill_missing_legs(distances: DataFrame) -> DataFrame:
    """Return distance rows for stop pairs that have no direct leg but are connected by a path.

    Legs are directed and stay within their wave. Incomplete rows, negative lengths and
    self-loops are ignored. Duplicate legs use the minimum length.
    """
    valid_distances = distances.where(all_not_null(*DISTANCE_KEY)).where(
        "leg_distance >= 0"
    )
    legs = _drop_self_loops(valid_distances).select(*DISTANCE_KEY, "leg_distance")
    stop_counts = [
        approx_count_distinct(xxhash64(*key), STOP_COUNT_ERROR)
        for key in (SOURCE_KEY, TARGET_KEY)
    ]
    size = greatest(F.pow(greatest(*stop_counts), 2), count("*"))
    batch_plan = WaveBatchPlan(legs.groupBy(*DAY_WAVE_KEY).agg(size.alias("size")))

    filled = batch_plan.batched(legs).applyInArrow(
        _fill_batch, legs.schema.toNullable()
    )
    if batch_plan.has_oversized:
        return filled.unionByName(
            _fill_in_tiles(batch_plan.oversized(legs), batch_plan.limit)
        )
    return filled


def all_pairs_shortest_paths(lengths: np.ndarray) -> np.ndarray:
    """Run Floyd-Warshall on a stack of equally sized distance matrices (Floyd, 1962)."""
    shortest = lengths.copy()
    for via in range(shortest.shape[1]):
        np.minimum(
            shortest,
            shortest[:, :, via, None] + shortest[:, None, via, :],
            out=shortest,
        )
    return shortest


def _drop_self_loops(legs: DataFrame) -> DataFrame:
    return legs.where("tracking_id != target_tracking_id OR source_type != target_type")


def _fill_batch(batch: pa.Table) -> pa.Table:
    """Compute missing legs for a batch of complete waves, vectorized over equal stop counts."""
    waves = batch.select(DAY_WAVE_KEY)
    endpoints = pa.concat_tables(
        [batch.select(SOURCE_KEY), batch.select(TARGET_KEY).rename_columns(SOURCE_KEY)],
        promote_options="default",
    )
    wave_ids = np.tile(_factorize_rows(waves), 2)
    stop_ids = _factorize_rows(endpoints)

    # Renumber stops in wave order, so that each wave's stop ids are contiguous.
    stop_ids, unique_stops = pd.factorize(
        wave_ids * len(endpoints) + stop_ids, sort=True
    )
    endpoint_by_stop = np.empty(len(unique_stops), int)
    endpoint_by_stop[stop_ids] = np.arange(len(endpoints))
    *missing_pairs, lengths = _fill_indexed_legs(
        wave_ids[endpoint_by_stop],
        *np.split(stop_ids, 2),
        batch["leg_distance"].to_numpy(),
    )

    source_rows, target_rows = (endpoint_by_stop[ids] for ids in missing_pairs)
    key_tables = (
        waves.take(source_rows % len(batch)),
        endpoints.take(source_rows),
        endpoints.take(target_rows),
    )
    columns = [column for table in key_tables for column in table.columns]
    return pa.table([*columns, lengths], names=[*DISTANCE_KEY, "leg_distance"])


def _factorize_rows(table: pa.Table) -> np.ndarray:
    """Encode each row as an integer below the row count. Equal rows get the same code."""
    codes = np.zeros(len(table), int)
    for column in table.columns:
        value_codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
        codes, _ = pd.factorize(codes * len(table) + value_codes)
    return codes


def _fill_indexed_legs(
    wave_by_stop: np.ndarray, source: np.ndarray, target: np.ndarray, length: np.ndarray
) -> list[np.ndarray]:
    """Return the source stop ids, target stop ids and shortest-path lengths of the missing legs."""
    n_stops = np.bincount(wave_by_stop)
    wave_offsets = np.cumsum(n_stops) - n_stops
    wave = wave_by_stop[source]
    row = source - wave_offsets[wave]
    column = target - wave_offsets[wave]
    leg_wave_size = n_stops[wave]

    results = []
    for size in np.unique(n_stops):
        waves = np.flatnonzero(n_stops == size)
        leg_idx = np.flatnonzero(leg_wave_size == size)
        adjacency = np.full((len(waves), size, size), np.inf)
        adjacency[:, np.arange(size), np.arange(size)] = 0
        cells = np.searchsorted(waves, wave[leg_idx]), row[leg_idx], column[leg_idx]
        np.minimum.at(adjacency, cells, length[leg_idx])
        shortest = all_pairs_shortest_paths(adjacency)
        matrix_idx, start, end = np.nonzero(np.isinf(adjacency) & np.isfinite(shortest))
        offset = wave_offsets[waves[matrix_idx]]
        results.append((offset + start, offset + end, shortest[matrix_idx, start, end]))
    return [np.concatenate(parts) for parts in zip(*results)]


def _fill_in_tiles(legs: DataFrame, tile_cells: int) -> DataFrame:
    """Compute missing legs by tiled min-plus matrix multiplication, iterating until convergence.

    Only paths that start at a stop with missing legs and improved in the last pass are extended.
    """
    endpoints = (
        legs.select(*DAY_WAVE_KEY, *SOURCE_KEY)
        .union(legs.select(*DAY_WAVE_KEY, *TARGET_KEY))
        .distinct()
    )
    stops = number_rows(
        scratch_table(endpoints, "stops"), [*DAY_WAVE_KEY, *SOURCE_KEY], "start"
    )
    stops = scratch_table(stops, "numbered-stops")
    targets = stops.withColumnsRenamed(
        {"start": "end", **dict(zip(SOURCE_KEY, TARGET_KEY))}
    )
    indexed_legs = lookup_join(
        lookup_join(legs, stops, [*DAY_WAVE_KEY, *SOURCE_KEY]),
        targets,
        [*DAY_WAVE_KEY, *TARGET_KEY],
    )
    known_legs = indexed_legs.groupBy("start", "end").agg(
        F.min("leg_distance").alias("length")
    )
    known_legs = scratch_table(known_legs, "legs")

    stops_with_counts = lookup_join(
        stops,
        stops.groupBy(*DAY_WAVE_KEY).agg(count("*").alias("n_stops")),
        DAY_WAVE_KEY,
    )
    incomplete_stops = stops_with_counts.join(
        known_legs.groupBy("start").count(), "start"
    ).where("count < n_stops - 1")
    paths = known_legs
    frontier = scratch_table(
        known_legs.join(incomplete_stops, "start", "left_semi"), "ways"
    )
    tile_size = max(1, math.isqrt(tile_cells))
    n_partitions = int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not frontier.isEmpty():
        left_tiles = _split_into_tiles(frontier, tile_size).toDF("row", "via", "first")
        right_tiles = _split_into_tiles(paths, tile_size).toDF(
            "via", "column", "second"
        )
        tile_pairs = lookup_join(left_tiles, right_tiles, ["via"], "inner").repartition(
            n_partitions, "row", "column"
        )
        extended_paths = tile_pairs.mapInArrow(
            _min_plus_multiply, "start bigint, end bigint, length double"
        )
        candidates = paths.selectExpr("start", "end", "length", "length AS before")
        candidates = candidates.unionByName(
            extended_paths, allowMissingColumns=True
        ).groupBy("start", "end")
        shortest = candidates.agg(
            *[F.min(name).alias(name) for name in ("length", "before")]
        )
        paths = scratch_table(shortest, "ways")
        frontier = paths.where(
            f"before IS NULL OR length < before * {1 - ROUNDING_TOLERANCE}"
        )

    missing_legs = paths.join(known_legs, ["start", "end"], "left_anti")
    keyed_legs = lookup_join(
        lookup_join(missing_legs, stops, ["start"]),
        targets.drop(*DAY_WAVE_KEY),
        ["end"],
    )
    return keyed_legs.select(*DISTANCE_KEY, col("length").alias("leg_distance"))


def _split_into_tiles(paths: DataFrame, tile_size: int) -> DataFrame:
    """Group paths into `tile_size` x `tile_size` tiles, with one row per non-empty tile."""
    grouped = paths.groupBy(
        expr(f"start DIV {tile_size}"), expr(f"`end` DIV {tile_size}")
    )
    return grouped.agg(collect_list(struct("start", "end", "length")))


def _min_plus_multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the min-plus product of each tile pair: the shortest paths that pass through both."""
    for batch in batches:
        for left_tile, right_tile in zip(batch["first"], batch["second"]):
            (starts, left_ends, left_matrix), (right_starts, ends, right_matrix) = map(
                _to_dense_matrix, (left_tile, right_tile)
            )
            shortest = np.full((len(starts), len(ends)), np.inf)
            for column, row in zip(
                *np.intersect1d(left_ends, right_starts, return_indices=True)[1:]
            ):
                np.minimum(
                    shortest,
                    left_matrix[:, column, None] + right_matrix[row],
                    out=shortest,
                )
            row, column = np.nonzero(np.isfinite(shortest) & (starts[:, None] != ends))
            paths = {
                "start": starts[row],
                "end": ends[column],
                "length": shortest[row, column],
            }
            yield pa.record_batch(paths)


def _to_dense_matrix(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's distinct start ids, distinct end ids and dense distance matrix."""
    start, end, length = (field.to_numpy() for field in tile.values.flatten())
    (row, starts), (column, ends) = pd.factorize(start), pd.factorize(end)
    matrix = np.full((len(starts), len(ends)), np.inf)
    matrix[row, column] = length
    return starts, ends, matrix
