"""Find a short, feasible route through each open wave's pending stops.

The greedy route is split into segments of up to eight stops between fixed boundary stops, and each
segment is solved optimally by dynamic programming over subsets (Held and Karp, 1962). A route of
up to eight stops is a single segment and so becomes optimal; a longer one never gets worse. The
segments of a wave too large for one task are distributed across tasks, with the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
)

from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import annotate_groups, group_sum
from nextstop.routing.greedy import (
    GreedyRoutes,
    LegLengths,
    Route,
    Visit,
    get_leg_lengths,
    with_leg_distances,
)
from nextstop.schemas import DAY_WAVE_KEY, UNKNOWN_LEG_METRES
from nextstop.sources.scratch import scratch_table

SEGMENT_SIZE = 8

# Size of a route's first segment in each pass, varied so that the fixed stops differ by pass.
FIRST_SEGMENT_SIZES = (SEGMENT_SIZE, 2, 5)

# Number of segments solved per vectorized call. Each uses about 20 kB of memory.
SEGMENT_BATCH_SIZE = 2048


class RouteSegment(NamedTuple):
    route: Route
    start: int
    end: int


def build_shortest_routes(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Return every pending action with its `step_no`, `move_cost` and its wave's `route_cost`."""
    routes = GreedyRoutes.of(actions, distances)
    steps = routes.in_tasks(_build_step_rows, "move_cost double, route_cost double")
    if not routes.batches.has_oversized:
        return steps
    visits, legs = routes.in_pieces()
    for first_segment_size in FIRST_SEGMENT_SIZES:
        visits = scratch_table(
            _optimize_segments_distributed(visits, legs, first_segment_size), "routes"
        )
    cost = coalesce("leg_distance", lit(UNKNOWN_LEG_METRES))
    oversized_steps = (
        with_leg_distances(visits, legs)
        .withColumn("move_cost", cost)
        .drop("leg_distance")
    )
    total_cost = group_sum(col("move_cost"))
    return steps.unionByName(
        annotate_groups(
            oversized_steps, DAY_WAVE_KEY, ["step_no"], route_cost=total_cost
        )
    )


def optimize_routes(routes: list[Route], leg_lengths: LegLengths) -> None:
    """Reorder feasible routes in place to reduce their cost."""
    for first_segment_size in FIRST_SEGMENT_SIZES:
        _reorder_segments(
            (
                segment
                for route in routes
                for segment in _split_into_segments(route, first_segment_size)
            ),
            leg_lengths,
        )
        routes = [route for route in routes if len(route) > SEGMENT_SIZE]


def find_optimal_orderings(cost: np.ndarray, prerequisites: np.ndarray) -> np.ndarray:
    """Find the minimum-cost ordering of k stops for a batch of problems, using Held-Karp.

    `cost[p, a, b]` is the cost of moving from stop a to stop b in problem p; index k is the fixed
    stop before the first (as a) or after the last (as b). `prerequisites[p, b]` is a bitmask of
    the stops that must precede b.
    """
    n_problems, k = prerequisites.shape
    problem_idx = np.arange(n_problems)
    min_cost = np.full((1 << k, n_problems, k), np.inf)
    predecessor = np.zeros(min_cost.shape, np.int8)
    for subset in range(1, 1 << k):
        for last in (stop for stop in range(k) if subset >> stop & 1):
            prev_subset = subset ^ (1 << last)
            path_costs = (
                min_cost[prev_subset] + cost[:, :k, last]
                if prev_subset
                else cost[:, k:, last]
            )
            predecessor[subset, :, last] = path_costs.argmin(axis=1)
            is_blocked = prerequisites[:, last] & ~prev_subset
            min_cost[subset, :, last] = np.where(
                is_blocked, np.inf, path_costs.min(axis=1)
            )

    orderings = np.empty((n_problems, k), int)
    subset, last = np.full(n_problems, (1 << k) - 1), (
        min_cost[-1] + cost[:, :k, k]
    ).argmin(axis=1)
    for position in reversed(range(k)):
        orderings[:, position] = last
        subset, last = subset ^ (1 << last), predecessor[
            subset, problem_idx, last
        ].astype(int)
    return orderings


def _split_into_segments(
    route: Route, first_segment_size: int
) -> Iterator[RouteSegment]:
    for start in range(
        first_segment_size - SEGMENT_SIZE, len(route) - 1, SEGMENT_SIZE + 1
    ):
        yield RouteSegment(route, max(start, 0), min(start + SEGMENT_SIZE, len(route)))


def _optimize_segments_distributed(
    visits: DataFrame, legs: DataFrame, first_segment_size: int
) -> DataFrame:
    """Run one `optimize_routes` pass on numbered visits, with a row per segment and its fixed ends."""
    needs_pass = col("n_steps") > (
        0 if first_segment_size == SEGMENT_SIZE else SEGMENT_SIZE
    )
    shifted_position = col("step_no") - 1 - first_segment_size + SEGMENT_SIZE
    segment_id = floor(shifted_position / (SEGMENT_SIZE + 1))
    is_fixed = shifted_position % (SEGMENT_SIZE + 1) == SEGMENT_SIZE
    visit = struct(*Visit._fields).alias("visit")
    member = struct("step_no", is_fixed.alias("is_fixed"), visit)
    segments = scratch_table(
        visits.filter(needs_pass)
        .withColumn(
            "stretch", explode(sequence(segment_id, segment_id + is_fixed.cast("int")))
        )
        .groupBy(*DAY_WAVE_KEY, "stretch")
        .agg(sort_array(collect_list(member)).alias("members")),
        "stretches",
    )
    segment_key = [*DAY_WAVE_KEY, "stretch"]
    stop_pairs = segments.withColumn(
        "origin", explode(array_union("members.visit.stop", "members.visit.origin"))
    ).select(
        *segment_key,
        "origin",
        explode(array_distinct("members.visit.stop")).alias("stop"),
    )
    segment_legs = lookup_join(stop_pairs, legs, ["origin", "stop"], "inner").groupBy(
        segment_key
    )
    segment_legs = segment_legs.agg(
        collect_list(struct("origin", "stop", "leg_distance")).alias("legs")
    )
    step_updates = lookup_join(segments, segment_legs, segment_key).mapInArrow(
        _renumber_steps, "line_id bigint, moved_to bigint"
    )
    renumbered = lookup_join(visits, step_updates, ["line_id"])
    return renumbered.withColumn("step_no", coalesce("moved_to", "step_no")).drop(
        "moved_to"
    )


def _renumber_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leg_lengths: LegLengths = defaultdict(dict)
        segments, step_nos = [], []
        for members, legs in zip(batch["members"].to_pylist(), batch["legs"]):
            for leg in legs.as_py() or []:
                leg_lengths[leg["origin"]][leg["stop"]] = leg["leg_distance"]
            if movable_idx := [
                i for i, member in enumerate(members) if not member["is_fixed"]
            ]:
                route = [Visit(**member["visit"]) for member in members]
                segments.append(
                    RouteSegment(route, movable_idx[0], movable_idx[-1] + 1)
                )
                step_nos += [members[i]["step_no"] for i in movable_idx]
        _reorder_segments(segments, leg_lengths)
        line_ids = [
            visit.line_id
            for route, start, end in segments
            for visit in route[start:end]
        ]
        if line_ids:
            yield pa.record_batch({"line_id": line_ids, "moved_to": step_nos})


def _reorder_segments(
    segments: Iterable[RouteSegment], leg_lengths: LegLengths
) -> None:
    by_size = defaultdict(list)
    for segment in segments:
        by_size[segment.end - segment.start].append(segment)
    for group in by_size.values():
        for offset in range(0, len(group), SEGMENT_BATCH_SIZE):
            _reorder_segment_batch(
                group[offset : offset + SEGMENT_BATCH_SIZE], leg_lengths
            )


def _reorder_segment_batch(
    segments: list[RouteSegment], leg_lengths: LegLengths
) -> None:
    """Reorder equally sized segments in place to minimize their cost."""
    costs, prerequisites = [], []
    for route, start, end in segments:
        stops = [visit.stop for visit in route[start:end]]
        origins = [*stops, route[start - 1].stop if start else route[0].origin]
        # No stop follows the end of the route, so every final move has the same cost.
        targets = [*stops, route[end].stop if end < len(route) else None]
        outgoing_legs = [leg_lengths.get(origin, {}) for origin in origins]
        costs.append(
            [
                [legs.get(stop, UNKNOWN_LEG_METRES) for stop in targets]
                for legs in outgoing_legs
            ]
        )
        prerequisites.append(
            [
                sum(
                    1 << position
                    for position, stop in enumerate(stops)
                    if stop == visit.pickup
                )
                for visit in route[start:end]
            ]
        )
    orderings = find_optimal_orderings(
        np.array(costs), np.array(prerequisites)
    ).tolist()
    for (route, start, end), ordering in zip(segments, orderings):
        route[start:end] = [route[start + position] for position in ordering]


def _build_step_rows(routes: list[Route], leg_lengths: LegLengths) -> list[tuple]:
    optimize_routes(routes, leg_lengths)
    rows = []
    for route in routes:
        costs = [
            UNKNOWN_LEG_METRES if leg is None else leg
            for leg in get_leg_lengths(route, leg_lengths)
        ]
        total_cost = sum(costs)
        steps = enumerate(zip(route, costs), 1)
        rows += [
            (*visit.identity, step_no, cost, total_cost)
            for step_no, (visit, cost) in steps
        ]
    return rows
