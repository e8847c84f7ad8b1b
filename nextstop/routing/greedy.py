"""Greedy nearest-neighbor routing: always move to the nearest eligible stop.

A delivery is eligible once its order has no pending pickup. Stops without a known leg distance
rank last, and ties are broken by the smallest `line_id`.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle, groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from nextstop.functions.actions import is_delivery
from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import (
    annotate_groups,
    group_size,
    row_position,
    running_sum,
)
from nextstop.operators.samples import pending_candidates
from nextstop.routing.batches import WaveBatchPlan
from nextstop.routing.open_waves import (
    NULL_STOP_KEY,
    ROUTE_COLUMNS,
    get_pending_legs,
    leg_key_columns,
    stop_key,
)
from nextstop.schemas import DAY_WAVE_KEY, PICKUP
from nextstop.sources.scratch import materialize, create_scratch_folder, scratch_table

# Sentinel for all stops excluded from a task's input. A route that reaches it must be truncated.
OVERFLOW_KEY = "beyond"
LINE_ID_SENTINEL = 1 << 63

# Known leg distances, keyed by origin stop and then by destination stop.
LegLengths = dict[str, dict[str, float]]


class Visit(NamedTuple):
    """A pending action. `origin` is its wave's last known stop; `pickup` must come before it."""

    line_id: int
    file_date: str
    courier_id: int
    wave_index: int
    origin: str
    stop: str
    pickup: str | None

    @property
    def identity(self) -> tuple[int, str, int, int]:
        return self.line_id, self.file_date, self.courier_id, self.wave_index


Route = list[Visit]


@dataclass(frozen=True)
class GreedyRoutes:
    """Greedy routing over all open waves, given their pending `visits` and measured `legs`."""

    visits: DataFrame
    legs: DataFrame
    batches: WaveBatchPlan

    @classmethod
    def of(cls, actions: DataFrame, distances: DataFrame) -> GreedyRoutes:
        pending = materialize(pending_candidates(actions))
        legs = materialize(
            get_pending_legs(pending, distances).where(isnotnull("leg_distance"))
        )
        pickup_key = nullif(stop_key("tracking_id", lit(PICKUP)), lit(NULL_STOP_KEY))
        pickup = when(is_delivery(), pickup_key).alias("pickup")
        return cls(
            pending.select("line_id", *DAY_WAVE_KEY, *leg_key_columns(), pickup),
            legs.select(*DAY_WAVE_KEY, *leg_key_columns(), "leg_distance"),
            WaveBatchPlan.by_row_count(pending, legs),
        )

    def in_tasks(
        self, build_rows: Callable[[list[Route], LegLengths], list], ddl: str
    ) -> DataFrame:
        """Apply `build_rows` to each batch of routes. The schema is `ROUTE_COLUMNS` plus `ddl`."""

        def solve_batch(visits: pd.DataFrame, legs: pd.DataFrame) -> pd.DataFrame:
            leg_lengths = _build_leg_lookup(legs)
            waves = groupby(_to_sorted_visits(visits), attrgetter(*DAY_WAVE_KEY))
            routes = [
                nearest_neighbor_route(list(wave), leg_lengths) for _, wave in waves
            ]
            return pd.DataFrame(build_rows(routes, leg_lengths))

        cogrouped = self.batches.batched(self.visits).cogroup(
            self.batches.batched(self.legs)
        )
        return cogrouped.applyInPandas(solve_batch, f"{ROUTE_COLUMNS}, {ddl}")

    def in_pieces(self) -> tuple[DataFrame, DataFrame]:
        """Return the oversized waves' visits with `step_no` and `n_steps`, and their shortest legs.

        Alternates between two strategies: resolving as many steps as a task can determine exactly
        from a bounded subset of the wave, and a single join-based step, which guarantees progress.
        """
        visits = scratch_table(self.batches.oversized(self.visits), "visits")
        legs = self.batches.oversized(self.legs).groupBy("origin", "stop")
        legs = scratch_table(
            legs.agg(F.min("leg_distance").alias("leg_distance")), "legs"
        )
        spark, unvisited = visits.sparkSession, visits
        folder = create_scratch_folder(spark, "route")
        strategies = cycle(
            [lambda *dfs: _resolve_next_steps(*dfs, self.batches.limit), _next_step]
        )
        for iteration, strategy in enumerate(strategies):
            strategy(unvisited, legs).write.parquet(f"{folder}/turn={iteration}")
            steps = spark.read.parquet(f"{folder}/turn={iteration}")
            current_stops = steps.groupBy(*DAY_WAVE_KEY).agg(
                max_by("stop", "place").alias("here")
            )
            remaining = lookup_join(
                unvisited.join(steps, "line_id", "left_anti"),
                current_stops,
                DAY_WAVE_KEY,
            )
            remaining = remaining.withColumn("origin", coalesce("here", "origin")).drop(
                "here"
            )
            unvisited = scratch_table(remaining, "visits")
            if unvisited.isEmpty():
                break
        routed = visits.join(
            spark.read.parquet(folder).select("line_id", "turn", "place"), "line_id"
        )
        numbered = annotate_groups(
            routed,
            DAY_WAVE_KEY,
            ["turn", "place"],
            step_no=row_position(),
            n_steps=group_size(),
        )
        return scratch_table(numbered.drop("turn", "place"), "routes"), legs


def build_greedy_routes(actions: DataFrame, distances: DataFrame) -> DataFrame:
    """Return every pending action with its `step_no`, leg distance and cumulative distance."""
    routes = GreedyRoutes.of(actions, distances)
    steps = routes.in_tasks(
        _build_step_rows, "leg_distance double, total_distance double"
    )
    if not routes.batches.has_oversized:
        return steps
    running_total = running_sum(coalesce("leg_distance", lit(0.0)))
    oversized_steps = with_leg_distances(*routes.in_pieces())
    return steps.union(
        annotate_groups(
            oversized_steps, DAY_WAVE_KEY, ["step_no"], total_distance=running_total
        )
    )


def with_leg_distances(visits: DataFrame, legs: DataFrame) -> DataFrame:
    """Join numbered visits to deduplicated legs and return `ROUTE_COLUMNS` plus `leg_distance`."""
    previous_stops = visits.selectExpr(
        *DAY_WAVE_KEY, "step_no + 1 AS step_no", "stop AS previous"
    )
    steps = lookup_join(visits, previous_stops, [*DAY_WAVE_KEY, "step_no"])
    steps = steps.withColumn("origin", coalesce("previous", "origin"))
    joined = lookup_join(steps, legs, ["origin", "stop"])
    return joined.select("line_id", *DAY_WAVE_KEY, "step_no", "leg_distance")


def _next_step(unvisited: DataFrame, legs: DataFrame) -> DataFrame:
    """Select the nearest eligible visit for each wave."""
    pending_stops = unvisited.select(col("stop").alias("pickup")).distinct()
    eligible = lookup_join(
        lookup_join(unvisited, pending_stops, ["pickup"], "left_anti"),
        legs,
        ["origin", "stop"],
    )
    nearest = F.min(struct(isnull("leg_distance"), "leg_distance", "line_id", "stop"))
    selected = eligible.groupBy(*DAY_WAVE_KEY).agg(nearest.alias("nearest"))
    return selected.selectExpr(
        "nearest.line_id", *DAY_WAVE_KEY, "nearest.stop", "0L AS place"
    )


def _resolve_next_steps(unvisited: DataFrame, legs: DataFrame, limit: int) -> DataFrame:
    """Return as many next visits per wave as its first lines and their nearest legs determine."""
    max_visits = max(1, limit // 4)
    ranked = annotate_groups(
        unvisited, DAY_WAVE_KEY, ["line_id"], rank=row_position(), n=group_size()
    )
    included = scratch_table(ranked.where(col("rank") <= max_visits), "visits")
    stops = ranked.groupBy("stop").agg((F.max("rank") <= max_visits).alias("is_shown"))
    stops = scratch_table(stops, "stops")
    excluded_pickups = stops.where("NOT is_shown").selectExpr(
        "stop AS pickup", f"'{OVERFLOW_KEY}' AS to"
    )
    visits = lookup_join(included, excluded_pickups, ["pickup"])
    visits = visits.withColumn("pickup", coalesce("to", "pickup"))

    n_nearest = (
        (limit / (least("n", lit(max_visits)) + 1)).cast("long").alias("n_nearest")
    )
    origin = explode(array("origin", "stop")).alias("origin")
    origins = included.select(*DAY_WAVE_KEY, origin, n_nearest).distinct()
    outgoing_legs = legs.join(origins, "origin").join(stops, "stop")
    ranked_legs = annotate_groups(
        outgoing_legs, ["origin"], ["leg_distance", "stop"], rank=row_position()
    )
    # The first excluded leg marks the cutoff. Shorten it by an epsilon, since it may win a tie.
    is_cutoff = col("rank") > col("n_nearest")
    length = col("leg_distance")
    length = when(is_cutoff, length - 1e-9 * (1 + F.abs(length))).otherwise(length)
    nearest_legs = ranked_legs.where("rank <= n_nearest + 1").select(
        *[col(name).alias(name) for name in DAY_WAVE_KEY],
        "origin",
        when(col("is_shown") & ~is_cutoff, col("stop"))
        .otherwise(OVERFLOW_KEY)
        .alias("stop"),
        length.alias("leg_distance"),
    )

    def solve_prefix(
        wave_visits: pd.DataFrame, wave_legs: pd.DataFrame
    ) -> pd.DataFrame:
        sorted_visits = _to_sorted_visits(wave_visits)
        sentinel = sorted_visits[0]._replace(
            line_id=LINE_ID_SENTINEL, stop=OVERFLOW_KEY, pickup=None
        )
        route = nearest_neighbor_route(
            [*sorted_visits, sentinel], _build_leg_lookup(wave_legs)
        )
        prefix = enumerate(takewhile(lambda visit: visit is not sentinel, route))
        return pd.DataFrame(
            [(*visit.identity, visit.stop, position) for position, visit in prefix]
        )

    schema = unvisited.selectExpr(
        "line_id", *DAY_WAVE_KEY, "stop", "0L AS place"
    ).schema
    return (
        visits.groupBy(*DAY_WAVE_KEY)
        .cogroup(nearest_legs.groupBy(*DAY_WAVE_KEY))
        .applyInPandas(solve_prefix, schema)
    )


def _to_sorted_visits(visits: pd.DataFrame) -> list[Visit]:
    sorted_visits = visits.sort_values([*DAY_WAVE_KEY, "line_id"])[list(Visit._fields)]
    return list(map(Visit._make, sorted_visits.itertuples(False)))


def _build_leg_lookup(legs: pd.DataFrame) -> LegLengths:
    """Index leg distances by origin and stop, keeping the minimum for duplicate legs."""
    leg_lengths: LegLengths = defaultdict(dict)
    legs = legs.sort_values("leg_distance", ascending=False)
    for origin, stop, length in zip(legs["origin"], legs["stop"], legs["leg_distance"]):
        leg_lengths[origin][stop] = length
    return leg_lengths


def nearest_neighbor_route(visits: Sequence[Visit], leg_lengths: LegLengths) -> Route:
    """Return one wave's visits in greedy order. The input must be sorted by `line_id`."""
    pending_by_stop: dict[str, deque[Visit]] = {}
    for visit in visits:
        pending_by_stop.setdefault(visit.stop, deque()).append(visit)
    eligible, blocked = [], defaultdict(list)
    for visit in visits:
        (blocked[visit.pickup] if visit.pickup in pending_by_stop else eligible).append(
            visit
        )

    route, visited, current_stop = [], set(), visits[0].origin
    while pending_by_stop:
        reachable = [
            (length, pending_by_stop[stop][0])
            for stop, length in leg_lengths.get(current_stop, {}).items()
            if stop in pending_by_stop
            and pending_by_stop[stop][0].pickup not in pending_by_stop
        ]
        while eligible[0].line_id in visited:
            heapq.heappop(eligible)
        current_stop = (min(reachable)[1] if reachable else eligible[0]).stop
        route.append(pending_by_stop[current_stop].popleft())
        visited.add(route[-1].line_id)
        if not pending_by_stop[current_stop]:
            del pending_by_stop[current_stop]
            for visit in blocked[current_stop]:
                heapq.heappush(eligible, visit)
    return route


def get_leg_lengths(route: Route, leg_lengths: LegLengths) -> list[float | None]:
    """Return the length of each visit's incoming leg, or None if it is unknown."""
    origins = [route[0].origin, *[visit.stop for visit in route]]
    return [
        leg_lengths.get(origin, {}).get(visit.stop)
        for origin, visit in zip(origins, route)
    ]


def _build_step_rows(routes: list[Route], leg_lengths: LegLengths) -> list[tuple]:
    rows = []
    for route in routes:
        legs = get_leg_lengths(route, leg_lengths)
        steps = enumerate(
            zip(route, legs, accumulate(length or 0.0 for length in legs)), 1
        )
        rows += [
            (*visit.identity, step_no, leg, total)
            for step_no, (visit, leg, total) in steps
        ]
    return rows
