"""Tests comparing routes with brute force, for both single-task waves and chunked oversized waves."""

import math
import random
from functools import partial
from itertools import accumulate, permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextstop.queries import routes
from nextstop.routing import greedy
from nextstop.routing.batches import MAX_WAVE_SIZE_SETTING
from nextstop.routing.greedy import (
    Visit,
    build_greedy_routes,
    get_leg_lengths,
    nearest_neighbor_route,
)
from nextstop.routing.shortest import optimize_routes
from nextstop.schemas import DAY_WAVE_KEY, UNKNOWN_LEG_METRES
from nextstop.session import create_local_df
from tests.support import (
    DISTANCE_DDL,
    Database,
    create_actions_df,
    assert_same_rows,
    data_dir,
    group_rows,
    submit_jobs,
)

SETUPS = ["sample", "odd", "oversized"]


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    low_limit_session = spark.newSession()
    low_limit_session.conf.set(MAX_WAVE_SIZE_SETTING, "80")
    setups = zip(
        SETUPS,
        [(spark, data_dir("sf0.001")), (spark, odd_dir), (low_limit_session, odd_dir)],
    )
    queries = (
        routes.greedy_route_rollout,
        routes.shortest_remaining_route,
        routes.fill_missing_legs,
    )

    def run_query(query, session, input_dir):
        return query(session, input_dir).collect(), Database(input_dir)

    cases = product(queries, setups)
    yield from submit_jobs(
        {(q, name): partial(run_query, q, *setup) for q, (name, setup) in cases}
    )


class OpenWave:
    """A wave's pending stops, keyed by `line_id`, and the distances between them."""

    def __init__(self, candidates, legs):
        self.start = candidates[0][6:]
        self.stops = {row[3]: row[4:6] for row in candidates}
        self.legs = {(row[3:5], row[5:7]): row[7] for row in legs if None not in row}

    @classmethod
    def all_of(cls, database):
        candidates = database.rows(
            "SELECT file_date, courier_id, wave_index, line_id, tracking_id, action_type, "
            "last_tracking_id, last_action_type FROM candidates WHERE dataset = 'test'"
        )
        legs = group_rows(database.rows("SELECT * FROM legs"), 0, 1, 2)
        return {
            key: cls(rows, legs[key])
            for key, rows in group_rows(candidates, 0, 1, 2).items()
        }

    def lengths(self, route):
        stops = [self.start, *map(self.stops.get, route)]
        return [self.legs.get(stop_pair) for stop_pair in zip(stops, stops[1:])]

    def costs(self, route):
        return [
            UNKNOWN_LEG_METRES if leg is None else leg for leg in self.lengths(route)
        ]

    def is_allowed(self, line_id, unvisited):
        tracking_id, action_type = self.stops[line_id]
        pickup_pending = any(
            self.stops[other_id] == (tracking_id, "PICKUP") for other_id in unvisited
        )
        return not (
            action_type == "DELIVERY" and tracking_id is not None and pickup_pending
        )

    def is_feasible(self, route):
        return all(
            self.is_allowed(line_id, route[i:]) for i, line_id in enumerate(route)
        )

    def greedy(self):
        route = []
        while unvisited := sorted(set(self.stops) - set(route)):
            legs = {
                x: self.lengths([*route, x])[-1]
                for x in unvisited
                if self.is_allowed(x, unvisited)
            }
            route.append(
                min(legs, key=lambda x: math.inf if legs[x] is None else legs[x])
            )
        return route


@pytest.mark.parametrize("setup", SETUPS)
def test_greedy_routes_match_nearest_neighbor_reference(results, setup):
    rows, database = results[routes.greedy_route_rollout, setup].result()
    expected = []
    for key, wave in OpenWave.all_of(database).items():
        route = wave.greedy()
        legs = wave.lengths(route)
        steps = enumerate(zip(route, legs, accumulate(leg or 0.0 for leg in legs)), 1)
        expected += [
            (line_id, *key, step_no, leg, total)
            for step_no, (line_id, leg, total) in steps
        ]
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("setup", SETUPS)
def test_short_routes_are_optimal_and_long_routes_no_worse_than_greedy(results, setup):
    rows, database = results[routes.shortest_remaining_route, setup].result()
    waves = OpenWave.all_of(database)
    rows_by_wave = group_rows(rows, *DAY_WAVE_KEY)
    assert rows_by_wave.keys() == waves.keys()
    for key, wave in waves.items():
        steps = sorted(rows_by_wave[key], key=lambda row: row.step_no)
        route = [row.line_id for row in steps]
        cost = sum(wave.costs(route))
        assert sorted(route) == sorted(wave.stops) and wave.is_feasible(route)
        assert [row[4:] for row in steps] == [
            (*x, cost) for x in enumerate(wave.costs(route), 1)
        ]
        assert cost <= sum(wave.costs(wave.greedy()))
        if len(route) <= 8:
            feasible_routes = filter(wave.is_feasible, permutations(route))
            assert cost == min(
                sum(wave.costs(candidate)) for candidate in feasible_routes
            )


def test_shortest_route_is_independent_of_wave_size_limit(results):
    single_task, chunked = (
        results[routes.shortest_remaining_route, x].result() for x in SETUPS[1:]
    )
    assert_same_rows(chunked[0], single_task[0])


def test_oversized_wave_advances_multiple_steps_per_job(spark, monkeypatch):
    rng = random.Random(8)
    wave = ("20240301", 1, 0)
    step_calls = []
    next_step = greedy._next_step
    stops = [
        (order, action_type)
        for order in range(40)
        for action_type in ("DELIVERY", "PICKUP")
    ]
    legs = [
        (*wave, *a, *b, float(rng.randrange(500))) for a, b in product(stops, stops)
    ]
    monkeypatch.setattr(
        greedy, "_next_step", lambda *args: step_calls.append(1) or next_step(*args)
    )

    def build_route(max_wave_size):
        session = spark.newSession()
        session.conf.set(MAX_WAVE_SIZE_SETTING, max_wave_size)
        actions_df = create_actions_df(
            session, [("test", *wave, *stop, 0) for stop in stops]
        )
        return build_greedy_routes(
            actions_df, create_local_df(session, legs, DISTANCE_DDL)
        ).collect()

    assert_same_rows(build_route(1_000), build_route(10_000))
    assert 0 < len(step_calls) < 6


@pytest.mark.parametrize("setup", SETUPS)
def test_filled_legs_match_floyd_warshall_reference(results, setup):
    rows, database = results[routes.fill_missing_legs, setup].result()
    legs = database.rows(
        "SELECT * FROM leg_rows WHERE leg_distance >= 0 ORDER BY -leg_distance"
    )
    expected = []
    for key, wave_legs in group_rows(
        [row for row in legs if None not in row], 0, 1, 2
    ).items():
        edges = {(row[3:5], row[5:7]): row[7] for row in wave_legs}
        distances, stops = dict(edges), {stop for leg in edges for stop in leg}
        for via, start, end in product(stops, repeat=3):
            if start != end and (start, via) in distances and (via, end) in distances:
                via_distance = distances[start, via] + distances[via, end]
                distances[start, end] = min(
                    distances.get((start, end), math.inf), via_distance
                )
        expected += [
            (*key, *a, *b, dist)
            for (a, b), dist in distances.items()
            if (a, b) not in edges
        ]
    assert expected
    assert_same_rows(rows, expected)


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 14), st.randoms(use_true_random=False))
def test_route_optimization_preserves_feasibility_and_never_increases_cost(
    n_orders, rng
):
    stops = [(f"P{i}", None) for i in range(n_orders)]
    stops += [(f"D{i}", f"P{i}") for i in range(n_orders)]
    rng.shuffle(stops)
    visits = [
        Visit(i, "20240301", 1, 0, "start", *stop) for i, stop in enumerate(stops)
    ]
    positions = {
        name: rng.randrange(1000) for name in ["start", *[stop for stop, _ in stops]]
    }
    distances = {
        a: {b: float(abs(x - y)) for b, y in positions.items()}
        for a, x in positions.items()
    }

    route = nearest_neighbor_route(visits, distances)
    greedy_cost = sum(get_leg_lengths(route, distances))
    optimize_routes([route], distances)
    stop_order = [visit.stop for visit in route]
    assert sorted(route) == visits
    assert all(
        stop_order.index(f"P{i}") < stop_order.index(f"D{i}") for i in range(n_orders)
    )
    assert sum(get_leg_lengths(route, distances)) <= greedy_cost
