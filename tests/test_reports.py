"""Tests for the reports on a small synthetic dataset with hand-computed expected results."""

from functools import partial

import pytest

from nextstop.queries.catalog import QUERIES
from nextstop.schemas import COURIER, DISTANCE, ORDER, STOP_KEY, WAVE_KEY
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, selected_parameters, submit_jobs

P, D = "PICKUP", "DELIVERY"
FEB_1 = "20240201"
FEB_3 = "20240203"
MAR_1 = "20240301"
A = ("train", FEB_1, 1, 0)
B = ("train", FEB_3, 1, 0)
SHORT = ("train", FEB_3, 2, 0)
OPEN = ("test", MAR_1, 1, 0)
UNSTARTED = ("test", MAR_1, 2, 0)

# Candidates: lines 4 to 6 after line 3, lines 10 to 12 after line 9, 16 and 17 after 15, and 18.
ACTIONS = {
    1: (*A, 1, P, 100),
    2: (*A, 2, P, 200),
    3: (*A, 1, D, 400),
    4: (*A, 2, D, 500),
    5: (*A, 3, P, 500),
    6: (*A, 3, D, 900),
    7: (*B, 4, D, 1000),
    8: (*B, 4, P, 900),
    9: (*B, 5, P, None),
    10: (*B, 5, D, 1300),
    11: (*B, 5, D, 1250),
    12: (*B, None, "pickup", 0),
    13: (*SHORT, 6, D, 1100),
    14: (*SHORT, 7, D, 1200),
    15: (*OPEN, 8, P, 2000),
    16: (*OPEN, 8, D, 0),
    17: (*OPEN, 9, P, 0),
    18: (*UNSTARTED, 9, D, 0),
    19: ("train", FEB_1, None, 0, 1, P, 90),
}
DISTANCES = [
    (*A[1:], 1, P, 2, P, 50.0),
    (*A[1:], 1, D, 2, D, 300.0),
    (*A[1:], 1, D, 2, D, 200.0),
    (*A[1:], 1, D, 3, P, 200.0),
    (*A[1:], 2, D, 1, D, 10.0),
    (*A[1:], 2, D, 3, P, 70.0),
    (*A[1:], 2, D, 2, D, 0.0),
    (*A[1:], 2, D, 99, P, 5.0),
    (*B[1:], 5, P, 5, D, None),
    (*B[1:], 5, P, None, "pickup", 1.0),
    (*OPEN[1:], 8, P, 8, D, 250.0),
    (*OPEN[1:], 8, P, 8, D, 250.0),
]
ORDERS = [
    (FEB_1, 1, "clear", "a", "s1", 400, 110, None),
    (FEB_1, 2, "storm", "a", "s1", 480, 170, None),
    (FEB_3, 2, "clear", "a", "s1", 450, 170, None),
    (FEB_3, 4, None, "a", "", 990, 1000, None),
    (FEB_3, 5, "storm", "a", None, None, 5, None),
    (FEB_3, 6, "clear", "a", "s2", 1000, None, None),
    (MAR_1, 8, "clear", "a", "s2", 2500, 0, None),
    (MAR_1, 20, "clear", "a", "s2", 2600, 2100, None),
    (MAR_1, None, "clear", "a", "s2", 1, 1, None),
]
COURIERS = [
    (FEB_1, 1, 1, 2.0),
    (FEB_1, 1, 2, 4.0),
    (MAR_1, 1, 2, None),
    (FEB_3, None, 4, 9.0),
]

# Everything from the third line of the first file onward is intentionally malformed.
FILES = {
    "train/courier/courier_20240228.txt": [
        "courier_speed,x,courier_id",
        '1,"a,b",2',
        "",
        "1,2",
    ],
    "train/courier/courier_20240228_b.txt": [
        "courier_id",
        "7",
        "7",
        "courier_id",
        "1.5",
    ],
    "train/courier/courier_20240301.txt": ["courier_id,courier_level,courier_speed"],
    "train/courier/old/courier_20240229.txt": ["courier_id", "7"],
}

EXPECTED = {
    "route_legs": [
        (2, 1, *A, 50.0, 100, 0.5),
        (3, 2, *A, None, 200, None),
        (4, 3, *A, 200.0, 100, 2.0),
        (5, 4, *A, 70.0, 0, None),
        (6, 5, *A, None, 400, None),
        (8, 7, *B, None, -100, None),
        (10, 8, *B, None, 400, None),
        (11, 10, *B, None, -50, None),
        (14, 13, *SHORT, None, 100, None),
    ],
    "wave_summary": [
        (*A, 6, 3, 100, 900, 2, 0),
        (*B, 6, 2, 900, 1300, 0, -1),
        (*SHORT, 2, 2, 1100, 1200, 0, -2),
        (*OPEN, 3, 2, 2000, 2000, 1, 1),
        (*UNSTARTED, 1, 1, None, None, 0, 0),
    ],
    "wave_integrity_report": [(*B, 6, 1, 2, 2, 1, 1), (*SHORT, 2, 0, 0, 0, 0, 2)],
    "distance_matrix_audit": [
        (*A, 6, 5, 25, 1),
        (*B, 4, 0, 12, 0),
        (*SHORT, 2, 0, 2, 0),
        (*OPEN, 3, 1, 5, 0),
        (*UNSTARTED, 1, 0, 0, 0),
    ],
    "late_delivery_rollup": [
        ("both", "clear", "2", 2, 1, 0.5, 50.0),
        ("both", "clear", "nan", 1, 1, 1.0, 100.0),
        ("both", "nan", "nan", 1, 1, 1.0, 10.0),
        ("weather", "clear", "all", 3, 2, 2 / 3, 75.0),
        ("weather", "nan", "all", 1, 1, 1.0, 10.0),
        ("level", "all", "2", 2, 1, 0.5, 50.0),
        ("level", "all", "nan", 2, 2, 1.0, 55.0),
        ("total", "all", "all", 4, 3, 0.75, 160 / 3),
    ],
    "courier_daily_scorecard": [
        (1, FEB_1, 3, 1, 0, 0, 1),
        (1, FEB_3, 2, 1, 3, 1, 1),
        (2, FEB_3, 2, 1, 0, 0, 1),
    ],
    "order_timeline": [
        (1, True, 3, 110, 400, 90, 400, 0, "delivered"),
        (2, True, 2, 170, 450, 200, 500, 50, "delivered"),
        (3, False, 2, None, None, 500, 900, None, "delivered"),
        (4, True, 2, 1000, 990, 900, 1000, 10, "delivered"),
        (5, True, 3, 5, None, None, 1250, None, "delivered"),
        (6, True, 1, None, 1000, None, 1100, 100, "delivered"),
        (7, False, 1, None, None, None, 1200, None, "delivered"),
        (8, True, 2, 0, 2500, 2000, None, None, "picked"),
        (9, False, 2, None, None, None, None, None, "waiting"),
        (20, True, 0, 2100, 2600, None, None, None, "unassigned"),
    ],
    # Train has 15 feature rows: line 4 eight times, lines 5 and 6 twice, and 10 to 12 once each.
    # Test has four: line 16 twice, and lines 17 and 18.
    "train_test_drift": [
        ("leg_distance", 1 / 3, 0.5, 240.0, 250.0, 0.6),
        ("courier_level", 0.2, 0.25, 1.5, 2.0, 0.5),
        ("courier_speed", 0.2, 1.0, 3.0, None, None),
        ("last_time", 0.2, 0.25, 400.0, 2000.0, 1.0),
        ("promise_deliver_time", 7 / 15, 0.5, 465.0, 2500.0, 1.0),
        ("estimate_pick_time", 1 / 3, 0.5, 137.0, 0.0, 1.0),
    ],
    "pickup_estimate_error": [("s1", 4, 22.5, 7.5, -10), ("", 1, 100.0, -100.0, -100)],
    "lookup_key_conflicts": [
        ("delivery_orders", 9, 1, 7, 1, 1, 2),
        ("stop_distances", 12, 1, 9, 2, 1, 2),
        ("courier_days", 4, 1, 2, 1, 1, 2),
    ],
    "feature_join_coverage": [
        ("train", FEB_1, 3, 0, 1, 2, 0, 3, 12),
        ("train", FEB_3, 3, 0, 1, 1, 3, 0, 3),
        ("test", MAR_1, 3, 1, 2, 2, 1, 1, 4),
    ],
    "next_stop_rank_profile": [(2, 1, 0.5), (3, 1, 1.0)],
    "travel_time_baseline_error": [
        (FEB_1, 1, 1, 50.0),
        (FEB_3, 1, 0, None),
        ("all", 2, 1, 50.0),
    ],
    "validate_daily_files": [
        (list(FILES)[0], "courier", "courier_level", "x", True, 1, 1, 0, 1),
        (
            list(FILES)[1],
            "courier",
            "courier_level,courier_speed",
            "",
            False,
            0,
            0,
            2,
            2,
        ),
        (list(FILES)[2], "courier", "", "", False, 0, 0, 0, 0),
    ],
    "daily_file_completeness": [
        ("train", "courier", "20240228", 2, 6, "ok"),
        ("train", "courier", "20240229", 0, 0, "missing"),
        ("train", "courier", "20240301", 1, 0, "empty"),
        *[
            ("train", entity, day, 0, 0, "missing")
            for entity in ("action", "order", "distance")
            for day in ("20240228", "20240229", "20240301")
        ],
    ],
}


def rows_to_dicts(columns, rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    actions = [(line_id, *row) for line_id, row in reversed(ACTIONS.items())]
    lines = [
        (path, line_no, text)
        for path in FILES
        for line_no, text in enumerate(FILES[path], 1)
    ]
    tables = {
        "wave_actions": rows_to_dicts(
            ["line_id", *WAVE_KEY, *STOP_KEY, "expect_time"], actions
        ),
        "stop_distances": rows_to_dicts(["file_date", *DISTANCE.columns], DISTANCES),
        "delivery_orders": rows_to_dicts(["file_date", *ORDER.columns], ORDERS),
        "courier_days": rows_to_dicts(["file_date", *COURIER.columns], COURIERS),
        "file_lines": rows_to_dicts(["file_path", "line_no", "line_text"], lines),
    }
    write_tables(input_dir, tables)

    def run_query(name):
        return QUERIES[name](spark, str(input_dir)).collect()

    yield from submit_jobs(
        {
            name: partial(run_query, name)
            for name in selected_parameters(request, "name")
        }
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
