"""Tests for evaluating predictions and closing waves using completion reports."""

import csv
from contextlib import suppress
from itertools import combinations
from statistics import fmean

from nextstop import cli
from nextstop.plans.closing import OpenWaves
from nextstop.queries import outcomes, routes, sql
from nextstop.reports.outcomes import route_accuracy
from nextstop.schemas import DAY_WAVE_KEY, STOP_KEY
from nextstop.session import create_local_df
from nextstop.sources.inputs import Inputs
from nextstop.sources.results import RESULT, write_daily
from tests.odd_tables import write_tables
from tests.support import (
    Database,
    CrashingStage,
    Stopped,
    assert_same_rows,
    group_rows,
    options,
)


def test_route_accuracy_matches_brute_force_pairwise_count(spark, strained, odd_dir):
    db, expected = Database(odd_dir), []
    db.add(
        "route",
        routes.greedy_route_rollout(spark, odd_dir).select("line_id", "step_no"),
    )
    stop_key = "file_date, courier_id, wave_index, tracking_id, action_type"
    matched_stops = db.rows(
        f"SELECT {stop_key}, done_time, min(step_no) AS step FROM route JOIN wave_actions "
        f"USING (line_id) JOIN stop_outcomes USING ({stop_key}) GROUP BY ALL ORDER BY step"
    )
    for wave, stops in group_rows(matched_stops, 0, 1, 2).items():
        times = [row[5] for row in stops]
        actual_order = sorted(range(len(times)), key=times.__getitem__)
        errors = [
            abs(actual_order.index(position) - position)
            for position in range(len(times))
        ]
        concordant = sum(a < b for a, b in combinations(times, 2))
        discordant = sum(a > b for a, b in combinations(times, 2))
        agreement = (
            (concordant - discordant) / (concordant + discordant)
            if concordant + discordant
            else None
        )
        correct_prefix_len = [*map(bool, errors), True].index(True)
        expected.append(
            (
                *wave,
                len(times),
                concordant,
                discordant,
                agreement,
                fmean(errors),
                correct_prefix_len,
            )
        )
    assert any(row[4] and row[5] for row in expected)
    assert_same_rows(
        outcomes.route_accuracy_on_outcomes(strained, odd_dir).collect(), expected
    )


def test_route_accuracy_accepts_routes_keyed_by_line_id_or_stop_key(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    steps_df = routes.shortest_remaining_route(spark, odd_dir)
    stops_df = steps_df.join(
        inputs.actions.select("line_id", *STOP_KEY), "line_id"
    ).drop("line_id")
    by_line, by_stop = (
        route_accuracy(df, inputs.actions, inputs.outcomes).collect()
        for df in (steps_df, stops_df)
    )
    assert by_line and sorted(by_line) == sorted(by_stop)


def test_evaluate_command_scores_results_directory(spark, tmp_path, capsys):
    def make_stop(courier, order, **extra_fields):
        wave = dict(
            dataset="test", file_date="20240301", courier_id=courier, wave_index=0
        )
        return dict(
            wave, tracking_id=order, action_type="PICKUP", expect_time=0, **extra_fields
        )

    # Courier 1 completed both stops at the same time. Courier 2 completed only the stop that was
    # not predicted, and courier 3 reported neither pending stop.
    times = [
        (1, 1, 100),
        (1, 1, 900),
        (1, 2, 100),
        (2, 2, 200),
        (2, 1, 0),
        (2, 9, 5),
        (3, 9, 5),
    ]
    reports = [
        make_stop(*row[:2], report_id=i, done_time=row[2])
        for i, row in enumerate(times)
    ]
    pending = [make_stop(courier, order) for courier in (1, 2, 3) for order in (1, 2)]
    write_tables(tmp_path, {"wave_actions": pending, "action_outcomes": reports})
    rows = [
        ("20240301", courier, 0, 1, None, None, "PICKUP", 130.0)
        for courier in (1, 2, 3)
    ]
    write_daily(
        create_local_df(spark, rows, f"file_date string, {RESULT.ddl}"),
        str(tmp_path / "out"),
    )
    cli.main(["evaluate", *options(data=tmp_path, results=tmp_path / "out")])
    assert capsys.readouterr().out.split()[-7:] == [
        "all",
        "3",
        "2",
        "1",
        "0.5",
        "2",
        "50.0",
    ]


def test_wave_closing_is_independent_of_action_and_report_batching(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    stage = CrashingStage(spark, str(tmp_path / "stage"))
    with suppress(Stopped):
        OpenWaves(stage).store(inputs.actions.filter("line_id % 2 = 0"))
    OpenWaves(stage).merge(inputs.outcomes.filter("report_id > 500"))
    cli.main(
        ["close", *options(data=odd_dir, stage=stage.root, output=tmp_path / "train")]
    )

    expected = Database(odd_dir).connection.sql(
        sql.load_statement("close_waves_with_outcomes")
    )
    stored_df = OpenWaves(stage).table.read().select(expected.columns)
    assert_same_rows(stored_df.collect(), expected.fetchall())
    closed_rows = stored_df.filter("closed").orderBy(*DAY_WAVE_KEY, "seq").collect()
    exported_rows = [
        (path.stem[-8:], int(line["courier_id"]), line["expect_time"])
        for path in sorted((tmp_path / "train/action").iterdir())
        for line in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]
    assert (
        exported_rows
        == [(*row[1:3], str(row.expect_time or "")) for row in closed_rows]
        != []
    )
