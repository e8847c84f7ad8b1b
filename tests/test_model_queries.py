"""Tests for model queries: output completeness and prediction quality on held-out waves."""

import math
from collections import Counter
from functools import partial
from statistics import fmean

import pytest

from nextstop.models.settings import CANDIDATE_FEATURES, ROUNDS_SETTING, Boosting
from nextstop.queries import models, sql
from nextstop.queries.catalog import QUERIES
from nextstop.reports.outcomes import route_accuracy
from nextstop.routing.learned import RouteModels
from nextstop.schemas import DAY_WAVE_KEY
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize
from tests.support import (
    Database,
    Stopped,
    assert_same_rows,
    data_dir,
    group_rows,
    selected_parameters,
    submit_jobs,
)

WAVE_KEY_SQL = ", ".join(DAY_WAVE_KEY)
LOCATION_COLUMNS_SQL = (
    "tracking_id, action_type, courier_wave_start_lng, courier_wave_start_lat"
)
TEST_CANDIDATES = "FROM candidates WHERE dataset = 'test'"
TIME_LABELS = "FROM candidates WHERE target = 1 AND expect_time > 0"
FEATURE_NAMES = f"(SELECT unnest({list(CANDIDATE_FEATURES)}) AS feature)"

CHECKS = {}

# These queries are tested with the default number of boosting rounds.
FULL_BUDGET_QUERIES = ("predict_next_action", "predict_action_time")


def register_check(name):
    """Register a check that reads a query's result from `rows` and the SQL table `result`."""
    return partial(CHECKS.setdefault, name)


def assert_covers(db, columns, source):
    """Assert that the result has one row per distinct combination of `columns` in `source`."""
    expected = db.rows(f"SELECT DISTINCT {columns} {source}")
    assert_same_rows(db.rows(f"SELECT {columns} FROM result"), expected)


def assert_chooses_near_stops(db, condition="true"):
    median_sql = "SELECT median(leg_distance) FROM feature_rows WHERE dataset = 'test'"
    selected_sql = f"SELECT line_id FROM result WHERE {condition}"
    assert db.value(f"{median_sql} AND line_id IN ({selected_sql})") < db.value(
        median_sql
    )


def assert_basic_times(rows, db):
    [(min_time, max_time)] = db.rows(
        f"SELECT min(expect_time), max(expect_time) {TIME_LABELS}"
    )
    assert all(min_time <= row.expect_time <= max_time for row in rows)
    features = ("courier_id", "action_type")
    assert len(group_rows(rows, *features)) == len(
        group_rows(rows, *features, "expect_time")
    )


def mean_absolute_deviation(values):
    mean = fmean(values)
    return fmean(abs(value - mean) for value in values)


def time_label_deviation(db):
    return mean_absolute_deviation(db.value(f"SELECT list(expect_time) {TIME_LABELS}"))


def pairwise_auc(db, score, label, source):
    scores_sql = f"SELECT {score} AS score, {label} AS label {source}"
    pairs_sql = f"FROM ({scores_sql}) p, ({scores_sql}) n WHERE p.label AND NOT n.label"
    return db.value(f"SELECT avg(sign(p.score - n.score) + 1) / 2 {pairs_sql}")


def get_best_rows(rows, best_fn):
    """Return each fold's `is_best` row, asserting it is the earliest round with the best metric."""
    folds = group_rows(sorted(rows), "fold")
    assert list(folds) == [(fold,) for fold in range(5)]
    for curve in folds.values():
        assert [row.round_no for row in curve] == list(range(1, 11))
        assert [row for row in curve if row.is_best] == [
            best_fn(curve, key=lambda row: row[3])
        ]
    return [row for row in rows if row.is_best]


@register_check("predict_next_action")
def beats_chance_without_leaking_the_label(rows, db):
    assert_covers(db, f"dataset, {WAVE_KEY_SQL}, n_candidates", "FROM candidates")
    train_rows = [row for row in rows if row.dataset == "train"]
    positive_ids = db.value("SELECT list(line_id) FROM candidates WHERE target = 1")
    assert {row.next_line_id for row in train_rows} == set(positive_ids)
    assert all(
        row.next_line_id == row.best_line_id for row in rows if row.dataset == "test"
    )
    accuracy = fmean(row.best_line_id == row.next_line_id for row in train_rows)
    assert fmean(1 / row.n_candidates for row in train_rows) + 0.15 <= accuracy < 0.95


@register_check("classifier_oof_scores")
def scores_are_calibrated_and_separate_the_classes(rows, db):
    assert_covers(
        db,
        f"line_id, {WAVE_KEY_SQL}, target",
        "FROM candidates WHERE dataset = 'train'",
    )
    assert len(group_rows(rows, *DAY_WAVE_KEY)) == len(
        group_rows(rows, *DAY_WAVE_KEY, "fold")
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert abs(db.value("SELECT avg(score - target) FROM result")) < 0.1
    assert 0.65 <= pairwise_auc(db, "score", "target = 1", "FROM result") <= 0.99


@register_check("classifier_ensemble_scores")
def the_best_mean_score_is_flagged(rows, db):
    assert_covers(db, f"line_id, {WAVE_KEY_SQL}", TEST_CANDIDATES)
    assert all(row.score == pytest.approx(fmean(row[4:9])) for row in rows)
    assert any(len(set(row[4:9])) > 1 for row in rows)
    for wave in group_rows(rows, *DAY_WAVE_KEY).values():
        best = min(wave, key=lambda row: (-row.score, row.line_id))
        assert [row for row in wave if row.label] == [best]
    assert_chooses_near_stops(db, "label = 1")


@register_check("classifier_learning_curve")
def the_classifier_improves_with_its_trees(rows, db):
    assert fmean(row.valid_auc for row in get_best_rows(rows, max)) >= 0.65
    for curve in group_rows(sorted(rows), "fold").values():
        assert curve[-1].train_auc > curve[0].train_auc


@register_check("classifier_feature_importance")
def distance_is_the_most_important_feature(rows, db):
    ranked = sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert [row.sort_no for row in ranked] == list(range(1, 13))
    assert {row.feature for row in rows} == set(CANDIDATE_FEATURES)
    assert all(row.importance == pytest.approx(fmean(row[1:6])) for row in rows)
    assert ranked[0].feature == "leg_distance" and min(ranked[0][1:6]) > 0


@register_check("tune_classifier")
def the_highest_auc_wins(rows, db):
    assert sorted(row[:2] for row in rows) == [(16, 5), (16, 10), (64, 5), (64, 10)]
    assert len({row.auc for row in rows}) == 4
    [best] = [row for row in rows if row.is_best]
    assert best.auc == max(row.auc for row in rows) >= 0.65


@register_check("feature_source_ablation")
def leaving_out_distances_hurts(rows, db):
    n_features = {"all": 12, "no_distance": 11, "no_order": 8, "no_courier": 10}
    n_waves = db.value("SELECT count(*) FROM candidates WHERE target = 1")
    assert_same_rows(
        [row[:3] for row in rows], [(*item, n_waves) for item in n_features.items()]
    )
    auc = {row.variant: row.auc for row in rows}
    assert auc["all"] >= 0.65 and auc["all"] > auc["no_distance"]


@register_check("feature_addition_trials")
def added_features_help(rows, db):
    auc = {row.variant: row.auc for row in rows}
    assert auc["none"] < min(auc["slack"], auc["blocked"], auc["both"])


@register_check("later_days_backtest")
def accuracy_carries_over_to_later_days(rows, db):
    expected = db.rows(
        "SELECT file_date, sum(target)::BIGINT, count(*), sum(target / n_candidates) / sum(target) "
        "FROM candidates WHERE dataset = 'train' GROUP BY 1 ORDER BY 1 DESC LIMIT 7"
    )
    assert_same_rows([row[:4] for row in rows], expected)
    gain = fmean(
        [row.wave_accuracy - row.chance for row in rows], [row.n_waves for row in rows]
    )
    assert gain >= 0.1


@register_check("cross_validation_report")
def the_pooled_row_agrees_with_the_folds(rows, db):
    *folds, pooled = sorted(rows)
    assert [row.fold for row in sorted(rows)] == ["0", "1", "2", "3", "4", "all"]
    n_waves = [row.n_waves for row in folds]
    n_labels = [row.n_labels for row in folds]
    assert pooled.n_waves == sum(n_waves)
    assert (
        pooled.n_labels == sum(n_labels) == db.value(f"SELECT count(*) {TIME_LABELS}")
    )
    assert pooled.wave_accuracy == pytest.approx(
        fmean([f.wave_accuracy for f in folds], n_waves)
    )
    assert pooled.mae == pytest.approx(fmean([row.mae for row in folds], n_labels))
    assert pooled.auc >= 0.65


@register_check("score_with_saved_model")
def saving_changes_no_score(rows, db):
    assert_covers(db, f"line_id, {WAVE_KEY_SQL}", TEST_CANDIDATES)
    assert all(row.score == row.fresh_score for row in rows)
    for wave in group_rows(rows, *DAY_WAVE_KEY).values():
        wave.sort(key=lambda row: (-row.score, row.line_id))
        assert [row.wave_rank for row in wave] == list(range(1, len(wave) + 1))
    assert_chooses_near_stops(db, "wave_rank = 1")


@register_check("regressor_oof_times")
def every_label_is_predicted_in_even_folds(rows, db):
    assert_covers(db, f"line_id, {WAVE_KEY_SQL}, action_type, expect_time", TIME_LABELS)
    fold_sizes = Counter(row.fold for row in rows).values()
    assert len(fold_sizes) == 5 and max(fold_sizes) - min(fold_sizes) <= 1
    key_cols = ("fold", "courier_id", "action_type")
    assert len(group_rows(rows, *key_cols)) == len(
        group_rows(rows, *key_cols, "predicted_time")
    )
    mae = fmean(abs(row.expect_time - row.predicted_time) for row in rows)
    assert mae <= 1.15 * time_label_deviation(db)


@register_check("regressor_learning_curve")
def the_time_model_stops_at_its_least_error(rows, db):
    assert fmean(
        row.valid_mae for row in get_best_rows(rows, min)
    ) <= 1.15 * time_label_deviation(db)


@register_check("predict_seconds_to_next_action")
def relative_times_beat_the_mean(rows, db):
    labels_sql = "FROM candidates WHERE target = 1 AND last_time > 0 AND expect_time >= last_time"
    gaps_sql = f"FROM (SELECT *, expect_time - last_time AS gap_seconds {labels_sql})"
    assert_covers(db, f"line_id, {WAVE_KEY_SQL}, last_time, gap_seconds", gaps_sql)
    assert min(row.predicted_seconds for row in rows) >= 0
    mae = fmean(abs(row.gap_seconds - row.predicted_seconds) for row in rows)
    assert mae < mean_absolute_deviation([row.gap_seconds for row in rows])


@register_check("predict_action_time")
def every_open_wave_gets_a_time(rows, db):
    assert_covers(db, WAVE_KEY_SQL, TEST_CANDIDATES)
    assert_basic_times(rows, db)
    [mae] = {row.mae for row in rows}
    assert mae <= 1.15 * time_label_deviation(db)


@register_check("forecast_from_staged_tables")
def the_restart_neither_loses_nor_doubles_a_wave(rows, db):
    selected_sql = f"{TEST_CANDIDATES} AND line_id IN (SELECT line_id FROM result)"
    assert_covers(db, WAVE_KEY_SQL, TEST_CANDIDATES)
    assert_covers(db, f"line_id, {WAVE_KEY_SQL}, {LOCATION_COLUMNS_SQL}", selected_sql)
    assert_basic_times(rows, db)
    assert_chooses_near_stops(db)


@register_check("forecast_relative_times")
def actions_are_timed_shortly_after_the_last_known_one(rows, db):
    assert_covers(db, WAVE_KEY_SQL, TEST_CANDIDATES)
    errors = db.rows(
        "SELECT DISTINCT coalesce(last_time > 0, false), timed_by, mae "
        "FROM result JOIN candidates USING (line_id) ORDER BY 1"
    )
    assert [row[:2] for row in errors] == [
        (False, "time_of_day"),
        (True, "last_action"),
    ]
    assert errors[1][2] < 600 < errors[0][2] < 6 * 3600
    date_sql = (
        "strftime(make_timestamp(floor(expect_time)::BIGINT * 1000000), '%Y%m%d')"
    )
    assert db.value(
        f"SELECT bool_and({date_sql} IS NOT DISTINCT FROM file_date) FROM result"
    )
    gap_seconds = db.value(
        "SELECT list(result.expect_time - last_time) "
        "FROM result JOIN candidates USING (line_id) WHERE last_time > 0"
    )
    assert 0 <= min(gap_seconds) and max(gap_seconds) < 3600


@register_check("forecast_from_files")
def every_open_wave_in_the_files_gets_one_of_its_pending_lines(rows, db):
    pending_sql = (
        "FROM loaded_actions WHERE dataset = 'test' AND expect_time = 0 "
        "AND courier_id IS NOT NULL AND wave_index IS NOT NULL"
    )
    assert_covers(db, WAVE_KEY_SQL, pending_sql)
    select_sql = f"SELECT {WAVE_KEY_SQL}, {LOCATION_COLUMNS_SQL}"
    assert not db.rows(f"{select_sql} FROM result EXCEPT {select_sql} {pending_sql}")
    assert_basic_times(rows, db)

    features_sql = sql.load_statement("prepare_features_from_files")
    db.connection.execute(f"CREATE TABLE prepared AS {features_sql}")
    semi_join_sql = f"SEMI JOIN result USING ({WAVE_KEY_SQL}, tracking_id, action_type)"
    median_sql = "SELECT median(leg_distance) FROM prepared {} WHERE dataset = 'test'"
    assert db.value(median_sql.format(semi_join_sql)) < db.value(median_sql.format(""))


@register_check("model_route_rollout")
def routes_visit_every_stop_and_time_never_runs_back(rows, db):
    assert_covers(db, f"line_id, {WAVE_KEY_SQL}", TEST_CANDIDATES)
    assert_chooses_near_stops(db, "step_no = 1")
    departures = dict(
        db.rows(f"SELECT line_id, coalesce(last_time, 0) {TEST_CANDIDATES}")
    )
    for route in group_rows(
        sorted(rows, key=lambda row: row.step_no), *DAY_WAVE_KEY
    ).values():
        assert [row.step_no for row in route] == list(range(1, len(route) + 1))
        times = [departures[route[0].line_id], *[row.predicted_time for row in route]]
        assert times == (
            sorted(times) if times[0] > 0 else [times[0], *[None] * len(route)]
        )


@register_check("explain_next_action")
def contributions_add_up_to_the_score(rows, db):
    assert_covers(
        db,
        f"{WAVE_KEY_SQL}, feature",
        f"FROM (SELECT * {TEST_CANDIDATES}), {FEATURE_NAMES}",
    )
    [baseline] = {row.baseline for row in rows}
    for wave in group_rows(rows, *DAY_WAVE_KEY, "line_id", "score").values():
        log_odds = baseline + sum(row.contribution for row in wave)
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(wave[0].score, abs=1e-9)
    importance = dict(
        db.rows("SELECT feature, avg(abs(contribution)) FROM result GROUP BY 1")
    )
    assert importance["leg_distance"] > max(
        importance["weather_grade"], importance["courier_level"]
    )
    assert not db.rows(
        "SELECT line_id, is_missing FROM result WHERE feature = 'leg_distance' "
        "EXCEPT SELECT line_id, leg_distance IS NULL FROM feature_rows"
    )


@register_check("replay_finished_waves")
def every_moment_of_every_wave_is_forecast_better_than_by_chance(rows, db):
    snapshots = (
        f"FROM (SELECT {WAVE_KEY_SQL}, seq AS n_known, line_id AS last_line_id, n - seq AS n_candidates, "
        "lead(line_id) OVER (PARTITION BY wave_key ORDER BY seq) AS next_line_id "
        "FROM wave_rows WHERE dataset = 'train' AND n >= 6) WHERE n_candidates > 0"
    )
    assert_covers(
        db,
        f"{WAVE_KEY_SQL}, n_known, last_line_id, next_line_id, n_candidates",
        snapshots,
    )
    assert len(group_rows(rows, *DAY_WAVE_KEY)) == len(
        group_rows(rows, *DAY_WAVE_KEY, "fold")
    )
    assert (
        fmean(1 / row.n_candidates for row in rows) + 0.1
        <= fmean(r.hit for r in rows)
        < 0.95
    )


@register_check("predict_late_deliveries")
def risks_are_calibrated_and_hold_for_the_open_waves(rows, db):
    deliveries = (
        "FROM (SELECT *, if(dataset = 'train', (expect_time > promise_time)::INT, NULL) AS late "
        "FROM candidates JOIN deadlines USING (tracking_id)) WHERE action_type = 'DELIVERY' "
        "AND promise_time IS NOT NULL AND (dataset = 'test' OR expect_time > 0)"
    )
    assert_covers(
        db,
        f"line_id, dataset, {WAVE_KEY_SQL}, tracking_id, promise_time, late",
        deliveries,
    )
    assert all(
        0 <= row.risk <= 1 and (row.fold is None) == (row.late is None) for row in rows
    )
    assert len(group_rows(rows, *DAY_WAVE_KEY)) == len(
        group_rows(rows, *DAY_WAVE_KEY, "fold")
    )
    assert abs(db.value("SELECT avg(risk - late) FROM result")) < 0.1
    assert 0.8 <= pairwise_auc(db, "risk", "late = 1", "FROM result") <= 0.99
    outcomes_sql = f"FROM result JOIN stop_outcomes USING ({WAVE_KEY_SQL}, tracking_id)"
    outcomes_sql += " WHERE action_type = 'DELIVERY'"
    assert pairwise_auc(db, "risk", "done_time > promise_time", outcomes_sql) >= 0.75


@register_check("stream_next_action_scoring")
def every_open_wave_has_a_live_forecast(rows, db):
    assert_covers(db, f"{WAVE_KEY_SQL}, n_candidates, last_line_id", TEST_CANDIDATES)
    assert_chooses_near_stops(db)


@register_check("stream_model_refresh")
def only_better_versions_go_live(rows, db):
    trials_by_metric = group_rows(sorted(rows), "metric")
    assert set(trials_by_metric) == {("mae",), ("wave_accuracy",)}
    for (metric,), trials in trials_by_metric.items():
        assert len(trials) == 3 and trials[0].promoted
        sign = -1 if metric == "mae" else 1
        for prev, trial in zip(trials, trials[1:]):
            assert prev.trained_through < trial.trained_through < trial.tested_through
            assert trial.promoted == (sign * trial.new_value > sign * trial.live_value)
            assert trial.live_version == (
                trial.version if trial.promoted else prev.live_version
            )


@pytest.fixture(scope="module")
def results(request, spark):
    sessions = {"brief": spark, "full": spark.newSession()}
    sessions["full"].conf.set(ROUNDS_SETTING, Boosting.max_rounds)

    def run_query(budget, name):
        return materialize(QUERIES[name](sessions[budget], data_dir("sf0.01")))

    cases = selected_parameters(request, "case")
    yield from submit_jobs(
        {case: partial(run_query, *case.split(":")) for case in cases}
    )


CASES = [f"full:{name}" for name in FULL_BUDGET_QUERIES]
CASES += [f"brief:{name}" for name in CHECKS if name not in FULL_BUDGET_QUERIES]
CASES += [pytest.param("full:forecast_from_files", marks=pytest.mark.slow)]


@pytest.mark.parametrize("case", CASES)
def test_model_query(results, case):
    result_df = results[case].result()
    db = Database(data_dir("sf0.01"))
    db.add("result", result_df)
    CHECKS[case.split(":")[1]](result_df.collect(), db)


@pytest.mark.parametrize("case", ["brief:model_route_rollout"])
def test_predicted_routes_correlate_with_actual_stop_order(spark, results, case):
    inputs = Inputs(spark, data_dir("sf0.01"))
    accuracy_df = route_accuracy(
        results[case].result(), inputs.actions, inputs.outcomes
    )
    assert accuracy_df.selectExpr("sum(n_concordant) > sum(n_discordant)").first()[0]


def test_route_models_use_boosting_rounds_from_session_config(
    spark, odd_dir, monkeypatch
):
    def fake_train(features, boosting):
        raise Stopped(boosting.max_rounds)

    monkeypatch.setattr(RouteModels, "train", fake_train)
    with pytest.raises(Stopped, match=f"^{spark.conf.get(ROUNDS_SETTING)}$"):
        QUERIES["model_route_rollout"](spark, odd_dir)


@pytest.mark.parametrize(
    "changes",
    [{"patience": 2, "learning_rate": 0.5}, pytest.param({}, marks=pytest.mark.slow)],
)
def test_early_stopping_triggers_in_every_fold(spark, monkeypatch, changes):
    monkeypatch.setattr(models, "Boosting", partial(Boosting, **changes))
    rows = models.train_until_stalled(spark, data_dir("sf0.01")).collect()
    db = Database(data_dir("sf0.01"))
    patience = changes.get("patience", 50)
    n_waves = db.value("SELECT count(*) FROM candidates WHERE target = 1")
    n_labels = db.value(f"SELECT count(*) {TIME_LABELS}")
    classifier, regressor = group_rows(sorted(rows), "model").values()
    for folds, n_held_out, best_fn in (
        (classifier, n_waves, max),
        (regressor, n_labels, min),
    ):
        assert [row.fold for row in folds] == [0, 1, 2, 3, 4]
        assert sum(row.n_waves for row in folds) == n_held_out
        assert all(
            row.last_round == row.best_round + patience > patience for row in folds
        )
        assert all(row.best_metric == best_fn(row[-3:]) for row in folds)
    assert 0.65 <= fmean(row.best_metric for row in classifier) <= 0.99
    assert fmean(row.best_metric for row in regressor) <= 1.15 * time_label_deviation(
        db
    )
