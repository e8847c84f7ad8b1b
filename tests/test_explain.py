"""Tests for Shapley values and forecast replay against brute-force reference implementations."""

from itertools import permutations
from statistics import fmean

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextstop.models import explain, replay
from nextstop.models.ensemble import Ensemble
from nextstop.models.explain import with_contributions
from nextstop.models.inputs import VECTOR_COL
from nextstop.models.lateness import delivery_features
from nextstop.models.next_action import validate_classifier
from nextstop.models.settings import Boosting, Task
from nextstop.operators.features import join_lookups
from nextstop.operators.samples import split_waves
from nextstop.queries.common import feature_table
from nextstop.session import create_local_df
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize
from tests.support import Database, assert_same_rows, group_rows

FAST_BOOSTING = Boosting(max_rounds=3, n_folds=2, min_leaf_rows=2)


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return feature_table(spark, odd_dir)


def conditional_expectation(tree, feature_values, known_features, node_index=0):
    node = tree.nodes[node_index]
    if node.left < 0:
        return node.value
    children = [node.left, node.right]
    if node.input_no in known_features:
        children = [children[feature_values[node.input_no] > node.threshold]]
    values = [
        conditional_expectation(tree, feature_values, known_features, child)
        for child in children
    ]
    return fmean(values, [tree.nodes[child].n_rows for child in children])


def test_contributions_match_brute_force_shapley_values(features, monkeypatch):
    monkeypatch.setattr(explain, "ROWS_AT_ONCE", 7)
    task = Task("target", True, ("leg_distance", "aoi_id", "last_time", "dataset"))
    train_df = features.filter("dataset = 'train'")
    model = Ensemble.fit(train_df, task, FAST_BOOSTING)
    trees = model.boosters[0].trees
    feature_orders = list(permutations(range(4)))
    assert trees[-1].nodes[0].n_rows == train_df.count()

    rows = model.with_vector(
        with_contributions(model, features.filter("line_id % 5 = 0"))
    )
    rows = rows.select(
        "baseline", "contributions", vector_to_array(col(VECTOR_COL))
    ).collect()
    for baseline, contributions, feature_values in rows:

        def log_odds(known_features):
            return 2 * sum(
                conditional_expectation(tree, feature_values, known_features)
                for tree in trees
            )

        def marginal_contribution(order, i):
            return log_odds(order[: order.index(i) + 1]) - log_odds(
                order[: order.index(i)]
            )

        expected = [
            fmean(marginal_contribution(order, i) for order in feature_orders)
            for i in range(4)
        ]
        assert [baseline, *contributions] == pytest.approx(
            [log_odds(()), *expected], abs=1e-9
        )
    assert len(rows) > 20 and not any(row.contributions[3] for row in rows)


def test_replay_matches_scoring_each_step_independently(
    spark, odd_dir, features, monkeypatch
):
    monkeypatch.setattr(replay, "TILE_ROWS", 16)
    inputs = Inputs(spark, odd_dir)
    validation = validate_classifier(features, FAST_BOOSTING)
    with pytest.raises(ValueError, match="single classifier"):
        with_contributions(validation.model, features)
    step_candidates = Database(odd_dir).rows(
        "SELECT a.file_date, a.courier_id, a.wave_index, a.seq, a.line_id, a.expect_time, "
        "a.tracking_id, a.action_type, b.line_id, b.tracking_id, b.action_type "
        "FROM wave_rows a JOIN wave_rows b USING (dataset, wave_key) "
        "WHERE dataset = 'train' AND a.n >= 6 AND a.seq < b.seq"
    )
    ddl = (
        "file_date string, courier_id long, wave_index long, n_known long, last_line_id long, "
        "last_time long, last_tracking_id long, last_action_type string, "
        "line_id long, tracking_id long, action_type string"
    )
    joined_df = join_lookups(
        create_local_df(spark, step_candidates, ddl), inputs.lookups
    )
    fold_by_wave = {row[2:5]: row.fold for row in validation.training.rows.collect()}
    expected = []
    for step_key, rows in group_rows(
        validation.model.predict(joined_df).collect(), *range(5)
    ).items():
        fold, candidates = fold_by_wave[step_key[:3]], sorted(
            group_rows(rows, "line_id").items()
        )
        target_score, *other_scores = [
            max(row[f"score_{fold}"] for row in group) for _, group in candidates
        ]
        n_with_leg = len({row.line_id for row in rows if row.leg_distance is not None})
        n_higher = sum(score > target_score for score in other_scores)
        n_tied = other_scores.count(target_score)
        ids_and_counts = step_key[4], *candidates[0][0], len(candidates), n_with_leg
        hit = 0.0 if n_higher else 1 / (1 + n_tied)
        expected.append(
            (*step_key[:4], fold, *ids_and_counts, target_score, n_higher, n_tied, hit)
        )
    replayed_df = materialize(
        replay.replay_waves(inputs.actions, inputs.lookups, validation)
    )
    assert_same_rows(replayed_df.collect(), expected)
    accuracy_rows = sorted(replay.accuracy_by_candidates_left(replayed_df).collect())
    assert accuracy_rows[0] == (1, len(fold_by_wave), 1.0, 1.0)


def test_lateness_features_do_not_leak_candidate_timestamps_or_ordering(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    split_df = materialize(split_waves(inputs.actions))
    perturbations = {"line_id": "1000000 - line_id", "expect_time": "2 * expect_time"}
    perturbed_df = split_df.withColumns(
        {
            name: F.expr(f"if(is_candidate, {expr}, {name})")
            for name, expr in perturbations.items()
        }
    )
    before, after = (
        delivery_features(actions_df, inputs.lookups).drop("line_id", "late").collect()
        for actions_df in (split_df, perturbed_df)
    )
    assert before
    assert_same_rows(before, after)
