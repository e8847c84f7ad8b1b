"""Tests for wave splitting, feature joins, label encoding and folds, using hand-computed cases."""

import math
from collections import Counter
from statistics import correlation

import pytest
from pyspark.sql.functions import col, count_if, lit, when

from nextstop.models.settings import CANDIDATE_FEATURES
from nextstop.operators import folds
from nextstop.operators.encoding import Vocabulary, label_encode, select_features
from nextstop.operators.features import build_features, numbered_features
from nextstop.operators.ranking import best_per_wave, flag_best, prefer_highest
from nextstop.operators.samples import SplitRule, build_samples, last_state, split_waves
from nextstop.queries import samples
from nextstop.schemas import DAY_WAVE_KEY
from nextstop.session import create_local_df
from nextstop.sources.inputs import Inputs, LookupTables
from tests.support import (
    COURIER_DDL,
    DISTANCE_DDL,
    ORDER_DDL,
    Database,
    create_actions_df,
    assert_same_rows,
    data_dir,
    group_rows,
)

TRAIN_WAVE = ("train", "20240201", 12, 0)
TEST_WAVE = ("test", "20240301", 12, 0)


@pytest.fixture(scope="module")
def actions(spark):
    return create_actions_df(
        spark,
        [
            (*TRAIN_WAVE, 101, "PICKUP", 900),
            (*TRAIN_WAVE, 102, "PICKUP", 120),
            ("train", "20240201", 12, 1, 104, "PICKUP", 5000),
            (*TRAIN_WAVE, 101, "DELIVERY", 600),
            (*TRAIN_WAVE, 103, "PICKUP", 100),
            (*TRAIN_WAVE, 102, "DELIVERY", 1300),
            (*TRAIN_WAVE, 103, "DELIVERY", 1800),
            (*TEST_WAVE, 200, "PICKUP", 7000),
            (*TEST_WAVE, 202, "PICKUP", 0),
            (*TEST_WAVE, 201, "PICKUP", None),
            ("test", "20240301", 34, 0, 203, "PICKUP", 0),
            ("test", "20240301", None, 0, 204, "PICKUP", 0),
        ],
    )


@pytest.fixture(scope="module")
def lookups(spark):
    legs = [
        (*TRAIN_WAVE[1:], 101, "DELIVERY", 103, "PICKUP", 400.0),
        (*TRAIN_WAVE[1:], 102, "DELIVERY", 101, "DELIVERY", 900.0),
        (*TEST_WAVE[1:], 201, "PICKUP", 202, "PICKUP", 300.0),
    ]
    orders = [
        (day, 202, "clear", "a", "s", 1, 1, None) for day in ("20240229", "20240301")
    ]
    batch_col = lit("b1").alias("batch")
    return LookupTables(
        create_local_df(spark, legs, DISTANCE_DDL).select("*", batch_col),
        create_local_df(spark, orders, ORDER_DDL),
        create_local_df(spark, [("20240201", 12, 3, 4.5)], COURIER_DDL).select(
            "*", batch_col
        ),
    )


def test_features_match_expected_rows(actions, lookups):
    features_df = build_features(build_samples(actions), lookups)
    columns = "id tracking_id target last_time last_tracking_id leg_distance courier_level".split()
    assert_same_rows(
        features_df.select(columns).collect(),
        [
            (0, 103, 1.0, 600, 101, 400.0, 3),
            (1, 102, 0.0, 600, 101, None, 3),
            (2, 103, 0.0, 600, 101, None, 3),
            (3, 202, None, None, 201, 300.0, None),
            (3, 202, None, None, 201, 300.0, None),
            (4, 203, None, None, None, None, None),
        ],
    )
    assert_same_rows(
        numbered_features(actions, lookups).collect(), features_df.collect()
    )


def test_features_include_extra_lookup_columns_and_exclude_positional_columns(
    actions, lookups
):
    feature_columns = select_features(numbered_features(actions, lookups))
    assert set(feature_columns) == {*CANDIDATE_FEATURES, "batch", "courier_batch"}


@pytest.mark.parametrize(
    ("ratio", "expected"),
    [(0.55, {6: 3, 8: 4, 20: 11, 100: 55}), (0.6, {5: 3, 6: 3, 8: 4, 20: 12, 100: 60})],
)
def test_candidates_per_wave_size(spark, ratio, expected):
    sizes = (1, 5, 6, 8, 20, 100)
    rows = [
        ("train", "20240201", 1, size, i, "PICKUP", 1)
        for size in sizes
        for i in range(size)
    ]
    split_df = split_waves(create_actions_df(spark, rows), SplitRule(ratio))
    assert (
        dict(split_df.groupBy("wave_index").agg(count_if("is_candidate")).collect())
        == expected
    )


def test_last_state_orders_by_line_id_and_preserves_null_time(actions):
    states = last_state(build_samples(actions).history).collect()
    assert_same_rows(
        states,
        [
            (*TRAIN_WAVE, 3, 4, 600, 101, "DELIVERY"),
            (*TEST_WAVE, 2, 10, None, 201, "PICKUP"),
        ],
    )


def test_ranking_breaks_ties_and_sorts_null_scores_last(actions):
    score = when(col("line_id") > 1, 0.5)
    scored_df = actions.filter("wave_index = 0 AND dataset = 'train'").withColumn(
        "score", score
    )
    ordering = prefer_highest(col("score"))
    assert [row.line_id for row in best_per_wave(scored_df, ordering).collect()] == [2]
    assert [
        row.line_id for row in flag_best(scored_df, ordering).collect() if row.label
    ] == [2]


def test_label_encoding_uses_code_point_order_and_treats_null_as_category(spark):
    categories = ["b", "Z", None, "10", "9", "nan"]
    df = create_local_df(spark, enumerate(categories), "no int, text string")
    encoded_df = label_encode(df.withColumn("dataset", lit("train")), ["no", "text"])
    assert [row.text for row in sorted(encoded_df.collect())] == [3, 2, 4, 0, 1, 4]


def test_label_encoding_is_noop_without_string_features(actions):
    assert_same_rows(label_encode(actions, ["courier_id"]).collect(), actions.collect())


def test_saved_vocabulary_encodes_new_data_and_keeps_rows_with_unseen_values(
    spark, stage
):
    fit_df = create_local_df(
        spark, [("train", "a"), ("test", "b")], "dataset string, text string"
    )
    stage.overwrite("vocabulary", Vocabulary.fit(fit_df, ["text"]).entries)
    new_df = create_local_df(
        spark, [(1, "b"), (2, "new"), (3, None)], "no int, text string"
    )
    encoded_df = Vocabulary(stage.read("vocabulary")).encode(new_df, ["text"])
    assert_same_rows(encoded_df.collect(), [(1, 1), (2, None), (3, None)])


def test_folds_are_grouped_by_wave_and_balanced(spark):
    input_dir = data_dir("sf0.01")
    rows = samples.grouped_folds(spark, input_dir).collect()
    expected = Database(input_dir).rows(
        "SELECT line_id, file_date, courier_id, wave_index, n_candidates "
        "FROM candidates WHERE dataset = 'train'"
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len(group_rows(rows, *DAY_WAVE_KEY)) == len(
        group_rows(rows, *DAY_WAVE_KEY, "fold")
    )
    sizes = Counter(row.fold for row in rows)
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert max(sizes.values()) - min(sizes.values()) <= max(
        row.n_candidates for row in rows
    )


def test_seeded_shuffle_is_a_permutation_that_interleaves_waves(spark):
    rows = sorted(samples.seeded_shuffle(spark, data_dir("sf0.01")).collect())
    positions = [row.shuffle_no for row in rows]
    assert sorted(positions) == list(range(len(rows)))
    for covariate in (list(range(len(rows))), [row.target for row in rows]):
        assert abs(correlation(positions, covariate)) <= 4 / math.sqrt(len(rows))
    wave_keys = [row[1:4] for row in sorted(rows, key=lambda row: row.shuffle_no)]
    assert (
        sum(left == right for left, right in zip(wave_keys, wave_keys[1:]))
        < len(rows) / 10
    )


@pytest.mark.parametrize(
    "assign",
    [
        folds.seeded_shuffle,
        folds.group_kfold,
        lambda df: folds.group_kfold(df, method="hash"),
    ],
)
def test_shuffle_and_folds_are_independent_of_partitioning(spark, odd_dir, assign):
    df = Inputs(spark, odd_dir).actions.dropna(subset=list(DAY_WAVE_KEY))
    assert_same_rows(assign(df.repartition(5)).collect(), assign(df).collect())
