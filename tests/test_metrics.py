import random
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from nextstop.models.validation import best_iteration
from nextstop.operators.metrics import roc_auc, top1_accuracy, top1_hit
from nextstop.session import create_local_df
from tests.support import create_actions_df


def test_auc_matches_pairwise_concordance(strained):
    rng = random.Random(2)
    rows = [
        ("mixed", rng.choice([None, *range(50)]), rng.randrange(2)) for _ in range(300)
    ]
    scores_by_label = {
        label: [-1 if s is None else s for _, s, t in rows if t == label]
        for label in (0, 1)
    }
    expected = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in scores_by_label[1]
        for neg in scores_by_label[0]
    )

    scored_df = create_local_df(
        strained, [*rows, ("one class", 1, 1)], "g string, score int, target int"
    )
    result = {row.g: row.auc for row in roc_auc(scored_df, ["g"]).collect()}
    assert result == {"mixed": pytest.approx(expected), "one class": None}


def test_constant_score_yields_chance_level_accuracy(spark):
    actions_df = create_actions_df(
        spark, [("train", "20240201", 1, 0, i, "PICKUP", 1) for i in range(4)]
    )
    scored_df = actions_df.withColumns(
        {"score": lit(0.5), "target": expr("double(line_id = 1)")}
    )
    result = top1_accuracy(top1_hit(scored_df)).first()
    assert result.wave_accuracy == result.chance == 0.25


@pytest.mark.parametrize(
    ("curve", "higher_is_better", "expected"),
    [
        ([1, 2, 2, 2, 9], True, (2, 4)),
        ([1, 0, 2, 1, 3], True, (5, 5)),
        ([3, 1, 2], False, (2, 3)),
        ([None] * 5, True, (1, 3)),
    ],
)
def test_early_stopping_with_patience_of_two(curve, higher_is_better, expected):
    assert best_iteration(curve, higher_is_better, patience=2) == expected


@given(st.lists(st.integers(0, 5), min_size=1, max_size=30), st.integers(1, 6))
def test_best_iteration_is_first_maximum_before_stopping(curve, patience):
    best_round, last_round = best_iteration(curve, True, patience)
    assert curve.index(max(curve[:last_round])) == best_round - 1
    assert last_round == min(best_round + patience, len(curve))
