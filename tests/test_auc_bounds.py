import random

import pytest
from pyspark.sql.functions import col

from nextstop.operators import auc_bounds as module
from nextstop.operators.auc_bounds import auc_bounds, select_best_by_auc
from nextstop.operators.metrics import roc_auc
from nextstop.session import create_local_df
from tests.support import measure_shuffle_bytes

DDL = "no int, score double, target int"


def exact_aucs(scores_df):
    return dict(roc_auc(scores_df, ["no"]).select("no", "auc").collect())


@pytest.mark.parametrize("resolution", [1, 512])
def test_bounds_contain_auc_and_are_exact_with_one_distinct_score_per_bucket(
    spark, resolution
):
    rng = random.Random(1)
    extremes = [None, -1e300, -9.0, 9.0, float("inf")]
    labels = [rng.randrange(2) for _ in range(600)]
    rows = [(0, rng.gauss(label, 1), label) for label in labels]
    rows += [(1, float(rng.randrange(3) + label), label) for label in labels]
    rows += [(2, rng.choice(extremes), label) for label in labels] + [(3, 0.5, 1)]
    scores_df = create_local_df(spark, rows, DDL)
    bounds = {
        row.no: row[1:] for row in auc_bounds(scores_df, ["no"], resolution).collect()
    }
    exact = exact_aucs(scores_df)
    assert all(
        bounds[group_id][0] < exact[group_id] < bounds[group_id][1]
        for group_id in (0, 2)
    )
    assert bounds[0][1] - bounds[0][0] < 0.5 / resolution
    assert bounds[1] == (exact[1], exact[1]) and bounds[3] == (None, None)


@pytest.mark.parametrize("resolutions", [(4, 16), module.RESOLUTIONS])
def test_reevaluates_only_candidates_with_overlapping_bounds(
    spark, monkeypatch, resolutions
):
    monkeypatch.setattr(module, "RESOLUTIONS", resolutions)
    rng, calls = random.Random(2), []
    samples = [(rng.gauss(0, 1), i % 2) for i in range(500)]
    # Candidates 3 and 5 tie for the best AUC; candidates 2 and 4 are nearly tied with them.
    gaps = [0.2, 0.6, 0.998, 1.0, 0.999, 1.0]
    rows = [
        (i, noise + gap * label, label)
        for i, gap in enumerate(gaps)
        for noise, label in samples
    ]
    scores_df = create_local_df(spark, rows, DDL)

    def get_scores(candidates):
        calls.append(list(candidates))
        return scores_df.filter(col("no").isin(calls[-1]))

    best_candidate, auc = select_best_by_auc(get_scores, "no", range(6))
    assert (best_candidate, auc) == (3, pytest.approx(exact_aucs(scores_df)[3]))
    assert (
        all({3, 5} <= set(candidates) <= {2, 3, 4, 5} for candidates in calls[1:])
        and calls[1:]
    )

    calls.clear()
    assert select_best_by_auc(get_scores, "no", [0, 3])[0] == 3 and calls == [[0, 3]]
    assert select_best_by_auc(get_scores, "no", [8, 9]) == (8, None)


def test_shuffle_size_does_not_grow_with_row_count(spark, capsys):
    def get_shuffle_bytes(n_rows):
        df = spark.range(n_rows, numPartitions=2)
        scores_df = df.selectExpr(
            "id % 3 AS no", "rand(1) AS score", "id % 2 AS target"
        )
        return measure_shuffle_bytes(auc_bounds(scores_df, ["no"]), capsys)

    assert 0 < get_shuffle_bytes(600_000) == get_shuffle_bytes(60_000)
