"""Tests that training and scoring avoid redundant computation without changing their results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, expr

from nextstop.models import block_scores, curves, experiments, histograms
from nextstop.models.bins import FeatureBins
from nextstop.models.next_action import out_of_fold_scores
from nextstop.models.packed import PackedRows
from nextstop.models.trees import Tree
from nextstop.models.validation import cross_validate
from nextstop.session import create_local_df
from nextstop.sources.scratch import scratch_scope
from tests.support import (
    assert_same_rows,
    configured,
    counted_jobs,
    get_query_plan,
    list_scratch_entries,
)
from tests.test_packed import BOOSTING, CLASSIFIER, force_packing, create_training_set

RULES = histograms.Rules(True, 3, 16, 4, 5, 0.0, 1.0, 0.3, 1)


@pytest.fixture(scope="module")
def training(spark):
    return create_training_set(spark, 1500)


@pytest.fixture(scope="module")
def many_trees(training):
    """Return a cross-validation result with untruncated models large enough for columnar scoring."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_packing(monkeypatch, 1500)
        result = cross_validate(training, CLASSIFIER, replace(BOOSTING, max_rounds=20))
    return replace(
        result, model=replace(result.model, boosters=[fit.grown for fit in result.fits])
    )


def random_block(n_rows=2000):
    rng = np.random.default_rng(0)
    bins = rng.integers(1, RULES.n_bins, (RULES.n_inputs, n_rows), np.uint8)
    labels = (bins[0] + bins[1] + rng.integers(0, 12, n_rows) > 22).astype(np.int8)
    return bins, labels, None, np.zeros(n_rows)


def create_packed_rows(spark, bins, labels):
    rows = np.vstack([bins, labels]).T.tolist()
    df = create_local_df(spark, rows, "a int, b int, c int, label int")
    return PackedRows(df, len(labels), ["a", "b", "c"], RULES.n_bins)


def pairwise_auc(labels, scores):
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def test_partition_computes_residuals_once_per_tree(monkeypatch):
    bins, labels, _, margins = block = random_block()
    expected = []
    for round_no in range(3):
        blocks = [(0, (bins, labels, None, margins))]
        [tree] = histograms._grow_trees(
            RULES, round_no, [0], lambda histogram_fn: histogram_fn(blocks)
        )
        expected.append(tree.nodes)
        margins = margins + tree.values(bins)
    calls, original = [], histograms._residuals
    monkeypatch.setattr(
        histograms, "_residuals", lambda *args: calls.append(args) or original(*args)
    )
    assert list(histograms._boost_partition(RULES, range(3), [block])) == expected
    assert len(calls) == 3


def test_trial_evaluation_cleans_up_scratch_scores(spark, training, monkeypatch):
    force_packing(monkeypatch, 1500)
    settings = replace(BOOSTING, max_rounds=2)
    initial_entries = list_scratch_entries(spark)
    trials = [(CLASSIFIER.without(["a"]), settings), (CLASSIFIER, settings)]
    metrics = experiments._evaluate_trials(training, trials)
    assert list_scratch_entries(spark) <= initial_entries
    scored_df = out_of_fold_scores(cross_validate(training, *trials[1])).select(
        "target", "score"
    )
    assert_same_rows(
        [metrics[1][:2]], [(500, pairwise_auc(*np.array(scored_df.collect()).T))]
    )
    assert metrics[0][1] < metrics[1][1]


@pytest.mark.parametrize("n_rows", [0, 200])
def test_fold_models_score_merged_batches_in_one_pass(
    spark, many_trees, monkeypatch, capsys, n_rows
):
    monkeypatch.setattr(block_scores, "BLOCK_ROWS", 30)
    model = many_trees.model
    ids_df = spark.range(400, numPartitions=3).filter(f"id < {n_rows}")
    features_df = ids_df.selectExpr(
        "id / 200 AS a", "nullif(id % 7, 0) AS b", "sin(id) AS c"
    )
    expected_df = model.with_vector(features_df)
    for booster, name in zip(model.boosters, model.member_columns):
        expected_df = booster.with_prediction(expected_df, name)
    columns = ["a", *model.member_columns]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        scored_df = model.predict(features_df)
        assert get_query_plan(scored_df, capsys).count("predict(") == 1
        actual = scored_df.select(columns).collect()
    assert sorted(actual) == sorted(expected_df.select(columns).collect())


@scratch_scope()
def test_single_partition_computes_exact_auc_for_all_rounds_in_one_job(
    spark, monkeypatch
):
    monkeypatch.setattr(curves, "SCORES_PER_PASS", 2000)
    monkeypatch.setattr(curves, "BLOCK_ROWS", 300)
    bins, labels, *_ = block = random_block()
    trees = list(map(Tree.of, histograms._boost_partition(RULES, range(5), [block])))
    packed_rows = create_packed_rows(spark, bins, labels)
    with counted_jobs(spark) as n_jobs:
        actual = curves.round_metrics(packed_rows, True, trees, 1)
    margins = np.cumsum([tree.values(bins) for tree in trees], axis=0)
    assert actual == pytest.approx(
        [pairwise_auc(labels, scores) for scores in margins], abs=1e-12
    )
    assert n_jobs() == 1
    assert (
        curves.round_metrics(
            create_packed_rows(spark, bins, 0 * labels), True, trees, 4
        )
        == [None] * 2
    )


def test_bin_edges_are_sent_to_jvm_in_bulk_without_precision_loss(spark, monkeypatch):
    edges = [-1e300, *[i / 7 for i in range(1000)], 4_000_000_000_001, 1e22]
    values = [
        float(value) for edge in edges[1:] for value in (np.nextafter(edge, -1), edge)
    ]
    df = create_local_df(spark, zip([None, *values]), "a double")
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def spy_send(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", spy_send)
        binned_df = FeatureBins({"a": edges}).with_bins(df, {"a": col("a")})
    assert sum(calls) < len(edges) / 2
    expected = dict(zip(values, np.searchsorted(edges, values, "right") + 1))
    assert dict(binned_df.collect()) == {None: 1, **expected}


def test_out_of_fold_scoring_applies_matching_fold_model_in_one_scan(
    training, many_trees, capsys
):
    vectors_df = training.vectors(CLASSIFIER).filter("line_id > 0")
    expected = {}
    for fold, booster in enumerate(many_trees.model.boosters):
        fold_df = booster.with_prediction(
            vectors_df.filter(f"fold = {fold}"), "prediction"
        )
        expected.update(fold_df.select("line_id", "prediction").collect())
    shuffled_df = training.rows.withColumn(
        "fold", expr("if(line_id > 0, fold, NULL)")
    ).repartition(2)
    scored_df = replace(
        many_trees, training=replace(training, rows=shuffled_df)
    ).out_of_fold()
    assert get_query_plan(scored_df, capsys).count("Location: ") == 1
    assert sorted(scored_df.select("line_id", "prediction").collect()) == sorted(
        expected.items()
    )


@scratch_scope()
def test_multi_partition_passes_do_not_reserialize_code(spark, monkeypatch):
    force_packing(monkeypatch, 1000)
    bins, labels, *_ = block = random_block()
    packed_rows = create_packed_rows(spark, bins, labels)
    histograms.boost(packed_rows, RULES._replace(depth=1), [], 1)
    serialized = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def spy_reducer(pickler, obj):
        serialized.append(getattr(obj, "__name__", None))
        return original_reducer(pickler, obj)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
    [tree] = histograms.boost(packed_rows, RULES, [], 1)
    assert serialized and not {"_histograms", "_compact", "Rules", "Tree", "Node"} & {
        *serialized
    }
    assert [tree.nodes] == list(histograms._boost_partition(RULES, range(1), [block]))
