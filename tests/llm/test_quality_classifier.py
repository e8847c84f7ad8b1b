import random

import numpy as np
import pyarrow as pa
import pytest

from nextstop.llm import attention, queries
from nextstop.llm.quality_classifier import score_quality, train_quality_model
from nextstop.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    assert_preserves_input_columns,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, quality int"), "text", "label"
    )


def generate_doc_with_junk(doc_id):
    """Generate eight prose passages, replacing passage `doc_id % 7` with spam if `doc_id` is odd."""
    passages = [generate_text(f"{doc_id}.{i}", 64) for i in range(8)]
    if doc_id % 2:
        passages[doc_id % 7] = " ".join(
            random.Random(doc_id).choices(["BUY!!", "$$$", "100%"], k=64)
        )
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark, [(i, generate_doc_with_junk(i)) for i in range(200)]
    )
    return train_quality_model(
        docs, labels(spark, [(i, 1 - i % 2) for i in range(200)])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in attention.AttentionNetwork.initial(5, rng)]
    network = attention.AttentionNetwork(
        *[rng.normal(0, 0.4, shape) for shape in shapes]
    )
    instances = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    targets = np.array([1, 0, 1])

    def compute_loss():
        probability = network.forward(instances, bounds).probability
        return -np.log(np.where(targets, probability, 1 - probability)).mean()

    for weights, gradient in zip(network, network.gradient(instances, bounds, targets)):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_attention_locates_spam_passage_from_document_level_labels(spark, model):
    test_docs = create_documents_df(
        spark, [(i, generate_doc_with_junk(i)) for i in range(200, 260)]
    )
    for row in score_quality(test_docs, model).collect():
        assert (row.score >= 0.7) == (row.doc_id % 2 == 0)
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 7


def test_predicts_held_out_labels_on_sample_corpus(spark):
    db = CorpusDatabase(data_dir("sf0.01"))
    db.add("result", queries.quality_scores(spark, data_dir("sf0.01")))
    assert db.value("SELECT count(*) FROM result") == db.value(
        "SELECT count(*) FROM documents"
    )
    held_out_sql = "FROM result JOIN labels USING (doc_id) WHERE held_out"
    positive_rates = dict(
        db.rows(f"SELECT quality, avg(predicted) {held_out_sql} GROUP BY 1")
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    rows = score_quality(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS), "score"),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_preserves_input_columns(rows)
    for row in rows:
        n_words = len((row.text or "").encode().split())
        [expected] = model.score(pa.array([row.text or ""])).field("score").to_pylist()
        assert len(row.attention) == -(-n_words // 64)
        assert row.score == pytest.approx(
            expected, abs=1e-5
        ) and 0 <= row.score <= bool(n_words)
    assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("bounds", "n_bags"), [((5, 10**6), 5), ((99, 30), 3), ((99, 10**6), 20)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, n_bags):
    monkeypatch.setattr(attention, "train", lambda bags, targets, seed: len(bags))
    docs = create_documents_df(spark, [(i, "ten bytes.") for i in range(20)])
    labels_df = labels(spark, [(i, 1) for i in range(40)])
    assert train_quality_model(docs, labels_df, *bounds).network == n_bags


def test_training_skips_unusable_labels_and_averages_conflicts(spark, monkeypatch):
    monkeypatch.setattr(attention, "train", lambda bags, targets, seed: sorted(targets))
    label_rows = [
        (-2, 1),
        (-1, 1),
        (0, 1),
        (1, None),
        (2, 7),
        (50, 0),
        (52, 0),
        (52, 1),
        (None, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "quality", "draw"
    )
    assert train_quality_model(docs, labels(spark, label_rows)).network == [0, 0.5]


def test_model_without_labels_accepts_nonempty_text(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    scored_df = score_quality(docs, train_quality_model(docs, labels(spark, [])))
    assert sorted(scored_df.select("doc_id", "score").collect()) == [(1, 1.0), (2, 0.0)]
