import re
from collections import Counter

import numpy as np
import pytest

from nextstop.llm import queries
from nextstop.llm.quality_rules import (
    QualityRule,
    fit_label_model,
    apply_quality_rules,
    with_quality_metrics,
)
from nextstop.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    assert_preserves_input_columns,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

BASIC_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_measures(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    sizes = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    return *sizes, len(lines) - len(set(lines)), len(repeated), base_failed


@pytest.fixture(scope="module")
def sample():
    return CorpusDatabase(data_dir("sf0.01"))


def test_edge_case_metrics_match_reference(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "n_words", "kept"
    )
    result_df = apply_quality_rules(docs)
    expected = [(doc_id, *reference_measures(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(result_df.select("doc_id", *BASIC_MEASURES).collect(), expected)
    assert all(
        0 <= row.p_good <= 1 and not row.kept & row.base_failed
        for row in result_df.collect()
    )
    assert_preserves_input_columns(with_quality_metrics(docs).collect())
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_verdicts_match_unseen_labels(spark, sample):
    result_df = queries.rule_verdicts(spark, data_dir("sf0.01"))
    texts = sample.rows("SELECT doc_id, text FROM documents")
    expected = [(doc_id, *reference_measures(text)) for doc_id, text in texts]
    assert_same_rows(result_df.select("doc_id", *BASIC_MEASURES).collect(), expected)
    sample.add("result", result_df)
    base_passed_sql = "FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"
    pass_rates = dict(
        sample.rows(f"SELECT quality, avg(kept::INT) {base_passed_sql} GROUP BY 1")
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_label_model_rejects_nothing_in_clean_corpus(spark, sample):
    clean_docs_sql = "SELECT doc_id, text FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
    result_df = apply_quality_rules(
        create_documents_df(spark, sample.rows(clean_docs_sql))
    )
    assert result_df.filter("NOT kept AND NOT base_failed").count() == 0


def test_label_model_recovers_accuracies_and_beats_all_rules_pass_baseline(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.85, 0.7, 0.55]
    is_good = rng.random(20_000) < 0.7
    predicted_good = (rng.random((20_000, 5)) < accuracies) == is_good[:, None]
    votes = np.where(predicted_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    rows = zip(is_good.tolist(), votes.tolist())
    df = create_local_df(spark, rows, "is_good boolean, votes array<int>")

    rules = [
        QualityRule(str(i), f"votes[{i}] < 0", f"votes[{i}] > 0") for i in range(5)
    ]
    model = fit_label_model(df, rules)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    n_correct = df.filter((model.probability() >= 0.5) == df.is_good).count()
    assert (
        n_correct / 20_000 > 0.93 > 0.7 > ((votes >= 0).all(axis=1) == is_good).mean()
    )
