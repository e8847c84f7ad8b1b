from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextstop.llm import queries
from nextstop.llm.batches import sizes_to_offsets
from nextstop.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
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

# Syllables for four synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ter", "us"),
    "bb": ("sch", "zu", "ö", "gen", "dy"),
    "cc": ("да", "ни", "про", "ст"),
    "dd": ("λο", "γα", "θε"),
}


def labelled(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string"), "slot", "n"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(0, 300, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    edge_cases = [rows[0], ("aa", None), (None, "words"), ("digits", "1 2 3")]
    return train_language_model(labelled(spark, rows + edge_cases))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=4), st.integers(0, 4), st.integers(0, 10**6)
)
def test_viterbi_matches_exhaustive_search(lengths, penalty, seed):
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(lengths)
    scores = rng.integers(-5, 1, (sum(lengths), 3)).astype(float)
    scores[rng.random(len(scores)) < 0.3, 0] = -np.inf
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in pairwise(offsets):

        def score_path(path):
            n_switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(
                    emissions[label]
                    for emissions, label in zip(scores[start:end], path)
                )
                - penalty * n_switches
            )

        assert score_path(labels[start:end]) == max(
            map(score_path, product(range(3), repeat=end - start))
        )


def test_segments_multilingual_text_at_language_boundaries(spark, model):
    sizes = [("aa", 12), ("bb", 40), ("cc", 1), ("dd", 6), ("aa", 9)]
    segments = [
        (lang, generate_text(seed, size, SYLLABLES[lang]))
        for seed, (lang, size) in enumerate(sizes, 1)
    ]
    text = "🙂 " + ", ".join(segment for _, segment in segments)
    [row] = identify_languages(create_documents_df(spark, [(1, text)]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "bb"
    assert row.score == sum(map(str.isalpha, segments[1][1])) / sum(
        map(str.isalpha, text)
    )


def test_switch_penalty_suppresses_single_word_language_switch(spark, model):
    docs = create_documents_df(spark, [(1, "kalo miter uska schzugen lomi terus kaka")])
    assert [
        len(identify_languages(docs, model, penalty).first().spans)
        for penalty in (12, 0)
    ] == [1, 3]


def test_unknown_script_falls_back_to_majority_language_with_zero_score(spark, model):
    assert sorted(model.languages) == list(SYLLABLES)
    row = identify_languages(create_documents_df(spark, [(1, "漢字")]), model).first()
    assert (row.lang_pred, row.score) == ("aa", 0)


def test_edge_cases_get_a_known_language_unless_they_have_no_letters(spark, model):
    input_rows = [*EDGE_CASE_ROWS, (90, "12 + 3 ́ \U0010ffff")]
    rows = identify_languages(
        with_conflicting_columns(create_documents_df(spark, input_rows), "spans"), model
    ).collect()
    assert len(rows) == len(input_rows)
    assert_preserves_input_columns(rows)
    for row in rows:
        letter_positions = [
            i for i, char in enumerate(row.text or "", 1) if char.isalpha()
        ]
        assert (
            row.lang_pred in (SYLLABLES if letter_positions else ["und"])
            and 0 <= row.score <= 1
        )
        assert (
            row.spans[-1].end == letter_positions[-1]
            if letter_positions
            else row.score == 0
        )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(labelled(spark, []))
    assert (
        identify_languages(create_documents_df(spark, [(1, "words")]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    db = CorpusDatabase(data_dir("sf0.01"))
    db.add("result", queries.document_languages(spark, data_dir("sf0.01")))
    assert db.value("SELECT count(*) FROM result") == db.value(
        "SELECT count(*) FROM documents"
    )
    held_out_sql = "FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert db.value(f"SELECT avg((lang = lang_pred)::INT) {held_out_sql}") > 0.98
