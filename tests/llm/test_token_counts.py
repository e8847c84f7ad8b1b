import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from nextstop.llm import queries, token_counts
from nextstop.llm.token_counts import UnigramModel, count_tokens, trie_levels
from nextstop.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    assert_preserves_input_columns,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import data_dir

PIECES = st.from_regex(r"\A ?[abé]{1,3}\Z")


def enumerate_segmentations(text, model):
    """Yield (log probability, token count) for every segmentation, shortest final piece first."""
    if not text:
        yield 0.0, 0
    for start in reversed(range(len(text))):
        piece = text[start:]
        if piece in model.log_probs or len(piece) == 1:
            n_tokens = 1 if piece in model.log_probs else len(piece.encode())
            for score, count in enumerate_segmentations(text[:start], model):
                yield score + model.log_probs.get(
                    piece, model.unknown
                ), count + n_tokens


def reference_viterbi(text, model):
    """Return the best (log probability, token count) without pre-tokenization or prefix sharing."""
    text, best = f" {text}" if text else "", [(0.0, 0)]
    for end, char in enumerate(text, 1):
        candidates = [
            (best[start][0] + model.log_probs[text[start:end]], best[start][1] + 1)
            for start in reversed(range(max(0, end - 16), end))
            if text[start:end] in model.log_probs
        ]
        if char not in model.log_probs:
            candidates.insert(
                0, (best[-1][0] + model.unknown, best[-1][1] + len(char.encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(PIECES, st.integers(-6, -1).map(float), min_size=1),
    st.lists(st.text("ab é漢", max_size=9), min_size=1, max_size=8),
)
def test_counts_match_exhaustive_segmentation_search(vocab, texts):
    model = UnigramModel(vocab)
    for text, actual in zip(texts, model.count(pa.array(texts)).to_pylist()):
        expected = max(
            enumerate_segmentations(f" {text}" if text else "", model),
            key=lambda x: x[0],
        )
        assert (actual["log_prob"], actual["n_tokens"]) == expected


def test_trie_stores_shared_prefix_once():
    levels = list(trie_levels(pa.array(["tea", "team", "ten", "to"])))
    assert ["".join(map(chr, level.char)) for level in levels] == ["t", "eo", "an", "m"]
    assert [level.ended_words.tolist() for level in levels] == [[], [3], [0, 2], [1]]


def test_trie_depth_is_bounded_for_text_without_spaces(model, monkeypatch):
    # Synthetic Chinese text with a few Latin words that are not delimited by spaces.
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x4E00, 0x5200)), "，", "。", "token", "42"]
    texts = ["".join(rng.choices(alphabet, k=3000)) for _ in range(5)]
    inserted = []

    def trie_levels_spy(words):
        inserted.extend(words.to_pylist())
        return trie_levels(words)

    monkeypatch.setattr(token_counts, "trie_levels", trie_levels_spy)
    for text, actual in zip(texts, model.count(pa.array(texts)).to_pylist()):
        assert (actual["log_prob"], actual["n_tokens"]) == pytest.approx(
            reference_viterbi(text, model)
        )
    assert (
        set("".join(inserted)) == set(" ".join(texts)) and max(map(len, inserted)) < 20
    )


def test_edge_case_counts_match_reference_viterbi(spark, model):
    rows = count_tokens(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_ROWS), "N_Tokens"
        ),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_preserves_input_columns(rows)
    for row in rows:
        assert (row.log_prob, row.n_tokens) == pytest.approx(
            reference_viterbi(row.text, model), 1e-9
        )
        assert row.n_pretokens == (
            len(re.findall(" +[^ ]*", f" {row.text}")) if row.text else 0
        )
    assert count_tokens(create_documents_df(spark, []), model).collect() == []


def test_counts_match_sentencepiece_within_tolerance(spark):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    texts = dict(
        CorpusDatabase(data_dir("sf0.001")).rows("SELECT doc_id, text FROM documents")
    )
    rows = queries.token_counts(spark, data_dir("sf0.001")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    error = sum(
        abs(row.n_tokens - len(tokenizer.encode(texts[row.doc_id]))) for row in rows
    )
    assert error < 0.03 * sum(row.n_tokens for row in rows)
