import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, size, xxhash64

from nextstop.llm import collocations, queries
from nextstop.llm.collocations import mine_collocations, score_phrases
from nextstop.llm.frequent_phrases import CandidateMiner, count_frequent_phrases
from nextstop.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, CorpusDatabase, with_conflicting_columns
from tests.support import assert_same_rows, data_dir


def labelled(spark, rows):
    df = create_local_df(spark, rows, "lang string, text string")
    return with_conflicting_columns(df, "phrase", "shard", "a", "n", "rank")


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang][
                        tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows, min_count, max_words, n_best):
    for lang, counts in reference_ngram_counts(rows, max_words).items():
        candidates = [
            ngram
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= min_count
        ]
        subsumed = {
            longer[start:end]
            for longer in candidates
            for start in range(len(longer))
            for end in range(start, len(longer) + 1)
            if longer[start:end] != longer
            and 2 * counts[longer] >= counts[longer[start:end]]
        }
        scored = []
        for ngram in set(candidates) - subsumed:
            count = counts[ngram]
            split_counts = [
                (counts[ngram[:split]], counts[ngram[split:]])
                for split in range(1, len(ngram))
            ]
            scores = [
                10**6 * count * count // (left * right) for left, right in split_counts
            ]
            min_score_split = split_counts[scores.index(min(scores))]
            scored.append(
                (" ".join(ngram), count, *min_score_split, counts[()], min(scores))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:n_best], 1))


@pytest.fixture(scope="module")
def rows():
    """Synthetic small-vocabulary texts covering every delimiter, plus repeated edge-case texts."""
    rng = random.Random(2)
    vocab = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "漢",
        "🙂",
        "￮",
        "x\x00",
        "new york",
        "as well as",
        "a a a a",
    ]
    delimiters = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    texts = [
        "".join(rng.choice(vocab) + rng.choice(delimiters) for _ in range(30))
        for _ in range(150)
    ]
    labelled_rows = [
        (rng.choice(["aa", "bb", "", "und", None]), text) for text in texts
    ]
    return (
        labelled_rows
        + [("cc", text) for text in EDGE_CASE_TEXTS[:-1] * 4]
        + [("dd", EDGE_CASE_TEXTS[-1])]
    )


@pytest.mark.parametrize(
    ("n_shards", "filter_bytes"), [(1, 1 << 20), (3, 1), (50, 1 << 20)]
)
def test_counts_are_independent_of_shard_count_and_filter_size(
    spark, rows, n_shards, filter_bytes
):
    expected = [
        (lang, " ".join(ngram), count)
        for lang, counts in reference_ngram_counts(rows, 3).items()
        for ngram, count in counts.items()
        if count >= 4
    ]
    result = count_frequent_phrases(labelled(spark, rows), 4, 3, n_shards, filter_bytes)
    assert_same_rows(result.collect(), expected)


def test_each_shard_yields_exactly_the_phrases_meeting_local_min_support(spark, rows):
    texts = labelled(spark, [("aa", text or "") for _, text in rows]).select(
        "lang", "text"
    )
    miner = CandidateMiner(min_count=10, max_words=3, n_shards=3, n_slices=5)
    candidates_per_shard = dict(
        miner.mine(texts).groupBy("shard").agg(F.sum(size("marks"))).collect()
    )
    for shard in range(3):
        shard_rows = texts.filter(pmod(xxhash64("text"), 3) == shard).collect()
        counts = [
            count
            for ngram, count in reference_ngram_counts(shard_rows, 3)["aa"].items()
            if ngram
        ]
        assert (
            candidates_per_shard[shard]
            == sum(count >= 4 for count in counts)
            < len(counts) / 2
        )


@pytest.mark.parametrize(
    ("min_count", "max_words", "n_best"), [(10, 3, 2000), (3, 5, 12)]
)
def test_ranking_matches_brute_force_on_edge_cases(
    strained, monkeypatch, rows, min_count, max_words, n_best
):
    monkeypatch.setattr(collocations, "RANKED_PER_TASK", 1)
    result = mine_collocations(
        labelled(strained, rows), min_count, max_words, n_best=n_best
    )
    assert_same_rows(
        result.collect(), reference_collocations(rows, min_count, max_words, n_best)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 10**15 - 1
    counts = [
        ("aa", "x y", phrase_count),
        ("aa", "x", left_count),
        ("aa", "y", right_count),
    ]
    scored = score_phrases(
        create_local_df(spark, counts, "lang string, phrase string, count long"), 50
    )
    assert scored.collect() == [
        ("aa", "x y", phrase_count, left_count, right_count, 999_999)
    ]


def test_sample_corpus_matches_reference_sql(spark):
    result = queries.phrase_collocations(spark, data_dir("sf0.01"))
    CorpusDatabase(data_dir("sf0.01")).assert_equal(
        result, queries.PHRASE_COLLOCATIONS_SQL
    )


@pytest.mark.parametrize("wordless", [[], [(None, None), ("aa", " .")]])
def test_input_without_words_returns_no_collocations(spark, wordless):
    assert mine_collocations(labelled(spark, wordless)).collect() == []
