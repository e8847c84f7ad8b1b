"""Check the model-based jobs against reference implementations and for held-out label leakage."""

import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from nextstop.llm import (
    language_id,
    quality_classifier,
    quality_rules,
    queries,
    scripts,
)
from tests.llm.corpus import CorpusDatabase
from tests.llm.test_quality_rules import reference_measures
from tests.support import data_dir


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def words_of(text):
    return re.findall("[^ \t-\r]+", text or "")


@pytest.fixture(scope="module")
def docs():
    return pq.read_table(f"{data_dir('sf0.001')}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def misleading_dir(tmp_path_factory):
    """Write the sample tables with corrupted language and quality labels on every held-out row."""
    output_dir = tmp_path_factory.mktemp("misleading")
    corruptions = ("documents", "lang", str.upper), (
        "labels",
        "quality",
        lambda label: 1 - label,
    )
    for name, column, corrupt in corruptions:
        table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        rows = [
            {**row, column: corrupt(row[column])} if is_held_out(row["doc_id"]) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@cache
def script_of(char):
    if unicodedata.category(char)[0] not in "LM":
        return None
    blocks = [
        (name, *block)
        for name, ranges in scripts.SCRIPT_RANGES.items()
        for block in ranges
    ]
    return next(
        (name for name, first, last in blocks if first <= ord(char) <= last), "other"
    )


def split_words_by_script(text):
    return [
        (script, "".join(run))
        for script, run in groupby(text or "", script_of)
        if script
    ]


@cache
def ngram_slots(word):
    code_points = [0, *[ord(char.lower()[0]) for char in word], 0]
    slots = []
    for prev_char, char, next_char in zip(
        code_points, code_points[1:], code_points[2:]
    ):
        hash_value = 0
        for code_point in (char, prev_char, next_char):
            hash_value = (hash_value + code_point) % 2**32
            hash_value = (hash_value ^ hash_value >> 15) * 0x9E3779B1 % 2**32
            slots.append(hash_value >> 32 - scripts.NGRAM_BITS)
    return slots


def reference_languages(docs):
    ngram_counts = defaultdict(Counter)
    letter_counts = defaultdict(Counter)
    for doc in docs:
        for script, word in (
            [] if is_held_out(doc["doc_id"]) else split_words_by_script(doc["text"])
        ):
            ngram_counts[doc["lang"]].update(ngram_slots(word))
            letter_counts[doc["lang"]][script] += sum(map(str.isalpha, word))
    ngram_totals = {lang: counts.total() for lang, counts in ngram_counts.items()}
    langs = sorted(ngram_totals, key=ngram_totals.get, reverse=True)
    smoothing = language_id.SMOOTHING

    @cache
    def score_word(script, word):
        min_share = language_id.MIN_SCRIPT_SHARE
        log_probs = {
            x: 0.0
            for x in langs
            if letter_counts[x][script] >= min_share * letter_counts[x].total()
        }
        for slot in ngram_slots(word):
            freqs = {
                lang: ngram_counts[lang][slot] / ngram_totals[lang] for lang in langs
            }
            floor = smoothing * sum(freqs.values()) / len(langs) + 1e-12
            for lang in log_probs:
                log_probs[lang] += math.log((1 - smoothing) * freqs[lang] + floor) / 3
        best = max(log_probs.values(), default=0)
        max_evidence = language_id.MAX_WORD_EVIDENCE
        return {
            lang: max(log_prob - best, -max_evidence)
            for lang, log_prob in log_probs.items()
        }

    for doc in docs:
        # Viterbi state: (score, letter counts by language) of the best path ending in each language.
        paths = dict.fromkeys(langs, (0.0, dict.fromkeys(langs, 0)))
        for script, word in split_words_by_script(doc["text"]):
            total, counts = max(paths.values(), key=lambda path: path[0])
            switch_path = (total - language_id.SWITCH_PENALTY, counts)
            scores = score_word(script, word)
            for lang in langs if scores else []:
                total, counts = max(paths[lang], switch_path, key=lambda path: path[0])
                counts = {**counts, lang: counts[lang] + sum(map(str.isalpha, word))}
                paths[lang] = total + scores.get(lang, -math.inf), counts
        _, counts = max(paths.values(), key=lambda path: path[0])
        lang, n_letters = max(counts, key=counts.get), sum(
            map(str.isalpha, doc["text"] or "")
        )
        yield (lang, counts[lang] / n_letters) if n_letters else ("und", 0)


def test_language_id_matches_reference_viterbi(spark, docs, misleading_dir):
    actual = {
        row.doc_id: row
        for row in queries.document_languages(spark, misleading_dir).collect()
    }
    for doc, (lang, score) in zip(docs, reference_languages(docs)):
        expected = is_held_out(doc["doc_id"]), lang, pytest.approx(score)
        assert actual.pop(doc["doc_id"])[1:4] == expected
    assert not actual


def reference_all_measures(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    extra_metrics = (
        len(set(words)),
        sum(
            bool(regex.search(quality_rules.PLAIN_WORD_PATTERN, word)) for word in words
        ),
        sum(word.isupper() and len(word) > 1 for word in words),
        sum(word.lower() in quality_rules.STOP_WORDS for word in words),
        len(lines),
        sum(
            bool(regex.search(quality_rules.SENTENCE_END_PATTERN, line))
            for line in lines
        ),
    )
    return dict(
        zip(
            quality_rules.METRIC_COLUMNS,
            (*reference_measures(text)[:5], *extra_metrics),
            strict=True,
        )
    )


def reference_posteriors(vote_matrix):
    """Estimate P(good) for each document with unvectorized expectation-maximization."""
    posteriors = [
        0.5 ** doc_votes.count(quality_rules.BAD) for doc_votes in vote_matrix
    ]
    for _ in range(150):
        odds = [(1 + sum(posteriors)) / (1 + len(posteriors) - sum(posteriors))] * len(
            posteriors
        )
        for votes in zip(*vote_matrix):
            bad_counts, good_counts = quality_rules.PRIOR_VOTES.tolist()
            for vote, p_good in zip(votes, posteriors):
                bad_counts[vote], good_counts[vote] = (
                    bad_counts[vote] + 1 - p_good,
                    good_counts[vote] + p_good,
                )
            scale = sum(bad_counts) / sum(good_counts)
            odds = [
                x * scale * good_counts[vote] / bad_counts[vote]
                for x, vote in zip(odds, votes)
            ]
        posteriors = [x / (1 + x) for x in odds]
    return posteriors


def test_rule_verdicts_match_reference_label_model(spark, docs):
    db = CorpusDatabase(data_dir("sf0.001"))
    metrics = [
        {"no": i, **reference_all_measures(doc["text"])} for i, doc in enumerate(docs)
    ]
    db.connection.register("measures", pa.Table.from_pylist(metrics))
    vote_exprs = [
        f"if({rule.bad}, 0, if({rule.good}, 2, 1))" for rule in quality_rules.RULES
    ]
    posteriors = reference_posteriors(
        db.rows(f"SELECT {', '.join(vote_exprs)} FROM measures ORDER BY no")
    )
    actual = {
        row.doc_id: row
        for row in queries.rule_verdicts(spark, data_dir("sf0.001")).collect()
    }
    for doc, p_good in zip(docs, posteriors):
        should_keep = p_good >= 0.5 and not reference_measures(doc["text"])[-1]
        assert actual.pop(doc["doc_id"])[-2:] == (
            should_keep,
            pytest.approx(p_good, abs=1e-6),
        )
    assert not actual


def reference_passage_features(words):
    def classify_byte(byte):
        byte_classes = enumerate(quality_classifier.BYTE_CLASSES, 1)
        return next(
            (class_id for class_id, members in byte_classes if chr(byte) in members), 0
        )

    counts = [np.zeros(size) for size in quality_classifier.FEATURE_GROUP_SIZES]
    bigrams = list(zip([None, *words], words))
    for i, (prev_word, word) in enumerate(bigrams):
        data = word.encode()
        slot = xxhash.xxh64_intdigest(data) % quality_classifier.WORD_SLOTS
        length = min(len(data), quality_classifier.WORD_LENGTHS) - 1
        repeat_level = (
            (word in words[:i]) + (bigrams[i] in bigrams[:i]) + (word == prev_word)
        )
        for histogram, value in zip(
            counts,
            (
                slot,
                length,
                classify_byte(data[0]),
                classify_byte(data[-1]),
                repeat_level,
            ),
        ):
            histogram[value] += 1
    return np.sqrt(np.concatenate(counts) / len(words))


def reference_quality_score(text, network):
    words = words_of(text)
    embeddings = []
    weights = []
    n_passages = math.ceil(len(words) / quality_classifier.PASSAGE_WORDS)
    for _, passage in groupby(
        enumerate(words), lambda item: item[0] * n_passages // len(words)
    ):
        features = reference_passage_features([word for _, word in passage])
        embeddings.append(
            hidden := np.tanh(features @ network.encoder + network.encoder_bias)
        )
        gated = np.tanh(hidden @ network.content) / (1 + np.exp(-hidden @ network.gate))
        weights.append(math.exp(gated @ network.query))
    if not words:
        return 0
    pooled = np.average(embeddings, axis=0, weights=weights)
    return 1 / (1 + math.exp(-pooled @ network.output - network.output_bias[0]))


def test_quality_scores_match_reference_forward_pass(spark, docs, misleading_dir):
    docs_df = queries.read_table(spark, data_dir("sf0.001"), "documents")
    network = queries.default_quality_model(docs_df, data_dir("sf0.001")).network
    actual = {
        row.doc_id: row
        for row in queries.quality_scores(spark, misleading_dir).collect()
    }
    for doc in docs:
        score = reference_quality_score(doc["text"], network)
        expected = (
            is_held_out(doc["doc_id"]),
            pytest.approx(score, abs=1e-4),
            score >= 0.7,
        )
        assert actual.pop(doc["doc_id"])[1:] == expected
    assert not actual
