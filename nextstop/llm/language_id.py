"""Language identification for mixed-language texts.

A word's script restricts the candidates to the languages that use that script. A character n-gram
model, built from all training texts, scores the word for each candidate. The Viterbi algorithm then
finds the highest-scoring label sequence, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextstop.llm.batches import (
    limit_arrow_batch_size,
    iter_text_chunks,
    make_list_array,
    sanitize_text,
    make_struct_array,
    with_text_fields,
)
from nextstop.llm.scripts import N_SCRIPTS, NGRAM_SLOTS, Alphabet, WordBatch

UNDETERMINED_LANGUAGE = "und"

# Limits the size of the model, which stores NGRAM_SLOTS weights per language.
MAX_LANGUAGES = 256

# Minimum fraction of a language's letters that a script needs to be associated with that language.
MIN_SCRIPT_SHARE = 0.02

# Weight for interpolating each language's n-gram probabilities with the mean over all languages.
SMOOTHING = 0.01

# In log odds. The evidence per word against a candidate is capped, so a switch needs several words.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 12.0

_CHAR_CHUNK_BYTES = 1 << 18
_MAX_SCORE_CELLS = 32 << 20
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model for language identification.

    `languages` is sorted by descending training size. `log_probs[language, slot]` holds the n-gram
    log probabilities, and `writes[script, language]` is true if the language uses the script.
    """

    alphabet: Alphabet
    languages: list[str]
    log_probs: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: WordBatch) -> np.ndarray:
        """Return log odds relative to each word's best candidate. Unknown scripts score uniformly."""
        is_candidate = self.writes[words.script]
        scores = np.full(is_candidate.shape, -np.inf, np.float32)
        for language in np.flatnonzero(is_candidate.any(axis=0)):
            char_log_probs = self.log_probs[language].take(words.ngrams).mean(axis=0)
            word_log_probs = np.add.reduceat(char_log_probs, words.char_bounds[:-1])
            scores[:, language] = np.where(
                is_candidate[:, language], word_log_probs, -np.inf
            )
        scores[~is_candidate.any(axis=1)] = 0
        scores -= scores.max(axis=1, keepdims=True)
        return np.where(is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), scores)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, without deduplicating rows.

    Languages whose texts have no letters are skipped. If none remain, the model only contains `und`.
    """
    labelled = docs.filter(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    limit_arrow_batch_size(docs.sparkSession)
    alphabet = Alphabet()
    totals = (
        labelled.select(col("lang").cast("string"), sanitize_text(col("text")))
        .mapInArrow(
            partial(_count_ngrams_and_scripts, alphabet),
            "lang string, slot bigint, n bigint",
        )
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    language_sizes = totals.group_by("lang").aggregate([("n", "sum")])
    languages = language_sizes.sort_by(
        [("n_sum", "descending"), ("lang", "ascending")]
    )["lang"]
    counts = np.zeros((max(1, len(languages)), NGRAM_SLOTS + N_SCRIPTS))
    language_idx = pc.index_in(totals["lang"], languages.combine_chunks())
    counts[language_idx.to_numpy(), totals["slot"].to_numpy()] = totals["n"].to_numpy()

    ngram_probs, script_shares = (
        _normalize_rows(part) for part in np.hsplit(counts, [NGRAM_SLOTS])
    )
    smoothed = (
        (1 - SMOOTHING) * ngram_probs + SMOOTHING * ngram_probs.mean(axis=0) + 1e-12
    )
    names = languages.to_pylist() or [UNDETERMINED_LANGUAGE]
    uses_script = (script_shares >= MIN_SCRIPT_SHARE).T
    return LanguageModel(
        alphabet, names, np.log(smoothed).astype(np.float32), uses_script
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add the columns `lang_pred`, `score` and `spans` (single-language character ranges).

    `lang_pred` is the language with the most letters, with ties broken by training size, and `score`
    is its fraction of all letters. Letters in an unknown script do not count towards any language.
    A text that is null or has no letters gets `und` with score 0, and long texts are not truncated.
    Each row, including duplicates, is labelled independently from its text and keeps its other
    columns. Empty input produces empty output.
    """
    chunk_bytes = _MAX_SCORE_CELLS // max(8, len(model.languages))
    return with_text_fields(
        docs,
        partial(_identify_batch, model, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize the sum of `scores` minus `penalty` per label switch.

    The sequences delimited by `offsets` are decoded as a batch, one step at a time.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts = offsets[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(starts), scores.shape[1]))
    backpointers = np.empty(scores.shape, np.uint8)
    self_transitions = np.arange(scores.shape[1])
    for step, n_active in enumerate(active_counts):
        positions = starts[:n_active] + step
        prev_scores = path_scores[:n_active]
        switch_scores = prev_scores.max(axis=1, keepdims=True) - penalty
        backpointers[positions] = np.where(
            prev_scores < switch_scores,
            prev_scores.argmax(axis=1)[:, None],
            self_transitions,
        )
        path_scores[:n_active] = (
            np.maximum(prev_scores, switch_scores) + scores[positions]
        )

    labels = np.empty(len(scores), np.int64)
    state = path_scores.argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + step
        labels[positions] = state[:n_active]
        state[:n_active] = backpointers[positions, state[:n_active]]
    return labels


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_ngrams_and_scripts(
    alphabet: Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per language: n-gram slots first, then letters per script."""
    counts = defaultdict(lambda: np.zeros(NGRAM_SLOTS + N_SCRIPTS, np.int64))
    for langs, texts in (batch.columns for batch in batches):
        for lang in langs.unique().to_pylist():
            for chunk in iter_text_chunks(
                texts.filter(pc.equal(langs, lang)), _CHAR_CHUNK_BYTES
            ):
                words = alphabet.words(chunk)
                letter_counts = np.bincount(
                    words.script, words.n_letters, N_SCRIPTS
                ).astype(np.int64)
                ngram_counts = np.bincount(words.ngrams.ravel(), minlength=NGRAM_SLOTS)
                counts[lang] += np.concatenate([ngram_counts, letter_counts])
    for lang, lang_counts in counts.items():
        slots = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(slots)),
                "slot": slots,
                "n": lang_counts[slots],
            }
        )


def _iter_word_scores(model: LanguageModel, texts: pa.StringArray) -> Iterator[tuple]:
    """Yield per-word scores and metadata in chunks whose per-character arrays fit in CPU cache."""
    text_offset = 0
    for chunk in iter_text_chunks(texts, _CHAR_CHUNK_BYTES):
        words = model.alphabet.words(chunk)
        end = words.start + np.diff(words.char_bounds)
        n_known_letters = words.n_letters * model.writes.any(axis=1)[words.script]
        metadata = np.stack(
            [
                words.text + text_offset,
                words.start,
                end,
                words.n_letters,
                n_known_letters,
            ]
        )
        yield model.word_scores(words), metadata.astype(np.int32)
        text_offset += len(chunk)


def _identify_batch(
    model: LanguageModel, penalty: float, texts: pa.StringArray
) -> pa.StructArray:
    scores, metadata = zip(*_iter_word_scores(model, texts))
    text_idx, start, end, n_letters, n_known_letters = np.hstack(metadata)
    text_range = np.arange(len(texts) + 1)
    n_languages = len(model.languages)
    labels = viterbi_decode(
        np.vstack(scores), np.searchsorted(text_idx, text_range), penalty
    )

    group_keys = text_idx * n_languages + labels
    letters_by_language = np.bincount(
        group_keys, n_known_letters, len(texts) * n_languages
    ).reshape(len(texts), -1)
    total_letters = np.bincount(text_idx, n_letters, len(texts))
    names = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    first_words = np.flatnonzero(np.diff(group_keys, prepend=-1))
    last_words = np.flatnonzero(np.diff(group_keys, append=-1))
    spans = make_struct_array(
        start=start[first_words],
        end=end[last_words],
        lang=names.take(labels[first_words]),
    )
    return make_struct_array(
        lang_pred=names.take(
            np.where(total_letters > 0, letters_by_language.argmax(axis=1), n_languages)
        ),
        score=letters_by_language.max(axis=1) / np.maximum(total_letters, 1),
        spans=make_list_array(
            spans, np.searchsorted(text_idx[first_words], text_range)
        ),
    )
