"""A multiple-instance quality classifier that learns passage weights from document labels.

Each document is a bag of passages, with features for hashed words, word shape and repetition. A
gated attention network encodes the passages and scores their attention-weighted mean. Training
uses a bounded sample. Scoring processes every passage of every text and requires no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from nextstop.llm import attention
from nextstop.llm.batches import (
    sizes_to_offsets,
    is_first_occurrence,
    make_list_array,
    apply_text_udf,
    offsets_to_row_indices,
    factorize_pairs,
    split_words,
    make_struct_array,
    texts_to_bytes,
    with_text_fields,
)
from nextstop.sources.scratch import scratch_table

PASSAGE_WORDS = 64

# Character classes for a word's first and last byte. All unlisted bytes share one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
WORD_SLOTS = 128
WORD_LENGTHS = 24

_BYTE_CLASS_TABLE = np.array(
    [
        sum(i for i, chars in enumerate(BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A quality scorer. With no training data, `network` is None and any non-blank text scores 1."""

    network: attention.AttentionNetwork | None
    passage_words: int = PASSAGE_WORDS

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        features, offsets = extract_passage_features(texts, self.passage_words)
        n_passages = np.diff(offsets)
        scores = (n_passages > 0).astype(np.float64)
        weights = (1 / n_passages[offsets_to_row_indices(offsets)]).astype(np.float32)
        if self.network and len(features):
            pooled = self.network.forward(features, np.unique(offsets))
            scores[n_passages > 0], weights = pooled.probability, pooled.attention
        return make_struct_array(
            score=scores, attention=make_list_array(weights, offsets)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_text_bytes: int = 32 << 20,
    passage_words: int = PASSAGE_WORDS,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from document text, joined on `doc_id`.

    Labelled documents are sampled in order of their hashed id, without truncation, up to
    `max_documents` and a total of `max_text_bytes`. Rows with no id, label or words are ignored.
    For duplicate ids, the mean label and the lexicographically smallest text are used.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(avg("quality"))
    )
    doc_labels = doc_labels.toDF("doc_id", "label").withColumn(
        "draw", xxhash64("doc_id", lit(seed))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy("draw").limit(max_documents)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = sample.filter(octet_length("text") <= max_text_bytes)
    sample = sample.groupBy("draw", "label").agg(F.min("text").alias("text"))
    sample = scratch_table(sample, "labelled-sample")

    text_sizes = sorted(sample.select("draw", octet_length("text")).collect())
    n_within_budget = np.searchsorted(
        np.cumsum([size for _, size in text_sizes]), max_text_bytes, "right"
    )
    if n_within_budget < len(text_sizes):
        sample = sample.filter(col("draw") < text_sizes[n_within_budget].draw)
    features = apply_text_udf(
        partial(_serialize_features, passage_words), "binary", col("text")
    )
    rows = sorted(sample.select("draw", "label", features.alias("bag")).collect())
    rows = [row for row in rows if row.bag]
    if not rows:
        return QualityModel(None, passage_words)
    bags = [np.frombuffer(row.bag, np.float32).reshape(-1, N_FEATURES) for row in rows]
    targets = np.array([row.label for row in rows], np.float32)
    return QualityModel(attention.train(bags, targets, seed), passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `attention`, the weight of each passage.

    Null, empty and blank texts have no passages and score 0; long texts are not truncated. Rows are
    scored independently, including duplicates, and other columns are preserved. Empty input
    produces empty output.
    """
    return with_text_fields(docs, model.score, "score double, attention array<float>")


# Cardinality of each categorical word feature, in the order used by `extract_passage_features`.
FEATURE_GROUP_SIZES = (
    WORD_SLOTS,
    WORD_LENGTHS,
    len(BYTE_CLASSES) + 1,
    len(BYTE_CLASSES) + 1,
    4,
)
N_FEATURES = sum(FEATURE_GROUP_SIZES)


def extract_passage_features(
    texts: pa.StringArray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets into it.

    Each text is split evenly into passages of at most `passage_words` words. Each feature is the
    square root of the fraction of a passage's words with a given categorical feature value.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    text_idx = offsets_to_row_indices(words.bounds)
    n_passages = -(-n_words // passage_words)
    offsets = sizes_to_offsets(n_passages)
    position = np.arange(len(text_idx)) - words.bounds[text_idx]
    passage_idx = (
        offsets[text_idx] + position * n_passages[text_idx] // n_words[text_idx]
    )

    word_bytes, byte_offsets = texts_to_bytes(words.distinct)
    codes = factorize_pairs(passage_idx, words.codes)
    prev_codes = np.where(position > 0, np.roll(codes, 1), len(codes))
    repeat_flags = [
        ~is_first_occurrence(codes),
        ~is_first_occurrence(factorize_pairs(prev_codes, codes)),
        prev_codes == codes,
    ]
    word_features = [
        (words.hashes() % WORD_SLOTS).astype(np.int64),
        np.minimum(np.diff(byte_offsets), WORD_LENGTHS)[words.codes] - 1,
        _BYTE_CLASS_TABLE[word_bytes[byte_offsets[:-1]]][words.codes],
        _BYTE_CLASS_TABLE[word_bytes[byte_offsets[1:] - 1]][words.codes],
        np.sum(repeat_flags, axis=0),
    ]
    counts = [
        np.bincount(passage_idx * size + values, minlength=offsets[-1] * size).reshape(
            -1, size
        )
        for values, size in zip(word_features, FEATURE_GROUP_SIZES, strict=True)
    ]
    return (
        np.sqrt(
            np.hstack(counts) / np.bincount(passage_idx)[:, None], dtype=np.float32
        ),
        offsets,
    )


def _serialize_features(passage_words: int, texts: pa.StringArray) -> pa.Array:
    features, offsets = extract_passage_features(texts, passage_words)
    return pa.array(
        [bag.tobytes() for bag in np.split(features, offsets[1:-1])], pa.binary()
    )
