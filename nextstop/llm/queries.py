"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality: 0 or 1 for a subset of the documents
    benchmark   item_id, text

Vocabulary files are loaded from the directory set by the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from nextstop.llm.collocations import mine_collocations
from nextstop.llm.decontamination import find_contamination
from nextstop.llm.language_id import identify_languages, train_language_model
from nextstop.llm.line_dedup import dedup_lines
from nextstop.llm.minhash_dedup import SimilarityConfig, group_near_duplicates
from nextstop.llm.packing import pack_documents
from nextstop.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from nextstop.llm.quality_rules import apply_quality_rules
from nextstop.llm.simhash import find_near_duplicates
from nextstop.llm.token_counts import UnigramModel, count_tokens
from nextstop.llm.token_files import read_token_files, write_token_files
from nextstop.llm.tokenizing import Encoder, resolve_tokenizer_path
from nextstop.sources.scratch import create_scratch_folder

BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
LINE_SIMILARITY_THRESHOLD = 0.8
MIN_QUALITY_SCORE = 0.7
WORD_PAIR_SIMILARITY = SimilarityConfig(shingle_words=2, percent=80)

# DuckDB reference queries for some of the jobs. The tests compare job output against them.
BENCHMARK_OVERLAP_SQL = (files(__package__) / "sql/benchmark_overlap.sql").read_text()
DEDUPLICATED_LINES_SQL = (files(__package__) / "sql/deduplicated_lines.sql").read_text()
PHRASE_COLLOCATIONS_SQL = (
    files(__package__) / "sql/phrase_collocations.sql"
).read_text()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_encoder() -> Encoder:
    return Encoder(resolve_tokenizer_path(BPE_FILE), EOS_TOKEN_ID)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def default_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each document's or chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, default_encoder(), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the weighted quality rules."""
    verdicts = apply_quality_rules(read_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens and the tokens in its most likely segmentation."""
    model = UnigramModel.from_sentencepiece(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_prob")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, then read them back and summarize each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), default_encoder(), output_dir
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs, LINE_SIMILARITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = score_quality(docs, default_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of word bigrams and mark which ones to keep."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), WORD_PAIR_SIMILARITY
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association score."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
