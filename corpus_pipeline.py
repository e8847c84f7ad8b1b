"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.

    python corpus_pipeline.py <input directory> <new output directory>
"""

from __future__ import annotations

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from nextstop.llm import queries
from nextstop.llm.decontamination import decontaminate
from nextstop.llm.line_dedup import dedup_lines
from nextstop.llm.packing import build_sequences, pack_documents
from nextstop.llm.quality_classifier import score_quality
from nextstop.llm.simhash import drop_near_duplicates
from nextstop.session import build_session
from nextstop.sources.scratch import ScratchSlot, scratch_result, scratch_scope

log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null, empty and blank texts.

    Each row is scored on its full text only, so duplicate rows, duplicate texts and rows with a
    null `doc_id` get no special handling. All columns are preserved, and empty input gives empty
    output. If there are no usable labels, logs a warning and keeps every non-blank text.
    """
    model = queries.default_quality_model(docs, sf_dir)
    if model.network is None:
        log.warning(
            "no document has a usable quality label, so every text with a word is kept"
        )
    scored_df = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") >= queries.MIN_QUALITY_SCORE).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that lose all their lines, and update `n_chars`.

    Null, empty and blank texts are unchanged, and long texts are not truncated. The first
    occurrence of a line is kept, ordered by `doc_id` (nulls last) and then by text hash. Duplicate
    rows keep the same lines. All columns are preserved, and empty input gives empty output.
    """
    passthrough = struct("*").withField("text", lit("")).alias("row")
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", passthrough), queries.LINE_SIMILARITY_THRESHOLD
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return retained_df.select(row.alias("row")).select("row.*")


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest `doc_id` (nulls last) in each SimHash cluster.

    Line deduplication already handles most duplicates; this stage catches those with different
    line breaks. Duplicate rows collapse to one row, as do all null, empty and blank texts. Long
    texts are not truncated. All columns are preserved, and empty input gives empty output.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item.

    Null and empty texts are kept, and null or empty benchmark items match nothing. Each row is
    checked on its full text only, including duplicates and rows with a null `doc_id`. All columns
    are preserved, and empty input gives empty output.
    """
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long document, a position in a sequence.

    A null or empty text encodes to just the end-of-text token. Every row is packed, including
    duplicates and rows with a null `doc_id`. Chunks of equal length are placed in ID order. Other
    columns are ignored, and empty input gives empty output.
    """
    return pack_documents(docs, queries.default_encoder(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_first_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, and return the packing plan. See also `deliver`."""
    return _run_stages(
        STAGES, spark, queries.read_table(spark, sf_dir, "documents"), sf_dir
    )


@scratch_scope()
def deliver(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run the pipeline and write the training data as Parquet to the new directory `output_dir`.

    Writes three tables: `documents` (cleaned texts), `plan` (the position of each chunk) and
    `sequences` (packed token IDs).
    """

    def write_and_reload(df: DataFrame, table_name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{table_name}.parquet")
        return queries.read_table(spark, output_dir, table_name)

    raw_df = queries.read_table(spark, sf_dir, "documents")
    docs = write_and_reload(
        _run_stages(STAGES[:-1], spark, raw_df, sf_dir), "documents"
    )
    plan_df = write_and_reload(_run_stages(STAGES[-1:], spark, docs, sf_dir), "plan")
    encoder = queries.default_encoder()
    write_and_reload(
        build_sequences(docs, plan_df, encoder, queries.SEQUENCE_TOKENS), "sequences"
    )


def _run_stages(
    stages: list, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Run each stage, materialize its output to shared storage and free upstream intermediates."""
    scratch_slot = ScratchSlot()
    for name, stage in stages:
        docs = scratch_slot.replace(
            partial(scratch_result, partial(stage, spark, docs, sf_dir), name)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the documents, the plan and the sequences"
    )
    arguments = parser.parse_args()
    deliver(build_session(), arguments.data, arguments.output)
