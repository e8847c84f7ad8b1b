"""Keys for identifying and ordering documents, including those with null or duplicate IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def document_key() -> Column:
    """Return a key that sorts by `doc_id` (nulls last), then text hash. Duplicates share a key."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the key as `doc`, with the input columns nested in `row` to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))
