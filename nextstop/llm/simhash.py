"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay fuzzy hashes as bucket keys.

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so a group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, explode, lower, lpad

from nextstop.llm.batches import sizes_to_offsets, make_list_array, apply_text_udf
from nextstop.llm.components import connected_components
from nextstop.llm.documents import document_key, with_document_key
from nextstop.llm.golay import MAX_DISTANCE, fuzzy_keys
from nextstop.operators.joins import broadcast_if_small, lookup_join
from nextstop.sources.scratch import scratch_table

HASH_SEED = 42
MAX_SHINGLES_PER_BATCH = (1 << 16) - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each input row.

    Fingerprints within a Hamming distance of `max_distance` are linked, and `component_id` is the
    smallest `doc_id` in the connected component. Null texts and texts without words have
    fingerprint zero, which is linked like any other. Long texts are not truncated, and duplicate
    rows are preserved. `component_id` is null only if every `doc_id` in the component is null, and
    a `doc_id` shared by unrelated texts can identify several components. Other columns are
    ignored. Empty input returns an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the single row with the smallest `doc_id` in each component.

    Ties are broken by the smallest text hash, then arbitrarily. A row with a null `doc_id` is kept
    only if its component has no non-null `doc_id`. Null texts and texts without words all have
    fingerprint zero, so one of them is kept. Long texts are not truncated. All columns are
    preserved, regardless of name. Empty input returns an empty result.
    """
    is_canonical = (col("doc") == col("first")).alias("stays")
    key_counts = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("doc", is_canonical)
        .count()
    )
    duplicate_keys = scratch_table(
        key_counts.filter("NOT stays OR count > 1"), "near-duplicates"
    )
    n_duplicate_keys, n_repeated_keys = duplicate_keys.select(
        count("*"), count_if("stays")
    ).first()

    keyed_df = with_document_key(docs)
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys.select("doc"), n_duplicate_keys),
        "doc",
        "left_anti",
    )
    if n_repeated_keys:
        repeated_keys = broadcast_if_small(
            duplicate_keys.filter("stays").select("doc"), n_repeated_keys
        )
        deduped_df = deduped_df.unionByName(
            keyed_df.join(repeated_keys, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return deduped_df.select("row.*")


def find_fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return fingerprint pairs `a` < `b` within `max_distance` bits. Pairs may be duplicated."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def compute_bucket_keys(batch: pa.Array) -> pa.Array:
        keys, n_keys = fuzzy_keys(batch.to_numpy().view(np.uint64), max_distance)
        return make_list_array(keys.view(np.int64), sizes_to_offsets(n_keys))

    bucket_keys = arrow_udf(compute_bucket_keys, "array<bigint>")("fingerprint")
    keyed_df = fingerprints.select("fingerprint", explode(bucket_keys).alias("key"))
    candidates = keyed_df.toDF("a", "key").join(
        keyed_df.toDF("b", "key").hint("merge"), "key"
    )
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Only ASCII letters are lowercased.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, MAX_SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(), "big"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Array:
    fingerprints = [
        simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(fingerprints, pa.uint64()).view(pa.int64())


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`doc`), `fingerprint` and its component's minimum key (`first`)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "bigint", col("text")
    )
    fingerprints_df = docs.select(
        document_key().alias("doc"), fingerprint.alias("fingerprint")
    )
    fingerprints_df = scratch_table(fingerprints_df, "fingerprints")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc").alias("first")
    )
    distinct_df = scratch_table(distinct_df, "distinct-fingerprints")

    components = connected_components(find_fingerprint_links(distinct_df, max_distance))
    linked_df = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked_df = scratch_table(linked_df, "components")
    min_keys = linked_df.groupBy("component").agg(F.min("first").alias("first"))
    clustered_df = lookup_join(
        linked_df.drop("first"), min_keys, ["component"], "inner"
    ).drop("component")
    singletons_df = distinct_df.join(linked_df, "fingerprint", "left_anti")
    return lookup_join(
        fingerprints_df,
        singletons_df.unionByName(clustered_df),
        ["fingerprint"],
        "inner",
    )
