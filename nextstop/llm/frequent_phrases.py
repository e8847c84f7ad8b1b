"""Frequent phrase mining with the Partition algorithm (Savasere, Omiecinski and Navathe, 1995).

Documents are hash-partitioned into equal shards. A phrase that occurs `min_count` times overall
must occur at least `min_count / n_shards` times in some shard, so:

1. Each shard is mined exhaustively with a proportionally lower support threshold.
2. The union of the locally frequent phrases from all shards forms the candidate set.
3. A second pass over all texts counts each candidate exactly, comparing the actual words.

With `min_count` shards the local support would be 1 and nothing would be pruned. The shard count
therefore stays small regardless of corpus size, and each shard is mined by many tasks, each handling
one slice (hash range) of its phrases. Mining shuffles phrases as four-byte fingerprints (`marks`).
Fingerprint collisions can only add false candidates, which the exact count then drops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from nextstop.llm.batches import (
    MAX_BATCH_BYTES,
    TextParts,
    limit_arrow_batch_size,
    sizes_to_offsets,
    iter_text_chunks,
    is_first_occurrence,
    make_list_array,
    offsets_to_row_indices,
    factorize_pairs,
    sanitize_text,
    split_words,
    texts_to_bytes,
    bytes_to_texts,
)
from nextstop.llm.hashing import splitmix64
from nextstop.sources.scratch import scratch_table

Batches = Iterator[pa.RecordBatch]

UNDETERMINED_LANGUAGE = "und"

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

N_SHARDS = 3

# Bytes of input text per slice. One slice of a shard holds about four million phrases.
SLICE_BYTES = 32 << 20

# Size cap for the Bloom filter (two bytes per candidate) that is broadcast to the second pass.
# An overloaded filter lets more false positives be counted, but does not change the result.
FILTER_BYTES = 128 << 20
CANDIDATES_PER_WORD = 4

_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(
        PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
    ).lower(),
    np.uint8,
)


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    n_shards: int = N_SHARDS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Count the phrases of up to `max_words` words that occur at least `min_count` times.

    Returns `lang`, `phrase` and `count`. ASCII letters are lowercased, words are joined by spaces,
    and overlapping occurrences are all counted. The empty phrase holds the total word count for its
    language. A null `lang` is treated as `und` and a null text as empty. Long texts are not
    truncated and rows are not deduplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    if min(min_count, max_words, n_shards) < 1:
        raise ValueError("min_count, max_words and n_shards must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    lang = sanitize_text(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE))
    )
    texts = docs.select(lang.alias("lang"), sanitize_text(col("text")).alias("text"))
    n_bytes = docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    n_slices = max(
        math.ceil(n_bytes / SLICE_BYTES), spark.sparkContext.defaultParallelism
    )
    miner = CandidateMiner(min_count, max_words, n_shards, n_slices)

    bloom_filter = miner.unite(miner.mine(texts), filter_bytes)
    candidates = spark.sparkContext.broadcast(bloom_filter)
    try:
        counts = texts.mapInArrow(
            partial(_count_candidates, miner, candidates),
            "lang string, phrase string, n bigint",
        )
        totals = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("count"))
        return scratch_table(
            totals.filter(col("count") >= min_count), "frequent-phrases"
        )
    finally:
        candidates.destroy()


@dataclass(frozen=True)
class CandidateMiner:
    """First-pass candidate generation. A phrase's hash gives its slice and 32-bit fingerprint."""

    min_count: int
    max_words: int
    n_shards: int
    n_slices: int

    @property
    def local_support(self) -> int:
        return math.ceil(self.min_count / self.n_shards)

    def place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slice and fingerprint for each phrase hash."""
        return (hashes >> 32) * np.uint64(self.n_slices) >> 32, hashes & 0xFFFFFFFF

    def mine(self, texts: DataFrame) -> DataFrame:
        """Return the fingerprints (`marks`) of locally frequent phrases per `shard` and `slice`."""
        schema = "shard bigint, slice bigint, marks array<int>"
        support = self.local_support

        def find_locally_frequent(
            key: tuple[pa.Scalar, ...], batches: Batches
        ) -> Batches:
            buffered = np.zeros(0, np.int32)
            for batch in batches:
                incoming = batch["marks"].flatten().to_numpy()
                buffered = np.sort(np.concatenate([buffered, incoming]))
                buffered = buffered[~_has_n_equal_predecessors(buffered, support)]
            frequent = buffered[_has_n_equal_predecessors(buffered, support - 1)]
            fingerprints = make_list_array(frequent, sizes_to_offsets([len(frequent)]))
            yield pa.record_batch(
                {"shard": [key[0]], "slice": [key[1]], "marks": fingerprints}
            )

        # Shard on the text alone so that the assignment is deterministic across task retries.
        sharded = texts.withColumn("shard", pmod(xxhash64("text"), lit(self.n_shards)))
        occurrences = sharded.mapInArrow(self._occurrences, schema)
        return occurrences.groupBy("shard", "slice").applyInArrow(
            find_locally_frequent, schema
        )

    def unite(
        self, local_candidates: DataFrame, filter_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a Bloom filter over all shards; return its 64-bit words and per-slice offsets."""
        max_filter_words = max(1, filter_bytes // 8 // self.n_slices)

        def build_slice_filter(shards: pa.Table) -> pa.Table:
            fingerprints = np.unique(pc.list_flatten(shards["marks"]).to_numpy()).view(
                np.uint32
            )
            words = np.zeros(
                min(max_filter_words, 1 + len(fingerprints) // CANDIDATES_PER_WORD),
                np.uint64,
            )
            np.bitwise_or.at(
                words,
                *_bloom_filter_bits(
                    fingerprints.astype(np.uint64), np.uint64(len(words))
                ),
            )
            words_array = make_list_array(
                words.view(np.int64), sizes_to_offsets([len(words)])
            )
            return pa.table({"slice": shards["slice"][:1], "words": words_array})

        filters = local_candidates.groupBy("slice").applyInArrow(
            build_slice_filter, "slice bigint, words array<bigint>"
        )
        filters = filters.toArrow()
        words_by_slice = [np.zeros(1, np.int64)] * self.n_slices
        for slice_no, words in zip(filters["slice"].to_pylist(), filters["words"]):
            words_by_slice[slice_no] = words.values.to_numpy()
        offsets = sizes_to_offsets(list(map(len, words_by_slice)))
        return np.concatenate(words_by_slice).view(np.uint64), offsets.astype(np.uint64)

    def _occurrences(self, batches: Batches) -> Batches:
        """Yield each chunk's fingerprints by shard and slice, capping repeats at `local_support`."""
        for chunk in _iter_tokenized_chunks(batches):
            word_shards = chunk.rows["shard"].to_numpy().astype(np.uint64)[chunk.row]
            keys = []
            for starts, hashes in chunk.phrases(self.max_words):
                slices, fingerprints = self.place(hashes)
                keys.append(
                    (slices * np.uint64(self.n_shards) + word_shards[starts]) << 32
                    | fingerprints
                )
            keys = np.sort(np.concatenate(keys)).view(np.int64)
            keys = keys[~_has_n_equal_predecessors(keys, self.local_support)]
            group_starts = np.flatnonzero(~_has_n_equal_predecessors(keys >> 32, 1))
            slices, shards = np.divmod(keys[group_starts] >> 32, self.n_shards)
            fingerprints = make_list_array(
                keys.astype(np.int32), np.append(group_starts, len(keys))
            )
            yield pa.record_batch(
                {"shard": shards, "slice": slices, "marks": fingerprints}
            )


class _TokenizedChunk(NamedTuple):
    """A chunk of `rows` tokenized into `words`.

    For each word, `row` holds its row index, `languages` its language, and `n_left` the number of
    words remaining in its clause, including itself.
    """

    rows: pa.RecordBatch
    words: TextParts
    row: np.ndarray
    languages: TextParts
    n_left: np.ndarray

    def phrases(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the phrase start positions and hashes for each length from 1 to `max_words`."""
        word_hashes = self.words.hashes()
        starts = np.arange(len(self.row))
        hashes = self.languages.hashes()
        for offset in range(max_words):
            can_extend = self.n_left[starts] > offset
            starts = starts[can_extend]
            hashes = splitmix64(
                hashes[can_extend] * np.uint64(3) + word_hashes[starts + offset]
            )
            yield starts, hashes


def _iter_tokenized_chunks(batches: Batches) -> Iterator[_TokenizedChunk]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], MAX_BATCH_BYTES):
            rows = batch.slice(row_offset, len(texts))
            row_offset = row_offset + len(texts)
            data, offsets = texts_to_bytes(texts)
            clauses = pc.split_pattern(
                bytes_to_texts(_NORMALIZATION_TABLE[data], offsets), "\n"
            )
            words = split_words(clauses.values)
            clause_idx = offsets_to_row_indices(words.bounds)
            row_idx = offsets_to_row_indices(clauses.offsets.to_numpy())[clause_idx]
            encoded_langs = rows["lang"].dictionary_encode()
            languages = TextParts(
                encoded_langs.indices.to_numpy()[row_idx],
                words.bounds,
                encoded_langs.dictionary,
            )
            yield _TokenizedChunk(
                rows,
                words,
                row_idx,
                languages,
                words.bounds[clause_idx + 1] - np.arange(len(row_idx)),
            )
    pa.default_memory_pool().release_unused()


def _count_candidates(
    miner: CandidateMiner, candidates: Broadcast, batches: Batches
) -> Batches:
    """Yield the total word counts and the candidate phrase counts for each chunk of texts."""
    filter_words, offsets = candidates.value
    words_per_slice = np.diff(offsets)
    for chunk in _iter_tokenized_chunks(batches):
        yield _count_distinct_phrases(chunk, np.arange(len(chunk.row)), 0)
        for length, (starts, hashes) in enumerate(chunk.phrases(miner.max_words), 1):
            slices, fingerprints = miner.place(hashes)
            word_idx, masks = _bloom_filter_bits(fingerprints, words_per_slice[slices])
            yield _count_distinct_phrases(
                chunk,
                starts[filter_words[offsets[slices] + word_idx] & masks == masks],
                length,
            )


def _count_distinct_phrases(
    chunk: _TokenizedChunk, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Count the phrases of `length` words at `starts`, grouped by language and exact words."""
    codes = factorize_pairs(
        chunk.languages.codes[starts], chunk.words.codes[starts] if length else 0
    )
    for offset in range(1, length):
        codes = factorize_pairs(codes, chunk.words.codes[starts + offset])
    first_starts = starts[is_first_occurrence(codes)]
    words = chunk.words.distinct.take(
        chunk.words.codes[(first_starts[:, None] + np.arange(length)).ravel()]
    )
    phrases = pc.binary_join(
        make_list_array(words, np.arange(len(first_starts) + 1) * length), " "
    )
    lang = chunk.languages.distinct.take(chunk.languages.codes[first_starts])
    return pa.record_batch({"lang": lang, "phrase": phrases, "n": np.bincount(codes)})


def _has_n_equal_predecessors(sorted_values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the elements that are preceded by at least `n` equal values."""
    mask = np.zeros(len(sorted_values), bool)
    mask[n:] = sorted_values[n:] == sorted_values[: len(mask[n:])]
    return mask


def _bloom_filter_bits(
    fingerprints: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's word index in its slice's filter and a mask of its four bits."""
    hashes = splitmix64(fingerprints)
    masks = np.zeros(len(fingerprints), np.uint64)
    for shift in (0, 6, 12, 18):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return fingerprints * n_words >> 32, masks
