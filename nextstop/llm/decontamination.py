"""Find and remove benchmark text in training documents.

Documents and benchmark items are tokenized into words: runs of digits, ASCII letters (lowercased)
and non-ASCII characters. Every window of consecutive words in a benchmark item is added to a
broadcast index of sorted 64-bit hashes with offsets into a single copy of the normalized item text.
Tasks compute rolling hashes over the documents and verify each hash match against the actual words.
Documents are not shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from nextstop.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_row_indices,
    split_words,
    make_struct_array,
    texts_to_bytes,
    bytes_to_texts,
)
from nextstop.operators.joins import broadcast_if_small, union_tables
from nextstop.sources.scratch import register_cleanup, scratch_result, scratch_table

WINDOW_WORDS = 10

# Memory budget for one broadcast index in a Python worker, and the per-window overhead on top of
# the item text. The budget fits about six million windows.
MAX_INDEX_BYTES = 160 << 20
BYTES_PER_WINDOW = 20

# Items are split into overlapping segments of this many windows, so one item can span passes.
WINDOWS_PER_SEGMENT = 1024

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MATCH_SCHEMA = (
    "n_words bigint, hit_words array<struct<word_no int, start int, end int>>, "
    "item_ids array<string>"
)
_ARRAY_FIELDS = ("hit_words", "item_ids")
_HIT_WORDS_TYPE = pa.list_(
    pa.struct({name: pa.int32() for name in ("word_no", "start", "end")})
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add the columns `n_words`, `n_hit`, `hit_words`, `item_ids` and `contaminated`.

    `benchmark` must have `item_id` and `text` columns. An item shorter than `window_words` counts
    as a single window. A word is a hit if it is part of any matching window; `hit_words` holds the
    index and character range of each hit. `item_ids` holds the distinct IDs of the matching items
    as sorted strings, with a null ID represented as the empty string.

    Null and empty texts have no words in either input, and long texts are not truncated. Each
    document row, including duplicates, is checked independently and keeps its other columns. An
    empty benchmark matches nothing. If the index would exceed `index_bytes`, the search runs in
    multiple passes and only the hits are materialized between them.
    """
    scanned = _scan_documents(docs, benchmark, window_words, index_bytes)
    n_hit = size("found.hit_words").cast("long")
    row = (
        col("row")
        .withField("n_words", col("found.n_words"))
        .withField("n_hit", n_hit)
        .withField("hit_words", col("found.hit_words"))
        .withField("item_ids", col("found.item_ids"))
        .withField("contaminated", n_hit > 0)
    )
    return scanned.select(row.alias("row")).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove contaminated `"documents"`, or only the `"spans"` of consecutive hit words.

    The schema is preserved, and rows that `find_contamination` reports as clean are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans': {remove!r}")
    scanned = _scan_documents(docs, benchmark, window_words, index_bytes)
    is_clean = size("found.hit_words") == 0
    if remove == "documents":
        return scanned.filter(is_clean).select("row.*")
    text = col("row.text")
    cleaned_text = when(is_clean, text).otherwise(
        _remove_spans(text, col("found.hit_words"))
    )
    return scanned.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _remove_spans(text: Column, hits: Column) -> Column:
    def get_preceding_text(hit: Column, position: Column) -> Column:
        previous = get(hits, position - 1)
        start = coalesce(previous["end"], lit(0))
        is_consecutive = previous["word_no"].eqNullSafe(hit["word_no"] - 1)
        return when(~is_consecutive, substr(text, start + 1, hit["start"] - start))

    tail = substr(text, try_element_at(hits, lit(-1))["end"] + 1)
    return concat(array_join(transform(hits, get_preceding_text), ""), tail)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, index_bytes: int
) -> DataFrame:
    """Return the input columns as a `row` struct and the benchmark matches as a `found` struct."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    segment_array = apply_text_udf(
        partial(_split_into_segments, window_words), "array<string>", col("text")
    )
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    segments = benchmark.select(
        item_id, explode(segment_array).alias("words")
    ).distinct()
    segments = scratch_table(segments, "benchmark-words")
    segment_bytes = expr(
        f"octet_length(item_id || words) + {BYTES_PER_WINDOW} * size(split(words, ' '))"
    )
    n_passes = math.ceil(
        (segments.select(F.sum(segment_bytes)).first()[0] or 1) / index_bytes
    )
    rows = docs.select(struct("*").alias("row"))
    sc = docs.sparkSession.sparkContext

    def run_pass(pass_no: int) -> DataFrame:
        pass_segments = segments.filter(
            pmod(xxhash64("words", "item_id"), n_passes) == pass_no
        )
        index = sc.broadcast(_build_index(pass_segments.toArrow(), window_words))
        register_cleanup(index.destroy)
        matches = apply_text_udf(
            partial(_search_index, index), _MATCH_SCHEMA, col("row.text")
        )
        return rows.select("row", explode(array(matches)).alias("found"))

    def find_hits(pass_no: int) -> DataFrame:
        matched = run_pass(pass_no).filter("size(found.item_ids) > 0")
        return matched.select(
            _text_digest(), *[f"found.{name}" for name in _ARRAY_FIELDS]
        ).distinct()

    other_hits = [
        scratch_result(partial(find_hits, i), "benchmark-hits")
        for i in range(1, n_passes)
    ]
    return (
        _merge_hits(run_pass(0), union_tables(*other_hits))
        if other_hits
        else run_pass(0)
    )


def _text_digest() -> Column:
    return sha2(col("row.text").cast("string"), 256).alias("digest")


def _merge_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge hits from other passes into `found`. `hits` has at most one row per text and pass."""
    n_bytes = expr("sum(64 + 48 * size(hit_words) + octet_length(to_json(item_ids)))")
    n_rows, n_bytes = hits.select(count("*"), n_bytes).first()
    merged = hits.groupBy("digest").agg(
        *[flatten(collect_list(x)).alias(x) for x in _ARRAY_FIELDS]
    )
    merged = broadcast_if_small(merged, n_rows, n_bytes or 0)
    merged_arrays = [
        expr(f"array_sort(array_union(found.{name}, coalesce({name}, array())))").alias(
            name
        )
        for name in _ARRAY_FIELDS
    ]
    joined = rows.select("*", _text_digest()).join(merged, "digest", "left")
    return joined.select("row", struct("found.n_words", *merged_arrays).alias("found"))


def _normalize_texts(texts: pa.StringArray) -> pa.StringArray:
    data, offsets = texts_to_bytes(texts)
    return bytes_to_texts(_NORMALIZATION_TABLE[data], offsets)


def _split_into_segments(width: int, texts: pa.StringArray) -> pa.ListArray:
    def split_item(words: list[bytes]) -> list[bytes]:
        starts = range(
            0, max(len(words) - width + 1, min(len(words), 1)), WINDOWS_PER_SEGMENT
        )
        return [
            b" ".join(words[start : start + WINDOWS_PER_SEGMENT + width - 1])
            for start in starts
        ]

    items = _normalize_texts(texts).cast(pa.binary()).to_pylist()
    return pa.array([split_item(item.split()) for item in items], pa.list_(pa.string()))


def _rolling_hashes(
    word_hashes: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of the windows of that width, indexed by start word."""
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[width - 1 :]
        if width in widths:
            yield width, hashes


def _build_index(segments: pa.Table, window_words: int) -> dict:
    """Build the window index as a plain dict, so workers can deserialize it without this package.

    `spans` is aligned with the sorted `hashes` and holds each window's byte range in `text`.
    """
    texts = pa.array(segments["words"].to_pylist(), pa.string())
    words, (data, offsets) = split_words(texts), texts_to_bytes(texts)
    segment_ids = offsets_to_row_indices(words.bounds)
    segment_widths = np.minimum(np.diff(words.bounds), window_words)
    # Every word except the last in its segment is followed by a space.
    word_offsets = sizes_to_offsets(
        np.diff(texts_to_bytes(words.distinct)[1])[words.codes] + 1
    )
    starts = np.flatnonzero(
        np.arange(len(segment_ids)) <= (words.bounds[1:] - segment_widths)[segment_ids]
    )
    window_widths = segment_widths[segment_ids[starts]]
    distinct_widths = set(segment_widths.tolist())
    spans = np.stack(
        [word_offsets[starts], word_offsets[starts + window_widths] - 1], dtype=np.int32
    )
    spans -= segment_ids[starts]

    hashes = np.zeros(len(starts), np.uint64)
    for width, window_hashes in _rolling_hashes(words.hashes(), distinct_widths):
        hashes[window_widths == width] = window_hashes[starts[window_widths == width]]
    bitmap = np.zeros(16 << len(hashes).bit_length(), bool)
    bitmap[hashes & (len(bitmap) - 1)] = True
    order = np.argsort(hashes)
    return {
        "widths": distinct_widths,
        "slots": np.packbits(bitmap, bitorder="little"),
        "hashes": hashes[order],
        "spans": spans.T[order],
        "text": data.tobytes(),
        "bounds": offsets,
        "item_ids": segments["item_id"],
    }


def _probe_index(index: dict, hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the hashes found in the index. A bitmap prefilters most misses."""
    slot = (hashes & (8 * len(index["slots"]) - 1)).view(np.int64)
    indexed_hashes = index["hashes"]
    positions = np.flatnonzero(
        index["slots"][slot >> 3] >> (slot.astype(np.uint8) & 7) & 1
    )
    return positions[
        indexed_hashes[
            np.searchsorted(indexed_hashes, hashes[positions]) % len(indexed_hashes)
        ]
        == hashes[positions]
    ]


def _find_matching_items(index: dict, window_hash: np.uint64, window: str) -> set[str]:
    """Return the IDs of the items containing `window`, comparing text to rule out hash collisions."""
    lo, hi = (
        index["hashes"].searchsorted(window_hash, side) for side in ("left", "right")
    )
    text = index["text"]
    window_bytes = window.encode()
    starts = [
        start for start, end in index["spans"][lo:hi] if text[start:end] == window_bytes
    ]
    segment_ids = index["bounds"].searchsorted(starts, "right") - 1
    return {index["item_ids"][segment_id].as_py() for segment_id in segment_ids}


def _search_index(index: Broadcast, texts: pa.StringArray) -> pa.StructArray:
    words = split_words(_normalize_texts(texts))
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    is_hit = np.zeros(len(words.codes), bool)
    item_ids: list[set[str]] = [set() for _ in texts]
    find_items = cache(partial(_find_matching_items, index.value))
    for width, hashes in _rolling_hashes(words.hashes(), index.value["widths"]):
        starts = _probe_index(index.value, hashes)
        for start, doc_idx in zip(
            starts, np.searchsorted(words.bounds, starts, side="right") - 1
        ):
            end = start + width
            items = find_items(
                hashes[start], " ".join(vocabulary[words.codes[start:end]])
            )
            if items and end <= words.bounds[doc_idx + 1]:
                is_hit[start:end] = True
                item_ids[doc_idx].update(items)

    def get_hit_words(doc_idx: int) -> list[tuple[int, int, int]]:
        hit_mask = is_hit[words.bounds[doc_idx] : words.bounds[doc_idx + 1]].tolist()
        matches = enumerate(WORD_PATTERN.finditer(texts[doc_idx].as_py()))
        return [
            (word_no, *match.span()) for word_no, match in matches if hit_mask[word_no]
        ]

    hits = [
        get_hit_words(doc_idx) if items else []
        for doc_idx, items in enumerate(item_ids)
    ]
    return make_struct_array(
        n_words=np.diff(words.bounds),
        hit_words=pa.array(hits, _HIT_WORDS_TYPE),
        item_ids=pa.array(list(map(sorted, item_ids)), pa.list_(pa.string())),
    )
