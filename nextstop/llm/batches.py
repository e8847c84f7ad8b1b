"""Helpers for running vectorized text UDFs on size-limited Arrow batches.

Ragged data is stored as a flat array plus offsets: row `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from nextstop.functions.actions import quoted

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19

TextBatchFunction = Callable[[pa.StringArray], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Every running task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def apply_text_udf(
    batch_fn: TextBatchFunction, ddl: str, text: Column, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `batch_fn` as an Arrow UDF. It receives valid UTF-8, with nulls as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, iter_text_chunks(batch, chunk_bytes))
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batches, ddl)(sanitize_text(text))


def sanitize_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def with_text_fields(
    docs: DataFrame,
    batch_fn: TextBatchFunction,
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to `text` and add the resulting struct fields as columns.

    The struct is expanded with the `inline` generator so the optimizer does not evaluate the UDF
    again for a filter. Filters on other columns are still pushed down to the scan.
    """
    output_cols = StructType.fromDDL(ddl).names
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in output_cols
    ]
    fields = apply_text_udf(batch_fn, ddl, col("text"), chunk_bytes)
    return docs.select(*passthrough_cols, inline(array(fields)))


def iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.StringArray]:
    """Yield consecutive chunks of whole texts. Each may exceed `max_bytes` by less than one text."""
    chunk_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end].cast(pa.string())


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the row offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. Inverse of `texts_to_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def texts_to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    concatenated = texts_to_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


class TextParts(NamedTuple):
    """Texts split into dictionary-encoded parts (words, lines or pre-tokens).

    `codes` indexes into the `distinct` dictionary, and `bounds` holds each text's offsets.
    """

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.StringArray

    def total(self, values_by_code: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values_by_code`, which has one value per distinct part, over each text's parts."""
        return row_sums(np.asarray(values_by_code)[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each part."""
        distinct = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64)[self.codes]


def split_at_byte_positions(
    texts: pa.StringArray, find_splits: Callable[[np.ndarray], np.ndarray]
) -> TextParts:
    """Split texts before each byte position returned by `find_splits`, preserving all bytes."""
    data, offsets = texts_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_splits(data)] = is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    encoded = bytes_to_texts(data, part_offsets).dictionary_encode()
    return TextParts(
        encoded.indices.to_numpy(),
        np.searchsorted(part_offsets, offsets),
        encoded.dictionary,
    )


def split_words(texts: pa.StringArray) -> TextParts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    return _encode_nonempty_parts(word_lists, pc.binary_length(word_lists.values))


def split_lines(texts: pa.StringArray) -> TextParts:
    """Split texts into lines, dropping blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    return _encode_nonempty_parts(
        line_lists, pc.binary_length(pc.ascii_trim_whitespace(line_lists.values))
    )


def _encode_nonempty_parts(part_lists: pa.ListArray, lengths: pa.Array) -> TextParts:
    is_nonempty = lengths.to_numpy() > 0
    encoded = part_lists.values.filter(is_nonempty).dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty)[part_lists.offsets.to_numpy()]
    return TextParts(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer ID to each distinct pair of 32-bit codes, in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each ID from `factorize_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
