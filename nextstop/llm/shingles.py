"""Extract the set of word shingles from each text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextstop.llm.batches import (
    TextParts,
    sizes_to_offsets,
    is_first_occurrence,
    make_list_array,
    offsets_to_row_indices,
    factorize_pairs,
    split_words,
)
from nextstop.llm.hashing import splitmix64


class Shingles(NamedTuple):
    """Each text's distinct shingles, stored as a `start` index into `words` and a `length`."""

    words: TextParts
    start: np.ndarray
    length: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> Shingles:
        """Build shingles of `width` words after lowercasing ASCII letters.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        text_idx = offsets_to_row_indices(words.bounds)
        word_idx = np.arange(len(words.codes))
        n_remaining = words.bounds[text_idx + 1] - word_idx
        start = np.flatnonzero(
            (n_remaining >= width) | (word_idx == words.bounds[text_idx])
        )
        length = np.minimum(n_remaining[start], width)
        shingle_codes = text_idx[start]
        for offset in range(width):
            shingle_codes = factorize_pairs(
                shingle_codes, words.codes[start + np.minimum(offset, length - 1)]
            )
        is_first = is_first_occurrence(shingle_codes)
        return cls(
            words,
            start[is_first],
            length[is_first],
            np.searchsorted(start[is_first], words.bounds),
        )

    def hashes(self) -> np.ndarray:
        word_hashes = self.words.hashes()
        hashes = np.zeros(len(self.start), np.uint64)
        for offset in range(self.length.max(initial=0)):
            updated_hashes = splitmix64(
                hashes + word_hashes.take(self.start + offset, mode="clip")
            )
            hashes = np.where(offset < self.length, updated_hashes, hashes)
        return hashes

    def spelled(self) -> pa.StringArray:
        """Return each shingle as a space-separated string."""
        offsets = sizes_to_offsets(self.length)
        word_idx = np.arange(offsets[-1]) + np.repeat(
            self.start - offsets[:-1], self.length
        )
        words = self.words.distinct.take(self.words.codes[word_idx])
        return pc.binary_join(make_list_array(words, offsets), " ")
