"""Split texts into single-script words and hash their character n-grams."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextstop.llm.batches import texts_to_code_points, row_sums

# Unicode ranges of the most common scripts. Letters outside these ranges map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)),
}

NO_SCRIPT, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2

# All letters are in the first four Unicode planes.
TABLE_SIZE = 0x40000

NGRAM_BITS = 17
NGRAM_SLOTS = 1 << NGRAM_BITS


class WordBatch(NamedTuple):
    """The words extracted from a batch of texts.

    `ngrams` has one row per n-gram order (1 to 3) and one column per character; `char_bounds` holds
    each word's column offsets. `text`, `start`, `script` and `n_letters` hold one value per word.
    """

    ngrams: np.ndarray
    char_bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    script: np.ndarray
    n_letters: np.ndarray


class Alphabet:
    """Code point lookup tables for the letter flag, lowercase form and script of word characters."""

    def __init__(self) -> None:
        chars = [chr(code_point) for code_point in range(TABLE_SIZE)]
        category = np.array([unicodedata.category(char)[0] for char in chars])
        self._is_letter = category == "L"
        self._lower = np.array([ord(char.lower()[0]) for char in chars], np.uint32)
        self._script = np.full(TABLE_SIZE, OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
            for first, last in ranges:
                self._script[first : last + 1] = script_id
        self._script[~self._is_letter & (category != "M")] = NO_SCRIPT

    def words(self, texts: pa.StringArray) -> WordBatch:
        """Split texts into words, defined as runs of letters and combining marks in one script."""
        code_points, offsets = texts_to_code_points(texts)
        script_ids = self._script.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = script_ids[1:] != script_ids[:-1]
        is_boundary[offsets] = True
        char_idx = np.flatnonzero(script_ids)
        is_word_start = is_boundary[char_idx]
        is_word_end = is_boundary[1:][char_idx]

        chars = self._lower[code_points[char_idx]]
        prev_chars = np.roll(chars, 1) * ~is_word_start
        next_chars = np.roll(chars, -1) * ~is_word_end
        unigrams = _mix_hash(chars)
        bigrams = _mix_hash(unigrams + prev_chars)
        ngrams = np.stack([unigrams, bigrams, _mix_hash(bigrams + next_chars)]) >> (
            32 - NGRAM_BITS
        )

        char_bounds = np.append(np.flatnonzero(is_word_start), len(char_idx))
        word_starts = char_idx[char_bounds[:-1]]
        text_idx = np.searchsorted(offsets, word_starts, side="right") - 1
        n_letters = row_sums(self._is_letter[code_points[char_idx]], char_bounds)
        return WordBatch(
            ngrams,
            char_bounds,
            text_idx,
            word_starts - offsets[text_idx],
            script_ids[word_starts],
            n_letters,
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 15) * np.uint32(0x9E3779B1)
