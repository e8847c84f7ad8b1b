"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12, 7) Golay code.

Every 23-bit word decodes to exactly one codeword. Its fuzzy indices are the 12-bit messages of the
codewords that it and its 23 neighbours decode to; there are either one or six. Two words within
Hamming distance 2 have a neighbour in common, and therefore share an index.

A fingerprint is split into nine blocks, and twelve segments of three blocks are chosen so that every
pair of blocks shares a segment. Two bit errors affect at most two blocks, so some segment contains
both and the bits outside it match. A key combines those outside bits with one fuzzy index of the
segment. Because a key constrains all 64 bits, at most 10,903 distinct fingerprints can share it,
regardless of corpus size or skew.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
MESSAGE_BITS = WORD_BITS - CHECK_BITS

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GENERATOR_POLYNOMIAL = 0b1010_1110_0011

MAX_DISTANCE = 3

# (bit offset, width) of each block.
BLOCKS = [(7 * block, 7) for block in range(8)] + [(56, 8)]

# The lines of the 3 x 3 affine plane: triples whose rows and columns both sum to 0 modulo 3.
SEGMENTS = [
    triple
    for triple in combinations(range(9), 3)
    if sum(triple) % 3 == 0 and sum(block // 3 for block in triple) % 3 == 0
]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is 0 if and only if it is a codeword."""
    words = words.astype(np.uint32)
    for shift in reversed(range(MESSAGE_BITS)):
        words ^= (words >> (CHECK_BITS + shift) & 1) * (GENERATOR_POLYNOMIAL << shift)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of at most four bits, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(patterns, compute_syndromes(np.array(patterns))):
        table[syndrome].append(pattern)
    return np.array([errors + [-1] * (6 - len(errors)) for errors in table], np.int32)


ERROR_TABLE = _build_error_table()


def fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """Return the messages of the codewords within four bits of each 23-bit word, padded with -1."""
    errors = ERROR_TABLE[compute_syndromes(words)]
    return np.where(
        errors < 0, -1, (words.astype(np.int32)[:, None] ^ errors) >> CHECK_BITS
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys of unsigned fingerprints and the number of keys per fingerprint.

    Fingerprints within Hamming distance `max_distance` share a key. To tolerate a third bit error,
    each block is masked out in turn, which produces nine times as many keys.
    """
    ignore_masks = (
        [0]
        if max_distance <= 2
        else [_block_mask([block]) for block in range(len(BLOCKS))]
    )
    keys, valid_masks = [], []
    for mask in ignore_masks:
        masked = fingerprints & ~np.uint64(mask)
        for segment in SEGMENTS:
            indices = fuzzy_indices(_extract_bits(masked, segment))
            tagged_indices = (
                indices % (1 << MESSAGE_BITS) | len(keys) << MESSAGE_BITS
            ).astype(np.uint64)
            keys.append(
                (masked & ~np.uint64(_block_mask(segment)))[:, None]
                | _deposit_bits(tagged_indices, segment)
            )
            valid_masks.append(indices >= 0)
    is_valid = np.hstack(valid_masks)
    return np.hstack(keys)[is_valid], is_valid.sum(axis=1)


def _block_mask(blocks: tuple[int, ...] | list[int]) -> int:
    return sum(((1 << BLOCKS[block][1]) - 1) << BLOCKS[block][0] for block in blocks)


def _extract_bits(fingerprints: np.ndarray, segment: tuple[int, ...]) -> np.ndarray:
    """Gather the segment's bits into one contiguous word."""
    word = np.zeros_like(fingerprints)
    for offset, width in (BLOCKS[block] for block in segment):
        word = word << width | fingerprints >> offset & ((1 << width) - 1)
    return word


def _deposit_bits(word: np.ndarray, segment: tuple[int, ...]) -> np.ndarray:
    """Scatter a word's bits into the segment's bit positions."""
    scattered = np.zeros_like(word)
    for offset, width in (BLOCKS[block] for block in segment):
        scattered |= (word & ((1 << width) - 1)) << offset
        word = word >> width
    return scattered
