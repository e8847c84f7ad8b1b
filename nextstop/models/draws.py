"""Sample the candidate features for each split, reproducing MLlib's random sequence for a seed.

The same seed therefore gives the same model, whether MLlib or `histograms` trains the tree.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

_INT, _LONG = (1 << 32) - 1, (1 << 64) - 1


def sample_feature_subsets(
    seed: int, n_inputs: int, fraction: float
) -> Iterator[list[int]]:
    """Yield a reservoir sample of feature indices for each successive tree node."""
    subset_size = math.ceil(fraction * n_inputs)
    random_ints = _java_random_ints(seed)
    while True:
        random_doubles = _xorshift_doubles(
            (next(random_ints) << 32) + next(random_ints)
        )
        reservoir = list(range(subset_size))
        for feature_index in range(subset_size, n_inputs):
            if (slot := int(next(random_doubles) * (feature_index + 1))) < subset_size:
                reservoir[slot] = feature_index
        yield reservoir


def _java_random_ints(seed: int) -> Iterator[int]:
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % (1 << 48)
        yield (state >> 16) - (state >> 47 << 32)


def _xorshift_doubles(seed: int) -> Iterator[float]:
    low_bits = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low_bits) << 32 | low_bits
    while True:
        bits = 0
        for n_bits in (26, 27):
            state ^= state << 21 & _LONG
            state ^= state >> 35
            state ^= state << 4 & _LONG
            bits = bits << n_bits | state % (1 << n_bits)
        yield bits / (1 << 53)


def _murmur3(value: int, state: int) -> int:
    for word in struct.unpack("<2I", (value & _LONG).to_bytes(8, "big")):
        word = word * 0xCC9E2D51 & _INT
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _INT
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64 & _INT
    state ^= 8
    state = (state ^ state >> 16) * 0x85EBCA6B & _INT
    state = (state ^ state >> 13) * 0xC2B2AE35 & _INT
    return state ^ state >> 16
