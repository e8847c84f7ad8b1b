"""HyperMinHash sketches of sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of an element's hash select a bucket. For the minimum hash in each bucket, a 16-bit
register stores the number of leading zeros and the ten bits after the first set bit. Sketches are
stored as the rows of a matrix, where 0 denotes an empty bucket.
"""

from __future__ import annotations

import numpy as np

from nextstop.llm.batches import offsets_to_row_indices
from nextstop.llm.hashing import splitmix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 1 << BUCKET_BITS

REGISTER_DTYPE = np.dtype("<u2")

# Number of hash bits used, limited to what a double can represent exactly.
_PRECISION = 53

# A pseudorandom probe order per bucket. An empty bucket copies the first non-empty one it probes.
_DENSIFICATION_ORDER = np.argsort(
    splitmix64(np.arange(N_BUCKETS**2, dtype=np.uint64)).reshape(N_BUCKETS, -1), axis=0
).astype(np.int16)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one sketch for each group of 64-bit hashes delimited by `offsets`."""
    empty_sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full((len(offsets) - 1) * N_BUCKETS, empty_sentinel, np.uint64)
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    np.minimum.at(
        min_hashes,
        offsets_to_row_indices(offsets) * N_BUCKETS + buckets,
        hashes << BUCKET_BITS,
    )

    fraction, n_bits = np.frexp(
        (min_hashes >> (64 - _PRECISION) | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (_PRECISION - n_bits + 1) << MANTISSA_BITS | mantissa
    return (
        np.where(min_hashes == empty_sentinel, 0, registers)
        .astype(REGISTER_DTYPE)
        .reshape(-1, N_BUCKETS)
    )


def rows_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size with a miss rate of at most `max_miss_rate` at `similarity`."""
    band_sizes = range(1, N_BUCKETS + 1)
    valid_sizes = [
        size
        for size in band_sizes
        if (1 - similarity**size) ** (N_BUCKETS // size) <= max_miss_rate
    ]
    if not valid_sizes:
        raise ValueError(f"{N_BUCKETS} registers miss links at {similarity} too often")
    return max(valid_sizes)


def band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of `band_size` registers. Sketches must be non-empty."""
    n_bands = N_BUCKETS // band_size
    bands = _densify(sketches)[:, : n_bands * band_size].reshape(-1, n_bands, band_size)
    keys = np.arange(n_bands, dtype=np.uint64) << 16
    for row in range(band_size):
        keys = splitmix64(keys + bands[:, :, row])
    return keys


def expected_collisions(n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Return the expected number of equal registers for two disjoint sets of the given sizes."""
    upper_bounds = 0.5 ** np.arange(_PRECISION) / N_BUCKETS

    def compute_leading_zero_probs(n_elements: np.ndarray) -> np.ndarray:
        survival_probs = np.exp(np.outer(n_elements, np.log1p(-upper_bounds)))
        return np.diff(survival_probs)

    p_same_zeros = (
        compute_leading_zero_probs(n_left) * compute_leading_zero_probs(n_right)
    ).sum(axis=1)
    return N_BUCKETS * p_same_zeros / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and number of buckets used per sketch pair."""
    n_equal = ((left == right) & (left > 0)).sum(axis=1)
    n_used = np.maximum(np.count_nonzero(left | right, axis=1), 1)
    return (n_equal - expected_collisions(n_left, n_right)) / n_used, n_used


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill empty buckets so that small sets do not spuriously match on them (Shrivastava, 2017)."""
    dense = sketches.copy()
    row, bucket = np.nonzero(sketches == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        dense[row, bucket] = fill_values = sketches[row, source_buckets[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    return dense
