"""Elias-Fano coding of a non-decreasing sequence, with random access.

Of n values up to u, the low floor(log2(u / n)) bits are stored side by side. The rest is a bit
vector in which value i sets bit (high part + i). That takes under 3 + log2(u / n) bits a value.
Value i is found by selecting the i-th set bit, starting from a sampled position.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256
SAMPLE_DTYPE = np.dtype("<u4")

# The bit vector uses at most three bits per value, and its positions must fit in SAMPLE_DTYPE.
MAX_VALUES = 1 << 30

# Header fields: number of values, low bits per value, and bit vector size in bytes.
_HEADER_FORMAT = "<III"


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        size = len(values)
        if size > MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(
                f"at most {MAX_VALUES} non-decreasing values can be encoded"
            )
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1) if size else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(
            np.uint8
        ) & 1
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.bincount(set_bits).astype(np.uint8)
        samples = set_bits[::SAMPLE_INTERVAL].astype(SAMPLE_DTYPE)
        return cls(size, low_bits, samples, _pack_bits(low), _pack_bits(high))

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple[EliasFano, int]:
        """Deserialize the sequence at `offset` without copying; return it and its end offset."""
        size, low_bits, n_high_bytes = struct.unpack_from(_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        samples = np.frombuffer(data, SAMPLE_DTYPE, -(-size // SAMPLE_INTERVAL), offset)
        offset += samples.nbytes
        lows = np.frombuffer(data, np.uint8, -(-size * low_bits // 8), offset)
        offset += lows.nbytes
        highs = np.frombuffer(data, np.uint8, n_high_bytes, offset)
        return cls(size, low_bits, samples, lows, highs), offset + n_high_bytes

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.size, self.low_bits, len(self.highs))
        return (
            header + self.samples.tobytes() + self.lows.tobytes() + self.highs.tobytes()
        )

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, end: int) -> np.ndarray:
        """Return the values at indices `[start, end)`, decoding only the surrounding bits."""
        if not 0 <= start <= end <= self.size:
            raise IndexError(f"no values {start} to {end} among {self.size}")
        if start == end:
            return np.zeros(0, np.uint64)
        high = (self._select(start, end) - np.arange(start, end)).astype(np.uint64)
        low = _unpack_bits(self.lows, start * self.low_bits, end * self.low_bits)
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return high << np.uint64(self.low_bits) | low.reshape(end - start, -1) @ weights

    def _select(self, start: int, end: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in `[start, end)`."""
        start_sample, n_skipped = divmod(start, SAMPLE_INTERVAL)
        end_sample = -(-end // SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = np.flatnonzero(_unpack_bits(self.highs, start_bit, end_bit))
        return start_bit + set_bits[n_skipped : n_skipped + end - start]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(data: np.ndarray, start_bit: int, end_bit: int) -> np.ndarray:
    bits = np.unpackbits(data[start_bit // 8 : -(-end_bit // 8)], bitorder="little")
    return bits[start_bit % 8 :][: end_bit - start_bit]
