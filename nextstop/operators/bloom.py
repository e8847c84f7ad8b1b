"""A Bloom filter that is built by an aggregate and probed by a broadcast join, all in the JVM.

A key sets a few bits of a single 64-bit word, so a probe is one look and one comparison (Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). It takes three bytes
a key, or down to three bits where memory is short; a broadcast set of hashes takes about a hundred.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from nextstop.sources.scratch import materialize

# About 0.1% of other keys pass with the first size, and about a quarter with the second.
BITS_PER_KEY = 24
MIN_BITS_PER_KEY = 3

MAX_PROBES = 7

# The words are broadcast as arrays of this many, so that the rows' own overhead hardly counts.
PAGE_WORDS = 4096


@dataclass(frozen=True)
class BloomFilter:
    """The shape of a filter: its 64-bit words, and how many bits of one word a key sets."""

    n_words: int
    n_probes: int

    @classmethod
    def within(cls, max_bytes: int, n_keys: int) -> BloomFilter | None:
        """The best filter for so many keys that fits; None if it would let too much through."""
        n_keys = max(n_keys, 1)
        n_words = min(math.ceil(n_keys * BITS_PER_KEY / 64), max_bytes // 8)
        bits_per_key = 64 * n_words / n_keys
        if bits_per_key < MIN_BITS_PER_KEY:
            return None
        return cls(n_words, min(MAX_PROBES, round(bits_per_key**0.65)))

    def build(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """The filter's pages, with the bits set for the 64-bit `key_hash` of every row."""
        blank = rows.sparkSession.range(self.n_words).selectExpr(
            "id AS _word", "0L AS _bits"
        )
        marked = self._with_bits(rows, key_hash).select(blank.columns).union(blank)
        words = marked.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
        in_order = sort_array(collect_list(struct("_word", "_bits")))["_bits"]
        return materialize(
            words.groupBy(_page().alias("_page")).agg(in_order.alias("_words"))
        )

    def keep(self, rows: DataFrame, key_hash: Column, pages: DataFrame) -> DataFrame:
        """Every row whose `key_hash` is in the built filter, and a few others. None is shuffled."""
        all_set = expr(f"_words[int(_word % {PAGE_WORDS})] & _bits = _bits")
        passes = (_page() == col("_page")) & all_set
        kept = self._with_bits(rows, key_hash).join(
            broadcast(pages), passes, "left_semi"
        )
        return kept.drop("_word", "_bits")

    def _with_bits(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        hashed = rows.withColumn("_word", key_hash).withColumn(
            "_bits", xxhash64("_word")
        )
        bits = [
            f"shiftleft(1L, int(_bits >> {6 * no} & 63))" for no in range(self.n_probes)
        ]
        # A word that might be null gets a filter ahead of the join, which hashes every key again.
        word = coalesce(pmod("_word", lit(self.n_words)), lit(0))
        return hashed.withColumns({"_word": word, "_bits": expr(" | ".join(bits))})


def _page() -> Column:
    return expr(f"_word DIV {PAGE_WORDS}")
