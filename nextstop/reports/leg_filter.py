"""Measure how Bloom filter size affects row pruning in the distance join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from nextstop.functions.actions import all_not_null
from nextstop.operators.bloom import BloomFilter
from nextstop.operators.features import rekey_distance
from nextstop.operators.joins import lookup_join
from nextstop.schemas import LEG_KEY
from nextstop.session import map_concurrently, create_local_df
from nextstop.sources.scratch import materialize, scratch_scope


@scratch_scope()
def leg_filter_sizing(
    candidates: DataFrame,
    distances: DataFrame,
    bits_per_leg: Sequence[int] = (4, 8, 16, 24),
) -> DataFrame:
    """For each Bloom filter size, count the distance rows that pass and those the join needs.

    Only rows that pass the filter are shuffled, so use this report to tune the broadcast limit.
    """
    spark = candidates.sparkSession
    legs = rekey_distance(distances)
    key_hash = xxhash64(*LEG_KEY)
    join_keys = materialize(
        candidates.select(*LEG_KEY).filter(all_not_null(*LEG_KEY)).distinct()
    )
    n_keys, n_rows = join_keys.count(), legs.count()

    def evaluate_filter(n_bits: int) -> tuple[int, ...]:
        bloom = BloomFilter.within(8 * math.ceil(max(n_keys, 1) * n_bits / 64), n_keys)
        if bloom is None:
            raise ValueError(f"{n_bits} bits a leg are too few for a filter")
        filtered = bloom.keep(
            legs.select(*LEG_KEY), key_hash, bloom.build(join_keys, key_hash)
        )
        flagged = lookup_join(
            filtered, join_keys.withColumn("is_needed", lit(True)), LEG_KEY
        )
        n_passed, n_needed = flagged.agg(count("*"), count("is_needed")).first()
        return n_bits, 8 * bloom.n_words, n_keys, n_rows, n_passed, n_needed

    return create_local_df(
        spark,
        map_concurrently(spark, evaluate_filter, bits_per_leg),
        "bits_per_leg int, filter_bytes bigint, n_wanted_legs bigint, n_distance_rows bigint, "
        "n_passed bigint, n_needed bigint",
    )
