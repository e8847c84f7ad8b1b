"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    rand,
    sequence,
)

from nextstop.functions.actions import all_not_null, quoted
from nextstop.operators.bloom import BloomFilter
from nextstop.operators.skew import SPLIT_POINTS_COL, find_skewed_groups

BROADCAST_BYTES_SETTING = "spark.nextstop.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Per-row size of a broadcast hash table, excluding string data.
ROW_OVERHEAD_BYTES = 96


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df` on `keys`. Null keys never match; duplicate keys cause fan-out.

    A hash of the keys is prepended to the join key. Composite keys then sort by a single number,
    and the join gets its own shuffles instead of reusing those of an adjacent aggregation, which
    adaptive query execution (AQE) requires in order to split a skewed partition.
    """
    key_hash = _key_hash(df, lookup_df, keys)
    joined = df.withColumn("_key", key_hash).join(
        lookup_df.withColumn("_key", key_hash), ["_key", *keys], how
    )
    output_cols = [
        *df.columns,
        *[name for name in lookup_df.columns if name not in keys],
    ]
    return joined.selectExpr(*map(quoted, output_cols))


def skew_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join` against a scanned or materialized table that may have hot keys.

    AQE splits only the left side of a left join, so the skewed keys of `lookup_df` are salted
    here and the matching rows of `df` are replicated across all salts.
    """
    skewed_groups = find_skewed_groups(lookup_df.filter(all_not_null(*keys)), keys)
    if skewed_groups is None:
        return lookup_join(df, lookup_df, keys)
    n_salts = array_size(SPLIT_POINTS_COL)
    random_salt = (rand(seed=0) * n_salts).cast("int") + 1
    all_salts = sequence(lit(1), n_salts)
    salted = skewed_groups.with_cuts(lookup_df).withColumn(
        "_salt", coalesce(random_salt, lit(0))
    )
    replicated = skewed_groups.with_cuts(df).withColumn(
        "_salts", coalesce(all_salts, lit([0]))
    )
    replicated = (
        replicated.drop(SPLIT_POINTS_COL)
        .withColumn("_salt", explode("_salts"))
        .drop("_salts")
    )
    joined = lookup_join(
        replicated,
        salted.drop(SPLIT_POINTS_COL).withColumn("_found", lit(True)),
        [*keys, "_salt"],
    )
    # A salted key always matches under some salt, so drop the replicas whose salt had no match.
    return joined.filter("_salt = 0 OR _found").drop("_salt", "_found")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_wanted: int
) -> DataFrame | None:
    """Drop nearly all rows of a large `df` whose key is not in `keys_df`, without shuffling it.

    `n_wanted`, the row count of `keys_df`, determines what is broadcast: the 64-bit key hashes
    if they fit, otherwise a Bloom filter of them. Return None if neither fits.
    """
    spark = df.sparkSession
    key_hash = _key_hash(df, keys_df, keys)
    hashes = keys_df.filter(all_not_null(*keys)).select(key_hash.alias("_wanted"))
    if fits_broadcast(spark, n_wanted):
        return df.join(broadcast(hashes), key_hash == col("_wanted"), "left_semi")
    if bloom := BloomFilter.within(
        broadcast_bytes(spark) - ROW_OVERHEAD_BYTES, n_wanted
    ):
        return bloom.keep(df, key_hash, bloom.build(hashes, col("_wanted")))
    return None


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_wanted: int
) -> DataFrame:
    """Try `prefilter_by_keys`, then a shuffle semi join. Either may keep a few false positives."""
    if (prefiltered := prefilter_by_keys(df, keys_df, keys, n_wanted)) is not None:
        return prefiltered
    key_hash = _key_hash(df, keys_df, keys)
    # A shuffle semi join cannot split skewed partitions on its right side, so deduplicate the keys.
    hashes = (
        keys_df.filter(all_not_null(*keys)).select(key_hash.alias("_wanted")).distinct()
    )
    return df.join(hashes.hint("merge"), key_hash == col("_wanted"), "left_semi")


def broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, n_rows: int, text_bytes: int = 0) -> bool:
    return n_rows * ROW_OVERHEAD_BYTES + text_bytes <= broadcast_bytes(spark)


def broadcast_if_small(df: DataFrame, n_rows: int, text_bytes: int = 0) -> DataFrame:
    """Hint a broadcast join if the given size fits the threshold, otherwise a sort-merge join."""
    can_broadcast = fits_broadcast(df.sparkSession, n_rows, text_bytes)
    return df.hint("broadcast" if can_broadcast else "merge")


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    mismatched_keys = [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]
    if mismatched_keys:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched_keys}"
        )
    return expr(f"xxhash64({', '.join(map(quoted, keys))})")
