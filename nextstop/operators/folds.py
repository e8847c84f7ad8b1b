"""Deterministic shuffling and cross-validation folds, independent of the input's physical layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import number_rows
from nextstop.schemas import WAVE_KEY

SEED = 2000
N_FOLDS = 5


def shuffle_key(seed: int = SEED) -> Column:
    """Return a pseudorandom sort key that depends only on the seed, wave key and `line_id`."""
    return xxhash64(lit(seed), *WAVE_KEY, "line_id")


def seeded_shuffle(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `shuffle_no`, a random permutation of 0 to N-1."""
    return number_rows(rows, [shuffle_key(seed), *WAVE_KEY, "line_id"], "shuffle_no")


def assign_wave_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return one row per wave with its `n_rows` and assigned `fold`.

    Waves are assigned round-robin, largest first, so fold row counts differ by at most the size
    of the largest wave and fold wave counts by at most one.
    """
    wave_sizes = rows.groupBy(*WAVE_KEY).agg(count("*").alias("n_rows"))
    ranked = number_rows(wave_sizes, [desc("n_rows"), *WAVE_KEY], "turn")
    return ranked.select(
        *WAVE_KEY, "n_rows", (col("turn") % n_folds).cast("int").alias("fold")
    )


def group_kfold(
    rows: DataFrame, n_folds: int = N_FOLDS, method: str = "balanced", seed: int = SEED
) -> DataFrame:
    """Add `fold` so that no wave spans two folds.

    `balanced` uses `assign_wave_folds`. `hash` needs no shuffle but is balanced only on average,
    which is sufficient when there are many waves.
    """
    if method == "balanced":
        return lookup_join(
            rows, assign_wave_folds(rows, n_folds).drop("n_rows"), WAVE_KEY
        )
    if method == "hash":
        return rows.withColumn(
            "fold", pmod(xxhash64(lit(seed), *WAVE_KEY), n_folds).cast("int")
        )
    raise ValueError(f"method must be 'balanced' or 'hash': {method}")
