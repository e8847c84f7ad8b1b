"""Bound ROC AUC using a score histogram, and use the bounds to select the best candidate.

The ordering of two rows in different buckets is known exactly. Only pairs within a bucket are
uncertain, unless all of its scores are equal. Tasks can therefore pre-aggregate their rows into a
bounded number of buckets, and only those buckets are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, greatest, least, lit

from nextstop.operators.metrics import roc_auc

# Scores beyond this magnitude, such as very confident margins, are clipped to the edge buckets.
SCORE_LIMIT = 8.0

# Buckets per unit of score: a coarse pass over all candidates, then a fine pass over those left.
RESOLUTIONS = (1 << 9, 1 << 15)

_ROUNDING_TOLERANCE = 1e-12


def auc_bounds(
    scored_df: DataFrame, group_cols: Sequence[str], resolution: int = RESOLUTIONS[0]
) -> DataFrame:
    """Compute `lower` and `upper` bounds on each group's `roc_auc`; null if a class is missing."""
    score = coalesce(col("score").cast("double"), lit(float("-inf")))
    clipped_score = least(greatest(score, lit(-SCORE_LIMIT)), lit(SCORE_LIMIT))
    buckets = scored_df.groupBy(
        *group_cols, floor(clipped_score * resolution).alias("bucket")
    ).agg(
        expr("double(count_if(target = 1)) AS positives"),
        expr("double(count_if(target = 0)) AS negatives"),
        (F.min(score) == F.max(score)).alias("is_tie"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    )
    u_statistic = "sum(positives * (upto - negatives / 2))"
    max_error = "sum(if(is_tie, 0, positives * negatives / 2))"
    n_pairs = "sum(positives) * sum(negatives)"
    return (
        buckets.withColumn("upto", cumulative_negatives)
        .groupBy(*group_cols)
        .agg(
            expr(f"try_divide({u_statistic} - {max_error}, {n_pairs}) AS lower"),
            expr(f"try_divide({u_statistic} + {max_error}, {n_pairs}) AS upper"),
        )
    )


def select_best_by_auc(
    get_scores: Callable[[Sequence[int]], DataFrame],
    key: str,
    candidates: Sequence[int],
) -> tuple[int, float | None]:
    """Return the first candidate with the highest exact AUC, and a close estimate of that AUC.

    `get_scores` returns scored rows for the given candidates, identified by the `key` column. A
    candidate is pruned once another's lower bound exceeds its upper bound. Rows are sorted for an
    exact AUC only for candidates whose bounds still overlap at the finest resolution.
    """
    for resolution in RESOLUTIONS:
        bounds = (
            auc_bounds(get_scores(candidates), [key], resolution).dropna().collect()
        )
        if not bounds:
            return candidates[0], None
        threshold = max(row.lower for row in bounds) - _ROUNDING_TOLERANCE
        remaining = [row for row in bounds if row.upper >= threshold]
        aucs = {row[key]: (row.lower + row.upper) / 2 for row in remaining}
        candidates = [candidate for candidate in candidates if candidate in aucs]
        if len(remaining) == 1 or all(row.lower == row.upper for row in remaining):
            break
    else:
        aucs = dict(roc_auc(get_scores(candidates), [key]).select(key, "auc").collect())
    best_candidate = max(candidates, key=aucs.get)
    return best_candidate, aucs[best_candidate]
