"""Exact evaluation metrics for scored candidates, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    try_divide,
)

from nextstop.operators.ordering import annotate_groups, running_sum
from nextstop.schemas import ALL, WAVE_KEY
from nextstop.session import create_local_df


def with_total_group(df: DataFrame, col_name: str) -> DataFrame:
    """Duplicate each row under the label `all`, so grouping by `col_name` also yields a total."""
    return df.withColumn(
        col_name, explode(array(col(col_name).cast("string"), lit(ALL)))
    )


def ensure_report_rows(report: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Ensure the report has rows with the given labels, even if they have no input data.

    In the added rows, count columns (prefixed with `n_`) are 0 and other metrics are null.
    """
    ddl = ", ".join(f"{name} string" for name in labels)
    required_rows = create_local_df(report.sparkSession, zip(*labels.values()), ddl)
    count_cols = [name for name in report.columns if name.startswith("n_")]
    return report.join(required_rows, list(labels), "full").fillna(0, count_cols)


def class_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `n_positive` and `n_negative` rows per group and distinct `score`."""
    return scored.groupBy(*by, "score").agg(
        count_if(col("target") == 1).alias("n_positive"),
        count_if(col("target") == 0).alias("n_negative"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per group: the fraction of positive-negative pairs ranked correctly.

    Ties count as half and a null `score` ranks lowest. Pairs are never materialized: the positives
    at each score are multiplied by the cumulative count of negatives below them. `auc` is null
    if either class is missing.
    """
    positives = col("n_positive")
    negatives = col("n_negative")
    ranked = annotate_groups(
        class_counts(scored, by), by, ["score"], upto=running_sum(negatives)
    )
    u_statistic = F.sum(positives * (col("upto") - negatives / 2))
    return ranked.groupBy(*by).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )


def top1_hit(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_candidates` and `hit` per wave.

    `hit` is the probability that the top-scored candidate is the true next action. Tied
    candidates share the credit. Breaking ties by position would always pick the true next
    action, since it is the first candidate.
    """
    keys = list(dict.fromkeys([*by, *WAVE_KEY]))
    n_tied = col("n_positive") + col("n_negative")
    hit = max_by(col("n_positive") / n_tied, coalesce("score", lit(float("-inf"))))
    per_wave = class_counts(scored, keys).groupBy(*keys)
    return per_wave.agg(F.sum(n_tied).alias("n_candidates"), hit.alias("hit"))


def top1_accuracy(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average the per-wave `hit` from `top1_hit`, with `chance` as the random-guess baseline."""
    return hits.groupBy(*by).agg(
        count("*").alias("n_waves"),
        F.sum("n_candidates").alias("n_candidates"),
        avg(1 / col("n_candidates")).alias("chance"),
        avg("hit").alias("wave_accuracy"),
    )


def mean_abs_error(label: Column, prediction: Column) -> Column:
    """Return a mean absolute error aggregate that ignores rows where either value is null."""
    return avg(F.abs(label - prediction))
