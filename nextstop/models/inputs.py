"""Encode and bin feature columns into numeric inputs for tree models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from nextstop.functions.actions import quoted
from nextstop.models.bins import FeatureBins
from nextstop.models.settings import Boosting, Task
from nextstop.operators.encoding import Vocabulary, text_columns
from nextstop.operators.folds import shuffle_key, assign_wave_folds
from nextstop.operators.joins import lookup_join
from nextstop.schemas import CANDIDATE_KEY, WAVE_KEY
from nextstop.session import run_concurrently
from nextstop.sources.scratch import scratch_table

VECTOR_COL = "_inputs"

# Each tree level runs a job over all training partitions, so small datasets use few partitions.
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 2_000_000

# Columns that identify a training row. Any that the input lacks are skipped.
KEY_COLUMNS = ("id", *CANDIDATE_KEY, "fold")


def numeric_name(feature: str) -> str:
    return f"x_{feature}"


def fit_vocabulary(rows: DataFrame, task: Task) -> Vocabulary:
    return Vocabulary.fit(rows, text_columns(rows, task.features))


def with_numeric_features(
    rows: DataFrame, features: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Add a nullable numeric column for each feature, named by `numeric_name`."""
    missing_cols = [name for name in features if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"the input lacks the feature columns {missing_cols}")
    text_cols = text_columns(rows, features)
    cast_exprs = [
        f"CAST(`{name}` AS {'string' if name in text_cols else 'double'}) AS `{numeric_name(name)}`"
        for name in features
    ]
    rows = rows.selectExpr("*", *cast_exprs)
    for name in text_cols:
        rows = vocabulary.encode_column(rows, numeric_name(name), name)
    return rows


def input_expressions(task: Task) -> dict[str, Column]:
    """Map the task's input names to expressions over the output of `with_numeric_features`."""
    feature_exprs = {
        name: f"double({quoted(numeric_name(name))})" for name in task.features
    }
    diff_exprs = [
        f"{feature_exprs[left]} - {feature_exprs[right]}"
        for left, right in task.differences
    ]
    return dict(
        zip(task.input_names, map(expr, [*feature_exprs.values(), *diff_exprs]))
    )


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    parallelism = min(
        math.ceil(n_rows / MIN_PARTITION_ROWS), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS))


@dataclass(frozen=True)
class TrainingSet:
    """Keys, label and bin indices, shuffled and stored partitioned by fold for reuse across fits."""

    rows: DataFrame
    vocabulary: Vocabulary
    bins: FeatureBins

    @classmethod
    def whole(
        cls, labelled_df: DataFrame, task: Task, boosting: Boosting
    ) -> TrainingSet:
        """Build a training set for a single fit. The vocabulary covers only the labelled rows."""
        vocabulary, n_rows = run_concurrently(
            labelled_df.sparkSession,
            lambda: fit_vocabulary(labelled_df, task),
            labelled_df.count,
        )
        return cls._prepare(labelled_df, n_rows, vocabulary, task, boosting)

    @classmethod
    def folded(
        cls,
        rows: DataFrame,
        is_labelled: Column,
        task: Task,
        boosting: Boosting,
        folds: DataFrame | None = None,
        vocabulary: Vocabulary | None = None,
        keep: Sequence[str] = (),
    ) -> TrainingSet:
        """Build a cross-validation training set from the labelled rows, with a `fold` per wave.

        `rows` must be materialized. By default, waves are assigned evenly to folds and the
        vocabulary is fitted on all `rows`. `keep` lists additional columns to store.
        """
        labelled_df = rows.filter(is_labelled)
        fitted_vocabulary, folds_df, n_rows = run_concurrently(
            rows.sparkSession,
            lambda: vocabulary or fit_vocabulary(rows, task),
            lambda: (
                assign_wave_folds(labelled_df, boosting.n_folds)
                if folds is None
                else folds
            ),
            labelled_df.count,
        )
        return cls._prepare(
            labelled_df, n_rows, fitted_vocabulary, task, boosting, folds_df, keep
        )

    def vectors(self, task: Task) -> DataFrame:
        """Replace the bin columns with `VECTOR_COL`, for a task using some or all of the inputs."""
        vector = self.bins.vector(task.input_names)
        return self.rows.withColumn(VECTOR_COL, vector).drop(*self.bins.columns())

    @classmethod
    def _prepare(
        cls,
        rows: DataFrame,
        n_rows: int,
        vocabulary: Vocabulary,
        task: Task,
        boosting: Boosting,
        folds: DataFrame | None = None,
        keep: Sequence[str] = (),
    ) -> TrainingSet:
        if not n_rows:
            raise ValueError(f"there are no labelled rows to learn {task.label} from")
        shuffle_col = shuffle_key(boosting.seed)
        input_exprs = input_expressions(task)
        numeric_df = with_numeric_features(rows, task.features, vocabulary)
        bins = FeatureBins.fit(
            numeric_df, n_rows, input_exprs, shuffle_col, boosting.max_bins
        )
        binned_df = bins.with_bins(numeric_df, input_exprs)
        if folds is not None:
            binned_df = lookup_join(
                binned_df, folds.select(*WAVE_KEY, "fold"), WAVE_KEY
            )
        key_cols = [name for name in KEY_COLUMNS if name in binned_df.columns]
        partition_cols = [name for name in key_cols if name == "fold"]
        shuffled_df = (
            binned_df.select(*key_cols, *keep, task.label, *bins.columns())
            .repartition(choose_num_partitions(rows.sparkSession, n_rows), shuffle_col)
            .sortWithinPartitions(*partition_cols, shuffle_col, *bins.columns())
        )
        return cls(
            scratch_table(shuffled_df, "training", partition_cols), vocabulary, bins
        )
