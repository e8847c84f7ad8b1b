"""Feature bin edges, fitted once per training set and shared by every model trained on it.

By default, MLlib resamples split points for each fit, and the result depends on partitioning. With
pre-binned features it splits between the bins instead. All folds therefore use the same split
points, training can be resumed on them, and they do not depend on the number of cores.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    nanvl,
    posexplode,
    row_number,
    when,
    xxhash64,
)

# Approximate number of rows sampled to compute the quantile edges.
EDGE_SAMPLE_ROWS = 200_000

_MIN_FLOAT = -sys.float_info.max


@dataclass(frozen=True)
class FeatureBins:
    """The lower edges of each feature's bins. Missing values get a separate, lowest bin."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        n_rows: int,
        features: Mapping[str, Column],
        sample_key: Column,
        max_bins: int,
    ) -> FeatureBins:
        """Fit one bin per value for low-cardinality features, and equal-frequency bins otherwise.

        `sample_key` is a pseudorandom number that depends only on the row. It determines the
        sample, whose quantiles are exact, so the edges do not depend on partitioning or row order.
        """
        values = array(*features.values())
        is_sampled = (
            xxhash64(sample_key, values) % math.ceil(n_rows / EDGE_SAMPLE_ROWS) == 0
        )
        sample_df = rows.filter(is_sampled).select(
            posexplode(values).alias("input_no", "value")
        )
        value_counts = (
            sample_df.filter(F.abs("value") < -_MIN_FLOAT)
            .groupBy("input_no", "value")
            .count()
        )

        feature_window = Window.partitionBy("input_no")
        ordered_window = feature_window.orderBy("value")
        n_bins = max_bins - 1
        mid_rank = F.sum("count").over(ordered_window) - col("count") / 2
        quantile_bin = floor(mid_rank * n_bins / F.sum("count").over(feature_window))
        distinct_value_bin = when(
            count("*").over(feature_window) <= n_bins, row_number().over(ordered_window)
        )
        binned_df = value_counts.withColumn(
            "bin_no", distinct_value_bin.otherwise(quantile_bin)
        )
        edges: list[list[float]] = [[] for _ in features]
        for feature_idx, _, lower_edge in sorted(
            binned_df.groupBy("input_no", "bin_no").min("value").collect()
        ):
            edges[feature_idx].append(lower_edge)
        return cls(dict(zip(features, edges)))

    def columns(self, names: Sequence[str] | None = None) -> list[str]:
        """Return the bin index column names for the given features, or for all by default."""
        all_names = list(self.edges)
        return [
            f"_bin_{all_names.index(name)}"
            for name in (all_names if names is None else names)
        ]

    def starts(self, name: str) -> list[float]:
        """Return the lower bound of each of a feature's bins. The first is for missing values."""
        return [-math.inf, _MIN_FLOAT, *self.edges[name][1:]]

    def with_bins(self, rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        """Add a bin index column per feature. Out-of-range values go into the outermost bins."""
        bin_cols = self.columns(list(features))
        neg_inf = lit(-math.inf)
        filled_cols = {
            f"{column}_value": coalesce(nanvl(value, neg_inf), neg_inf)
            for column, value in zip(bin_cols, features.values())
        }
        splits = [[*self.starts(name), math.inf] for name in features]
        bucketizer = _with_splits(
            Bucketizer(inputCols=list(filled_cols), outputCols=bin_cols), splits
        )
        binned_df = bucketizer.transform(rows.withColumns(filled_cols)).drop(
            *filled_cols
        )
        # Bin indices start at 1 because MLlib only estimates the frequency of zero values.
        return binned_df.withColumns(
            {column: expr(f"int({column}) + 1") for column in bin_cols}
        )

    def numbers(self, names: Sequence[str]) -> Column:
        """Return an array column of the bin indices added by `with_bins`."""
        return expr(f"array({', '.join(self.columns(names))})")

    def vector(self, names: Sequence[str]) -> Column:
        """Return a feature vector column of the bin indices added by `with_bins`."""
        cast_exprs = ", ".join(f"double({column})" for column in self.columns(names))
        return array_to_vector(expr(f"array({cast_exprs})"))

    def n_numbers(self, max_bins: int) -> int:
        """Return an exclusive upper bound on the bin indices."""
        return 1 + max(max_bins, *[len(edges) + 1 for edges in self.edges.values()])

    def n_combinations(self, names: Sequence[str]) -> int:
        """Return the number of distinct vectors that the given features can produce."""
        return math.prod(len(self.edges[name]) + 2 for name in names)


def _with_splits(
    bucketizer: Bucketizer, splits: Sequence[Sequence[float]]
) -> Bucketizer:
    """Set the splits from one JSON string to avoid thousands of per-value Py4J calls to the JVM."""
    inf_literals = {-math.inf: "-Inf", math.inf: "Inf"}
    splits_json = json.dumps(
        [
            [inf_literals.get(split, float(split)) for split in col_splits]
            for col_splits in splits
        ]
    )
    java_bucketizer = bucketizer._java_obj
    java_bucketizer.setSplitsArray(
        java_bucketizer.splitsArray().jsonDecode(splits_json)
    )
    return bucketizer
