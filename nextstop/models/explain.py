"""Decompose a classifier's log odds into the Shapley (SHAP) values of its inputs.

An omitted input is marginalized by averaging the branches of its splits, weighted by training row
count (Lundberg et al., "Consistent Individualized Feature Attribution for Tree Ensembles", 2018).
A leaf's weight is then a product with one factor per input on its path: an indicator of whether the
row satisfies that input's condition or, if the input is omitted, the fraction of training rows that
do. The Shapley values of a product are integrals of a polynomial (Owen, 1972), which Gauss-Legendre
quadrature computes exactly with a few points.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    inline,
    isnull,
    lit,
    struct,
)

from nextstop.functions.actions import quoted
from nextstop.models.ensemble import Ensemble
from nextstop.models.inputs import VECTOR_COL
from nextstop.models.trees import Tree
from nextstop.operators.ranking import best_per_wave, prefer_highest
from nextstop.schemas import CANDIDATE_KEY, DAY_WAVE_KEY

# Rows explained per chunk. Limits memory use, as a tree needs a few thousand values per row.
ROWS_AT_ONCE = 2048


class LeafPaths(NamedTuple):
    """A tree's root-to-leaf paths, with one row per leaf and one column per input on its path.

    A data row satisfies a condition if its input at index `input_no` is in (`low`, `high`]; `share`
    is the fraction of training rows that do. Shorter paths are padded with always-true conditions.
    """

    value: np.ndarray
    input_no: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, tree: Tree) -> LeafPaths:
        always_true = (-np.inf, np.inf, 1.0)

        def iter_leaf_paths(
            node_index: int, path: dict
        ) -> Iterator[tuple[float, list]]:
            node = tree.nodes[node_index]
            if node.left < 0:
                yield node.value, [
                    (input_no, *condition) for input_no, condition in path.items()
                ]
                return
            low, high, share = path.get(node.input_no, always_true)
            child_bounds = (low, min(high, node.threshold)), (
                max(low, node.threshold),
                high,
            )
            for child, bounds in zip((node.left, node.right), child_bounds):
                condition = *bounds, share * tree.nodes[child].n_rows / node.n_rows
                yield from iter_leaf_paths(child, {**path, node.input_no: condition})

        values, paths = zip(*iter_leaf_paths(0, {}))
        width = max(1, *map(len, paths))
        padded = np.array(
            [path + [(0, *always_true)] * (width - len(path)) for path in paths]
        )
        input_no, low, high, share = padded.transpose(2, 0, 1)
        return cls(np.array(values), input_no.astype(int), low, high, share)

    @property
    def mean(self) -> float:
        """The tree's expected value, with every input marginalized out."""
        return float(self.value @ self.share.prod(axis=1))

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return the Shapley value of each input for each row.

        A leaf's contribution depends only on which of its conditions a row satisfies, so it is
        computed once per distinct (leaf, condition bitmask) pair.
        """
        n_leaves, width = self.share.shape
        path_inputs = inputs[:, self.input_no]
        row_masks = ((self.low < path_inputs) & (path_inputs <= self.high)) @ (
            1 << np.arange(width)
        )
        keys = row_masks + (np.arange(n_leaves) << width)
        is_present = np.bincount(keys.ravel(), minlength=n_leaves << width) > 0
        leaf_indices, masks = np.divmod(np.flatnonzero(is_present), 1 << width)

        points, weights = np.polynomial.legendre.leggauss((width + 1) // 2)
        deltas = (masks[:, None] >> np.arange(width) & 1) - self.share[leaf_indices]
        factors = self.share[leaf_indices] + (points[:, None, None] + 1) / 2 * deltas
        integrals = np.tensordot(
            weights / 2, factors.prod(axis=2, keepdims=True) / factors, 1
        )
        shap_by_key = np.zeros((len(leaf_indices), inputs.shape[1]))
        scatter_indices = (
            np.arange(len(leaf_indices))[:, None],
            self.input_no[leaf_indices],
        )
        np.add.at(
            shap_by_key,
            scatter_indices,
            self.value[leaf_indices, None] * deltas * integrals,
        )
        return sum(
            shap_by_key[key_indices]
            for key_indices in (np.cumsum(is_present) - 1)[keys.T]
        )


def with_contributions(model: Ensemble, rows: DataFrame) -> DataFrame:
    """Add `baseline` and the per-input `contributions`, which together sum to the log odds."""
    if not model.task.is_classifier or len(model.boosters) != 1:
        raise ValueError(
            "only the log odds of a single classifier are a sum over its trees"
        )
    tree_paths = [LeafPaths.of(tree) for tree in model.boosters[0].trees]
    n_inputs = len(model.task.input_names)

    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                inputs = (
                    batch.slice(start, ROWS_AT_ONCE)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, n_inputs)
                )
                shap_values = 2 * sum(
                    paths.contributions(inputs) for paths in tree_paths
                )
                offsets = np.arange(len(inputs) + 1, dtype=np.int32) * n_inputs
                yield pa.ListArray.from_arrays(offsets, shap_values.ravel())

    columns = {
        "baseline": lit(2 * sum(paths.mean for paths in tree_paths)),
        "contributions": arrow_udf(explain, "array<double>")(
            vector_to_array(col(VECTOR_COL))
        ),
    }
    return model.with_vector(rows).withColumns(columns).drop(VECTOR_COL)


def explain_with_saved_model(
    spark: SparkSession, path: str, features: DataFrame
) -> DataFrame:
    """Return each input's log-odds contribution to a saved model's top-scoring row per wave."""
    model = Ensemble.load(spark, path)
    task = model.task
    selected_columns = dict.fromkeys(map(quoted, [*CANDIDATE_KEY, *task.features]))
    scored_df = model.predict(features).select(
        *selected_columns, col("prediction").alias("score")
    )
    explained_df = with_contributions(
        model, best_per_wave(scored_df, prefer_highest(col("score")))
    )

    source_columns = [*[(name, name) for name in task.features], *task.differences]
    contribution_structs = [
        struct(
            lit(name).alias("feature"),
            (isnull(quoted(left)) | isnull(quoted(right))).alias("is_missing"),
            get("contributions", i).alias("contribution"),
        )
        for i, (name, (left, right)) in enumerate(zip(task.input_names, source_columns))
    ]
    shared_columns = [*DAY_WAVE_KEY, "line_id", "score", "baseline"]
    return explained_df.select(
        *shared_columns, inline(array(*contribution_structs))
    ).select(
        *DAY_WAVE_KEY,
        "feature",
        "line_id",
        "score",
        "is_missing",
        "baseline",
        "contribution",
    )
