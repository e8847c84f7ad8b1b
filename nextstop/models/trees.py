"""Fitted decision trees, and their conversion to and from a saved MLlib model's node table."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from nextstop.session import create_local_df
from nextstop.sources.filesystem import Location

TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
REGRESSOR_CLASS = "org.apache.spark.ml.regression.GBTRegressionModel"

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class Node(NamedTuple):
    """A tree node with its training row count and its `value`, scaled by the tree's weight.

    Rows whose input at index `input_no` is at most `threshold` go `left`. `gain` is the split's
    variance reduction. For a leaf, `left`, `right` and `gain` are all -1.
    """

    value: float
    n_rows: float
    left: int
    right: int
    input_no: int
    threshold: float | None
    gain: float = -1.0


class Tree(NamedTuple):
    """A list of nodes, parents before children. `read_trees` orders the leaves left to right."""

    nodes: list[Node]

    @classmethod
    def of(cls, nodes: Sequence[tuple]) -> Tree:
        return cls([Node(*node) for node in nodes])

    @property
    def leaf_values(self) -> list[float]:
        return [node.value for node in self.nodes if node.left < 0]

    @property
    def split_features(self) -> list[int]:
        return [node.input_no for node in self.nodes if node.left >= 0]

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's margin, given bin indices per input."""
        node_ids = np.arange(len(self.nodes), dtype=np.min_scalar_type(len(self.nodes)))
        return np.array([node.value for node in self.nodes]).take(
            self.leaf_marks(bins, node_ids)
        )

    def leaf_marks(self, bins: np.ndarray, node_codes: np.ndarray) -> np.ndarray:
        """Return the code of each row's leaf, given one integer per node in `node_codes`."""
        return np.broadcast_to(self._marks_below(0, bins, node_codes), bins.shape[1])

    def _marks_below(
        self, node_id: int, bins: np.ndarray, node_codes: np.ndarray
    ) -> np.ndarray:
        # Comparing whole byte columns at every split is faster than traversing the tree per row.
        node = self.nodes[node_id]
        if node.left < 0:
            return node_codes[node_id]
        left = self._marks_below(node.left, bins, node_codes)
        right = self._marks_below(node.right, bins, node_codes)
        goes_right = bins[node.input_no] > int(node.threshold)
        # Select in place, which is safe because the subtree results are only used here.
        right ^= left
        right *= goes_right.view(np.uint8)
        right ^= left
        return right


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert classifier margins (half the log-odds) to probabilities."""
    return 1 - 1 / (1 + np.exp(2 * margins))


def as_stored(tree: Tree, weight: float) -> Tree:
    """Return the tree as `read_trees` would load it, so saving a model does not change scores."""
    preorder, stack = [], [0]
    while stack:
        preorder.append(node_id := stack.pop())
        if tree.nodes[node_id].left >= 0:
            stack += tree.nodes[node_id].right, tree.nodes[node_id].left
    id_map = {-1: -1} | {node_id: new_id for new_id, node_id in enumerate(preorder)}
    return Tree.of(
        [
            (weight * (value / weight), n_rows, id_map[left], id_map[right], *split)
            for value, n_rows, left, right, *split in (
                tree.nodes[node_id] for node_id in preorder
            )
        ]
    )


def read_trees(
    spark: SparkSession, model_path: str, weights: Sequence[float]
) -> list[Tree]:
    """Collect a saved model's trees and apply `weights`. The hyperparameters bound their size."""
    model_df = spark.read.schema(_NODE_SCHEMA).parquet(f"{model_path}/data")
    nodes_df = model_df.select("treeID", "nodeData.*").selectExpr(
        "treeID",
        "id",
        "prediction",
        "impurityStats[0]",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
        "gain",
    )
    trees = [Tree([]) for _ in weights]
    for tree_id, _, value, *node_fields in sorted(nodes_df.collect()):
        trees[tree_id].nodes.append(Node(weights[tree_id] * value, *node_fields))
    return trees


def write_trees(
    model_dir: Location, trees: Sequence[Tree], weights: Sequence[float], n_inputs: int
) -> None:
    """Save the weighted trees as an MLlib GBT regressor. Variances are written as NaN."""
    spark = model_dir.spark

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        base_fields = {
            "uid": "boosted_trees",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {"class": class_name, **base_fields, **params, **extra_fields}
        )

    def serialize_node(weight: float, node_id: int, node: Node) -> tuple:
        mean = node.value / weight
        statistics = (
            math.nan,
            [node.n_rows, node.n_rows * mean, math.nan],
            int(node.n_rows),
        )
        split = node.input_no, [node.threshold] if node.left >= 0 else [], -1
        return node_id, mean, *statistics, node.gain, node.left, node.right, split

    node_rows = [
        (tree_id, serialize_node(weights[tree_id], *indexed_node))
        for tree_id, tree in enumerate(trees)
        for indexed_node in enumerate(tree.nodes)
    ]
    create_local_df(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir.path}/data"
    )
    tree_metadata = [
        (tree_id, build_metadata(TREE_CLASS), weight)
        for tree_id, weight in enumerate(weights)
    ]
    tree_metadata_df = create_local_df(
        spark, tree_metadata, "_1 int, _2 string, _3 double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{model_dir.path}/treesMetadata")
    model_metadata = build_metadata(
        REGRESSOR_CLASS, numFeatures=n_inputs, numTrees=len(trees)
    )
    (model_dir / "metadata" / "part-00000").create_text(model_metadata)
