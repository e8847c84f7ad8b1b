"""An MLlib gradient-boosted model that can be evaluated, truncated and extended at any round.

MLlib can output each row's leaf index in every tree. A cumulative sum of the leaf values gives the
margin after every boosting round in one pass, which validation uses to pick the best round.

Only MLlib's Java API can build a model from trees, so this module requires a classic session. It
also works on the Java model directly: creating a PySpark wrapper takes as long as training a tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr

from nextstop.functions.arrays import array_literal
from nextstop.models.inputs import VECTOR_COL
from nextstop.models.settings import Task
from nextstop.models.trees import (
    REGRESSOR_CLASS,
    TREE_CLASS,
    Tree,
    as_stored,
    margins_to_probabilities,
    read_trees,
    write_trees,
)
from nextstop.sources.filesystem import Location
from nextstop.sources.scratch import create_scratch_folder, scratch_scope

# MLlib's output columns. Spark prunes the unused ones.
OUTPUTS = ("_leaves", "_prediction", "_margins", "_probabilities")
LEAVES, PREDICTION, MARGINS, PROBABILITIES = OUTPUTS

LEAF_VALUES_COL = "_leaf_values"

# MLlib scores row by row. Above this many trees, vectorized scoring is worth the transfer to NumPy.
MAX_ROW_WISE_TREES = 16


class Booster:
    """A fitted model and the task it was trained for. Input rows must contain `VECTOR_COL`.

    The margin is the weighted sum of the tree outputs: the prediction for a regressor, or half the
    log odds for a classifier.
    """

    def __init__(self, task: Task, java_model: Any) -> None:
        self.task, self.java_model = task, java_model

    @classmethod
    def of(cls, task: Task, java_model: Any) -> Booster:
        """Wrap a new Java model, configuring it to read `VECTOR_COL` and write `OUTPUTS`."""
        java_model.setFeaturesCol(VECTOR_COL).setLeafCol(LEAVES).setPredictionCol(
            PREDICTION
        )
        if task.is_classifier:
            java_model.setRawPredictionCol(MARGINS).setProbabilityCol(PROBABILITIES)
        return cls(task, java_model)

    @staticmethod
    def from_trees(
        spark: SparkSession, task: Task, trees: Sequence[Tree], weights: Sequence[float]
    ) -> Booster:
        """Build a booster from trees whose values are already scaled by `weights`."""
        return _InMemoryBooster(spark, task, trees, weights)

    @classmethod
    def load(cls, path: str, task: Task) -> Booster:
        """Load a saved model eagerly, so its directory can be deleted afterwards."""
        booster = cls(task, _model_class(task).load(path))
        booster.trees = booster._trees_at(path)
        return booster

    def save(self, path: str) -> None:
        self.java_model.save(path)

    @cached_property
    def model(self) -> GBTClassificationModel | GBTRegressionModel:
        """A copy of this booster as a PySpark model."""
        wrapper_class = (
            GBTClassificationModel if self.task.is_classifier else GBTRegressionModel
        )
        return wrapper_class._from_java(self.cut(self.n_rounds).java_model)

    @cached_property
    def n_rounds(self) -> int:
        return self.java_model.getNumTrees()

    def cut(self, n_rounds: int) -> Booster:
        """Return a booster truncated to the first `n_rounds` trees."""
        return self._part(self.task, slice(n_rounds))

    def rounds_after(self, n_prior_rounds: int, last_round: int) -> Booster:
        """Return a regressor for the margin added after `n_prior_rounds`, up to `last_round`."""
        return self._part(
            replace(self.task, is_classifier=False), slice(n_prior_rounds, last_round)
        )

    def extended(self, ensemble: Any, weight: float, n_skipped: int = 0) -> Booster:
        """Return a booster with a Java `ensemble`'s trees appended, except the first `n_skipped`."""
        base_model = self.java_model
        new_trees = list(ensemble.trees())[n_skipped:]
        trees = _append_java_array(base_model.trees(), TREE_CLASS, new_trees)
        weights = _append_java_array(
            base_model.treeWeights(), "double", [float(weight)] * len(new_trees)
        )
        return _build_booster(self.task, base_model.uid(), trees, weights)

    @cached_property
    @scratch_scope()
    def trees(self) -> list[Tree]:
        path = f"{create_scratch_folder(SparkSession.active(), 'trees')}/model"
        self.save(path)
        return self._trees_at(path)

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each input feature."""
        counts = Counter(
            feature for tree in self.trees for feature in tree.split_features
        )
        return {name: counts[i] for i, name in enumerate(self.task.input_names)}

    def prepare(self) -> Any:
        """Initialize the UDF or Java model that `with_prediction` uses."""
        return self.by_columns or self.java_model

    def with_prediction(
        self, rows: DataFrame, name: str, bins: Column | None = None
    ) -> DataFrame:
        """Add the predicted probability or value as column `name`.

        Passing the values of `VECTOR_COL` as the array `bins` lets vectorized scoring skip building
        MLlib vectors.
        """
        if self.by_columns is None:
            return self.with_mllib_prediction(rows, name)
        if bins is None:
            bins = vector_to_array(col(VECTOR_COL), "float32")
        return rows.withColumn(name, self.by_columns(bins))

    @cached_property
    def by_columns(self) -> Callable[[Column], Column] | None:
        """A vectorized UDF that scores an array of bin indices, or None if there are few trees."""
        if self.n_rounds <= MAX_ROW_WISE_TREES:
            return None
        trees = self.trees
        is_classifier = self.task.is_classifier
        n_inputs = len(self.task.input_names)

        def predict(vectors: pa.Array) -> pa.Array:
            matrix = vectors.flatten().to_numpy().reshape(-1, n_inputs)
            bins = matrix.T.astype(
                np.min_scalar_type(int(matrix.max(initial=0))), order="C"
            )
            margins = sum(tree.values(bins) for tree in trees)
            return pa.array(
                margins_to_probabilities(margins) if is_classifier else margins
            )

        return arrow_udf(predict, "double")

    def with_mllib_prediction(self, rows: DataFrame, name: str) -> DataFrame:
        """Like `with_prediction`, but score in the JVM, which needs no preparation."""
        if self.task.is_classifier:
            prediction = vector_to_array(col(PROBABILITIES))[1]
        else:
            prediction = col(PREDICTION)
        return self._transform(rows).withColumn(name, prediction).drop(*OUTPUTS)

    def with_staged_margins(
        self, rows: DataFrame, name: str, start: Column
    ) -> DataFrame:
        """Add an array of the cumulative margins after 0, 1, 2, ... trees, starting at `start`."""
        leaf_lookup = array_literal(
            [tree.leaf_values for tree in self.trees], "array<array<double>>"
        )
        leaves_df = self._transform(
            rows.withColumns({LEAF_VALUES_COL: leaf_lookup, name: array(start)})
        )
        leaves_df = leaves_df.withColumn(LEAVES, vector_to_array(col(LEAVES)))
        values_sql = (
            f"zip_with({LEAF_VALUES_COL}, {LEAVES}, (tree, no) -> tree[int(no)])"
        )
        cumsum_sql = "(sums, value) -> array_append(sums, element_at(sums, -1) + value)"
        staged_df = leaves_df.withColumn(
            name, expr(f"aggregate({values_sql}, {name}, {cumsum_sql})")
        )
        return staged_df.drop(LEAF_VALUES_COL, *OUTPUTS)

    def _trees_at(self, path: str) -> list[Tree]:
        return read_trees(
            SparkSession.active(), path, list(self.java_model.treeWeights())
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return DataFrame(self.java_model.transform(rows._jdf), rows.sparkSession)

    def _part(self, task: Task, rounds: slice) -> Booster:
        base_model = self.java_model
        return _build_booster(
            task,
            base_model.uid(),
            base_model.trees()[rounds],
            base_model.treeWeights()[rounds],
        )


class _InMemoryBooster(Booster):
    """A booster of in-memory trees. The MLlib model is built lazily, for saving or JVM scoring."""

    def __init__(
        self,
        spark: SparkSession,
        task: Task,
        trees: Sequence[Tree],
        weights: Sequence[float],
    ) -> None:
        self.task, self.n_rounds = task, len(trees)
        self._spark = spark
        self._grown = list(trees)
        self._weights = list(weights)

    @cached_property
    @scratch_scope()
    def java_model(self) -> Any:
        folder = Location(self._spark, create_scratch_folder(self._spark, "trees"))
        write_trees(folder, self._grown, self._weights, len(self.task.input_names))
        loaded_model = _java_class(REGRESSOR_CLASS).load(folder.path)
        return _build_booster(
            self.task,
            loaded_model.uid(),
            loaded_model.trees(),
            loaded_model.treeWeights(),
        ).java_model

    @cached_property
    def trees(self) -> list[Tree]:
        return list(map(as_stored, self._grown, self._weights))

    def _part(self, task: Task, rounds: slice) -> Booster:
        return _InMemoryBooster(
            self._spark, task, self._grown[rounds], self._weights[rounds]
        )


class Learner:
    """An MLlib estimator that is configured once and fits Java models on `VECTOR_COL`."""

    def __init__(self, estimator: JavaEstimator) -> None:
        # Keep a reference to the wrapper: the Java object is released along with it.
        self._wrapper = estimator.setFeaturesCol(VECTOR_COL)
        self._estimator = self._wrapper._to_java()

    def fit(self, rows: DataFrame, seed: int) -> Any:
        return self._estimator.setSeed(seed).fit(rows._jdf)


def _model_class(task: Task) -> Any:
    if task.is_classifier:
        return _java_class("org.apache.spark.ml.classification.GBTClassificationModel")
    return _java_class(REGRESSOR_CLASS)


def _java_class(name: str) -> Any:
    return getattr(SparkContext._jvm, name)


def _append_java_array(java_array: Any, element_class: str, elements: list) -> Any:
    gateway = SparkContext._gateway
    size = len(java_array)
    extended_array = gateway.new_array(_java_class(element_class), size + len(elements))
    _java_class("java.lang.System").arraycopy(java_array, 0, extended_array, 0, size)
    for i, element in enumerate(elements, size):
        extended_array[i] = element
    return extended_array


def _build_booster(task: Task, uid: str, java_trees: Any, java_weights: Any) -> Booster:
    return Booster.of(task, _model_class(task)(uid, java_trees, java_weights))
