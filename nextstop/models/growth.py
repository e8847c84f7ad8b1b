"""A boosted fit that can be continued, so that no tree is grown twice or in vain.

MLlib's boosting takes no model to start from. It grows the first rounds. Later ones are fitted, by
MLlib too, on the residuals that the rounds so far leave, with the bins, settings and seeds that
boosting would have used. Unless rows are subsampled, the result is the model of an uninterrupted
fit.

A regressor on few inputs, such as the time model, continues a block of rounds at a time. Any other
model does so tree by tree, which takes about twice as long a round.

MLlib spends a shuffle on every level of a tree and handles the rows one by one. A fit of many rows
or many rounds therefore gets its trees from `histograms`, by the same rules and seeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    var_pop,
    when,
)

from nextstop.models.boosting import Booster, Learner
from nextstop.models.histograms import Rules, boost
from nextstop.models.inputs import (
    MAX_PARTITION_ROWS,
    VECTOR_COL,
    TrainingSet,
    choose_num_partitions,
)
from nextstop.models.packed import PackedRows, needs_multiple_partitions
from nextstop.models.settings import Boosting, Task
from nextstop.models.trees import Tree
from nextstop.sources.scratch import ScratchSlot, materialize, scratch_scope

MARGIN_COL = "margin"

# Beyond either limit, a fit works on packed rows.
MAX_UNPACKED_ROWS = 10_000
MAX_UNPACKED_ROUNDS = 100

# With more patience than this, a fit with the budget for so many rounds is packed from the first.
MAX_UNPACKED_PATIENCE = 25

# Margins are stored again once they lack this many trees.
TREES_PER_STORE = 10

# MLlib looks for an input's values among the square of this many rows. That is twenty times the
# sample behind the bins, so it meets them all.
MLLIB_MAX_BINS = 2048

# A block of rounds is fitted on copies of the cells, if that makes no more rows than this.
MAX_COPIED_CELLS = 150_000

# The negative slopes of MLlib's log loss and squared error.
CLASSIFIER_RESIDUAL = "4 * (2 * label - 1) / (1 + exp(2 * (2 * label - 1) * margin))"
REGRESSOR_RESIDUAL = "2 * (label - margin)"


class MarginTracker:
    """Rows that follow a growing model. Each tree is applied to them only a few times."""

    def __init__(self, vectors: DataFrame) -> None:
        self._stored = vectors.withColumn(MARGIN_COL, lit(0.0))
        self._n_rounds = 0
        self._slot = ScratchSlot()

    def after(self, booster: Booster, n_rounds: int) -> DataFrame:
        """The rows with their `MARGIN`, until the next call. `n_rounds` may never decrease."""
        if n_rounds == self._n_rounds:
            return self._stored
        recent = booster.rounds_after(self._n_rounds, n_rounds)
        rows = recent.with_mllib_prediction(self._stored, "step")
        rows = rows.withColumn(MARGIN_COL, expr(f"{MARGIN_COL} + step")).drop("step")
        if n_rounds - self._n_rounds < TREES_PER_STORE:
            return rows
        self._stored, self._n_rounds = (
            self._slot.replace(lambda: materialize(rows)),
            n_rounds,
        )
        return self._stored


class FitStats(NamedTuple):
    """The rows that a fit learns from, their label's variance, and the rows that it holds out."""

    n_rows: int
    variance: float | None
    n_held_out: int


def compute_fit_stats(
    training: TrainingSet, task: Task, held_out: Iterable[int | None]
) -> list[FitStats]:
    """For the fits that each leave out one of these folds, or none, from one pass over the rows."""
    label = col(task.label).cast("double")
    sizes = []
    for fold in held_out:
        learns = lit(True) if fold is None else col("fold") != fold
        variance = var_pop(when(learns, label))
        sizes.append(struct(count_if(learns), variance, count_if(~learns)))
    return [FitStats(*size) for size in training.rows.agg(*sizes).first()]


class BoostingTrainer:
    """A fit on all folds but `held_out`: by log loss for a classifier, else by squared error.

    Its working copies of the rows last as long as the scratch scope in which it is grown.
    """

    def __init__(
        self,
        training: TrainingSet,
        task: Task,
        boosting: Boosting,
        held_out: int | None = None,
        size: FitStats | None = None,
    ) -> None:
        self.task, self.boosting = task, boosting
        self.booster: Booster | None = None
        rows = training.rows.withColumn("label", col(task.label).cast("double"))
        if held_out is not None:
            rows = rows.filter(col("fold") != held_out)
        n_rows, variance, self.n_held_out = (
            size or compute_fit_stats(training, task, [held_out])[0]
        )
        if not n_rows:
            raise ValueError(
                f"validating {task.label} takes labelled waves in two folds"
            )
        self.n_rows = n_rows
        self._settings = _tree_params(boosting, n_rows, variance)
        self._columns = training.bins.columns(task.input_names)
        self._n_fits = 1 if held_out is None else boosting.n_folds
        self.rules = Rules(
            is_classifier=task.is_classifier,
            n_inputs=len(task.input_names),
            n_bins=training.bins.n_numbers(boosting.max_bins),
            depth=boosting.depth,
            min_leaf_rows=boosting.min_leaf_rows,
            min_gain=boosting.min_split_gain * variance,
            feature_fraction=boosting.feature_fraction,
            learning_rate=boosting.learning_rate,
            seed=boosting.seed,
        )

        n_cells = training.bins.n_combinations(task.input_names)
        self._n_copies = max(
            1, min(1 << boosting.depth, n_rows // boosting.min_leaf_rows)
        )
        self._copy_offset = 10 * math.sqrt(variance)
        self._takes_blocks = (
            not task.is_classifier
            and n_cells * self._n_copies <= MAX_COPIED_CELLS
            and (1 - boosting.feature_fraction) * len(task.input_names) < 0.999
            and self._settings["minInfoGain"] > 0
            and boosting.row_fraction == 1
        )

        # Squared error sees only the count and mean label of a cell, the rows that share all their
        # bins. With few inputs, the trees are thus grown on a small table at any number of rows.
        self._has_cells = not task.is_classifier and n_cells <= MAX_PARTITION_ROWS
        if self._has_cells:
            cells = rows.groupBy(self._columns)
            rows = cells.agg(avg("label").alias("label"), count("*").alias("weight"))
            n_rows = min(n_rows, n_cells)
        self._rows, self._n_examples = rows, n_rows
        self._vector = training.bins.vector(task.input_names)
        self._trees: list[Tree] = []

    def is_packed(self, n_rounds: int) -> bool:
        """Whether rounds up to this one are grown on packed rows. Only MLlib subsamples rows."""
        if self.boosting.patience > MAX_UNPACKED_PATIENCE:
            n_rounds = max(n_rounds, self.boosting.max_rounds)
        is_large = self.n_rows > MAX_UNPACKED_ROWS or n_rounds > MAX_UNPACKED_ROUNDS
        return is_large and self.boosting.row_fraction == 1

    def can_share_rows(self) -> bool:
        """Whether each level of a tree takes a job over the training set's own rows."""
        return (
            self.is_packed(1)
            and not self._has_cells
            and needs_multiple_partitions(self.n_rows)
        )

    def pack(
        self, rows: DataFrame, n_rows: int, label: str, *weight: str
    ) -> PackedRows:
        """Rows of the training set, as this fit's trees read them."""
        rows = rows.select(*self._columns, col(label).alias("label"), *weight)
        return PackedRows(rows, n_rows, self._columns, self.rules.n_bins, self._n_fits)

    def own_rows(self) -> PackedRows | None:
        """The packed rows that `trees_to` learns from; None if it learns from cells."""
        return None if self._has_cells else self._packed

    def trees_to(self, n_rounds: int) -> list[Tree]:
        """`grow_to` on packed rows, without making an MLlib model of the trees yet."""
        earlier = self._trees or (self.booster.trees if self.booster else [])
        self._trees = boost(self._packed, self.rules, earlier, n_rounds)
        return self._trees

    def booster_of(self, trees: Sequence[Tree]) -> Booster:
        """The model of trees that were grown by this fit's `rules`."""
        weights = [1.0] + [float(self.boosting.learning_rate)] * (len(trees) - 1)
        return Booster.from_trees(self._rows.sparkSession, self.task, trees, weights)

    def grow_to(self, n_rounds: int) -> Booster:
        """Add trees until there are `n_rounds`."""
        if self.is_packed(n_rounds):
            self.booster = self.booster_of(self.trees_to(n_rounds))
        if self.booster is None:
            kind = GBTClassifier if self.task.is_classifier else GBTRegressor
            rate = self.boosting.learning_rate
            learner = Learner(kind(maxIter=n_rounds, stepSize=rate, **self._settings))
            self.booster = Booster.of(
                self.task, learner.fit(self._examples, self.boosting.seed)
            )
        while (n_lacking := n_rounds - self.booster.n_rounds) > 0:
            rows = self._margins.after(self.booster, self.booster.n_rounds)
            if self._takes_blocks:
                self.booster = self._with_block(self.booster, rows, n_lacking)
            else:
                self.booster = self._with_tree(self.booster, rows)
        return self.booster

    @scratch_scope()
    def _with_block(self, booster: Booster, cells: DataFrame, n_rounds: int) -> Booster:
        """Boost on the residuals. MLlib does not shrink its first tree, so that gets a decoy.

        The cells are copied once for each leaf that a tree can have. The copies' labels lie far
        apart, and a further input numbers them. The first tree spends all its splits on that input,
        leaves the residuals as they were, and is dropped. No later tree gains from the decoy. This
        needs every input to be on offer at every split.
        """
        copies = cells.selectExpr(
            "*", f"explode(sequence(1, {self._n_copies})) AS copy"
        )
        inputs = array_append(
            vector_to_array(col(VECTOR_COL)), col("copy").cast("double")
        )
        decoyed = copies.select(
            array_to_vector(inputs).alias(VECTOR_COL),
            expr(f"label - {MARGIN_COL} + copy * {self._copy_offset}D AS label"),
            expr(f"weight / {self._n_copies} AS weight"),
        )
        rate = self.boosting.learning_rate
        settings = {**self._settings, "featureSubsetStrategy": "all"}
        learner = Learner(GBTRegressor(maxIter=1 + n_rounds, stepSize=rate, **settings))
        block = learner.fit(materialize(decoyed), self.boosting.seed + booster.n_rounds)
        return booster.extended(block, rate, n_skipped=1)

    def _with_tree(self, booster: Booster, rows: DataFrame) -> Booster:
        residual = (
            CLASSIFIER_RESIDUAL if self.task.is_classifier else REGRESSOR_RESIDUAL
        )
        residuals = rows.selectExpr(VECTOR_COL, f"{residual} AS label", "weight")
        forest = self._tree_learner.fit(
            residuals, self.boosting.seed + booster.n_rounds
        )
        return booster.extended(forest, self.boosting.learning_rate)

    @cached_property
    def _packed(self) -> PackedRows:
        weight = ["weight"] if self._has_cells else []
        return self.pack(self._rows, self._n_examples, "label", *weight)

    @cached_property
    def _examples(self) -> DataFrame:
        rows = self._rows
        weight = col("weight") if self._has_cells else lit(1)
        examples = rows.select(
            self._vector.alias(VECTOR_COL), "label", weight.alias("weight")
        )
        return materialize(
            examples.coalesce(
                choose_num_partitions(rows.sparkSession, self._n_examples)
            )
        )

    @cached_property
    def _margins(self) -> MarginTracker:
        return MarginTracker(self._examples)

    @cached_property
    def _tree_learner(self) -> Learner:
        """Of MLlib's learners of single trees, only a forest can draw inputs for each split."""
        return Learner(
            RandomForestRegressor(numTrees=1, bootstrap=False, **self._settings)
        )


@scratch_scope()
def fit_booster(training: TrainingSet, task: Task, boosting: Boosting) -> Booster:
    """A model of all the rounds that the budget allows, from all the rows."""
    return BoostingTrainer(training, task, boosting).grow_to(boosting.max_rounds)


def _tree_params(boosting: Boosting, n_rows: int, variance: float) -> dict[str, Any]:
    leaf_share = (boosting.min_leaf_rows - 0.5) / n_rows
    can_split = leaf_share < 0.5
    return {
        "weightCol": "weight",
        "maxDepth": boosting.depth if can_split else 0,
        "minWeightFractionPerNode": leaf_share if can_split else 0.0,
        "minInfoGain": boosting.min_split_gain * variance,
        "featureSubsetStrategy": str(float(boosting.feature_fraction)),
        "subsamplingRate": boosting.row_fraction,
        "maxBins": max(MLLIB_MAX_BINS, boosting.max_bins + 1),
    }
