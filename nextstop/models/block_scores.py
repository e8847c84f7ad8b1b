"""Score several boosters for the same task with a single transfer of the rows to NumPy.

Each tree split is a vectorized operation, and on a single Arrow batch its call overhead exceeds
the cost of the computation. Batches are therefore concatenated into larger blocks first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, concat

from nextstop.models.boosting import Booster
from nextstop.models.packed import BLOCK_ROWS
from nextstop.models.trees import Tree, margins_to_probabilities


def predict_all_boosters(
    boosters: Sequence[Booster], bins: Column, names: Sequence[str]
) -> Column:
    """Score an array of bin indices with every booster, returning a struct with fields `names`."""
    task = boosters[0].task
    booster_trees = [booster.trees for booster in boosters]
    is_classifier = task.is_classifier
    n_inputs = len(task.input_names)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _blocks(batches, n_inputs):
            columns = [
                _predictions(is_classifier, trees, block) for trees in booster_trees
            ]
            yield pa.StructArray.from_arrays(columns, names)

    return arrow_udf(predict, ", ".join(f"{name} double" for name in names))(bins)


def predict_assigned_booster(
    boosters: Sequence[Booster], bins: Column, booster_index: Column
) -> Column:
    """Score each row with the booster selected by its `booster_index`."""
    task = boosters[0].task
    booster_trees = [booster.trees for booster in boosters]
    is_classifier = task.is_classifier
    n_inputs = len(task.input_names)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _blocks(batches, n_inputs + 1):
            predictions = np.empty(block.shape[1])
            for i in np.unique(block[-1]):
                row_indices = np.flatnonzero(block[-1] == i)
                predictions[row_indices] = _predictions(
                    is_classifier, booster_trees[i], block.take(row_indices, axis=1)
                )
            yield pa.array(predictions)

    return arrow_udf(predict, "double")(concat(bins, array(booster_index.cast("int"))))


def _blocks(batches: Iterable[pa.Array], width: int) -> Iterator[np.ndarray]:
    """Combine batches of `width`-integer arrays into columnar blocks of about `BLOCK_ROWS` rows."""

    def build_block(buffer: list[np.ndarray]) -> np.ndarray:
        matrix = np.concatenate(buffer).reshape(-1, width)
        return matrix.T.astype(np.min_scalar_type(int(matrix.max())), order="C")

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch.flatten().to_numpy())
        if (n_buffered := n_buffered + len(batch)) >= BLOCK_ROWS:
            yield build_block(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield build_block(buffer)


def _predictions(
    is_classifier: bool, trees: Sequence[Tree], bins: np.ndarray
) -> np.ndarray:
    margins = sum(tree.values(bins) for tree in trees)
    return margins_to_probabilities(margins) if is_classifier else margins
