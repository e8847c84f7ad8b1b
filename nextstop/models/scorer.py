"""An ensemble as plain arrays, for tasks whose next rows depend on their last predictions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from nextstop.models.trees import Tree, margins_to_probabilities

# Rows that go through all the trees together.
ROWS_AT_ONCE = 64


class Forest(NamedTuple):
    """The nodes of several boosters, numbered throughout. A leaf is both of its own children."""

    first_trees: np.ndarray
    roots: np.ndarray
    value: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, boosters: Sequence[Sequence[Tree]]) -> Forest:
        roots, nodes = [], []
        for tree in (tree for trees in boosters for tree in trees):
            roots.append(root := len(nodes))
            for no, node in enumerate(tree.nodes, root):
                children = (
                    (no, no) if node.left < 0 else (root + node.left, root + node.right)
                )
                nodes.append(
                    (node.value, node.input_no, node.threshold or 0.0, children)
                )
        first_trees = np.cumsum([0, *map(len, boosters[:-1])])
        return cls(first_trees, np.array(roots), *map(np.array, zip(*nodes)))

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """For each row of bin numbers, every booster's margin."""
        at = np.tile(self.roots, (len(bins), 1))
        row_starts = np.arange(len(bins))[:, None] * bins.shape[1]
        while (input_nos := self.input_no.take(at)).max() >= 0:
            goes_right = bins.take(row_starts + input_nos) > self.threshold.take(at)
            at = self.children.take(2 * at + goes_right)
        return np.add.reduceat(self.value.take(at), self.first_trees, axis=1)


class Scorer(NamedTuple):
    """Per input, its column or the two that it is the difference of, and where its bins begin."""

    is_classifier: bool
    sources: list[list[str]]
    bin_starts: list[list[float]]
    forest: Forest

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        """The `prediction` that `Ensemble.predict_numeric` gives these rows."""
        bins = np.empty((len(rows), len(self.sources)))
        for no, (names, starts) in enumerate(zip(self.sources, self.bin_starts)):
            values = np.subtract.reduce([rows[name].to_numpy(float) for name in names])
            bins[:, no] = np.where(
                np.isnan(values), 1, np.searchsorted(starts, values, "right")
            )
        parts = np.split(bins, range(ROWS_AT_ONCE, len(bins), ROWS_AT_ONCE))
        margins = np.concatenate([self.forest.margins(part) for part in parts])
        members = margins_to_probabilities(margins) if self.is_classifier else margins
        return members.mean(axis=1)
