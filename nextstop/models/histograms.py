"""Histogram-based boosting on packed rows. Produces MLlib's trees at a much lower cost per row.

For each tree level, tasks sum their rows' residuals per node, feature and bin, and Spark merges
these histograms, whose size is independent of the row count. Only the smaller of two siblings is
aggregated; the other is derived by subtracting it from the parent. Ties go to the first split.

Cross-validation fits build their trees in lockstep, so one pass over the rows serves all folds.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle

from nextstop.models.draws import sample_feature_subsets
from nextstop.models.packed import Block, PackedFolds, PackedRows
from nextstop.models.trees import Node, Tree

# Gains within this relative tolerance are ties: they differ only by floating-point summation order.
GAIN_TOLERANCE = 1e-9

# Above this many partitions, histograms are merged on the executors before they reach the driver.
MAX_COLLECTED_HISTOGRAMS = 32

# Two features share a joint histogram if there are at least this many rows per pair of bins.
ROWS_PER_JOINT_BIN = 8


class Rules(NamedTuple):
    """The tree-building parameters of one fit."""

    is_classifier: bool
    n_inputs: int
    n_bins: int
    depth: int
    min_leaf_rows: int
    min_gain: float
    feature_fraction: float
    learning_rate: float
    seed: int


# Maps each fit to its current tree nodes and the IDs of the leaves that need histograms.
HistogramRequests = Mapping[int, tuple[Sequence[tuple], Sequence[int]]]


def boost(
    rows: PackedRows, rules: Rules, existing_trees: Sequence[Tree], n_rounds: int
) -> list[Tree]:
    """Return `existing_trees` extended with new trees to a total of `n_rounds`."""
    trees = list(existing_trees)
    while len(trees) < n_rounds:
        blocks = rows.after(trees)
        if blocks.getNumPartitions() > 1:
            aggregate = partial(_sum_partitions, blocks.keyBy(lambda _: 0))
            trees += _grow_trees(rules, len(trees), [0], aggregate)
        else:
            # A single partition needs no synchronization, so all remaining rounds run in one job.
            boost_fn = partial(_boost_partition, rules, range(len(trees), n_rounds))
            trees += map(Tree.of, blocks.mapPartitions(boost_fn).collect())
    return trees


def boost_folds(
    rows: PackedFolds,
    rules: Rules,
    existing_trees: Mapping[int, Sequence[Tree]],
    n_rounds: int,
) -> dict[int, list[Tree]]:
    """Like `boost`, with one fit per held-out fold. All must start with the same tree count."""
    models = {fit_id: list(trees) for fit_id, trees in existing_trees.items()}
    for round_idx in range(min(map(len, models.values())), n_rounds):
        aggregate = partial(_sum_partitions, rows.after(models))
        for fit_id, tree in zip(
            models, _grow_trees(rules, round_idx, models, aggregate)
        ):
            models[fit_id].append(tree)
    return models


def _boost_partition(
    rules: Rules, rounds: range, blocks: Iterable[Block]
) -> Iterable[list]:
    local_blocks = [(*columns, margins.copy()) for *columns, margins in blocks]
    for round_idx in rounds:
        residual_blocks = [
            (0, _with_residuals(rules, round_idx, block)) for block in local_blocks
        ]
        [tree] = _grow_trees(
            rules, round_idx, [0], lambda count: count(residual_blocks)
        )
        for bins, _, _, margins in local_blocks:
            margins += tree.values(bins)
        yield [tuple(node) for node in tree.nodes]


def _with_residuals(rules: Rules, round_idx: int, block: Block) -> tuple:
    """Replace a block's labels and margins with residuals, for reuse at every level of one tree."""
    bins, labels, weights, margins = block
    return (
        bins,
        _residuals(rules.is_classifier, round_idx, labels, margins),
        weights,
        None,
    )


class _SerializedFunction:
    """Unpickles as the wrapped function, whose code is serialized once rather than per job."""

    def __init__(self, function: Callable) -> None:
        self._code = _serialize_function(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._code,)


@cache
def _serialize_function(function: Callable) -> bytes:
    return cloudpickle.dumps(function)


def _sum_partitions(blocks: RDD, count: partial) -> np.ndarray:
    compact = _SerializedFunction(_compact)
    histogram_fn = _SerializedFunction(count.func)
    args = count.args
    partials = blocks.mapPartitions(
        lambda partition: [compact(histogram_fn(*args, partition))]
    )
    if blocks.getNumPartitions() > MAX_COLLECTED_HISTOGRAMS:
        return _sum_arrays(
            [partials.treeReduce(lambda *pair: _compact(_sum_arrays(pair)))]
        )
    return _sum_arrays(partials.collect())


def _compact(histograms: np.ndarray) -> tuple:
    """Encode histograms sparsely for transfer: shape, bitmask of nonzero bins, counts and sums."""
    is_nonzero = histograms != 0
    values = histograms[is_nonzero]
    counts = values.real.astype(np.min_scalar_type(int(values.real.max(initial=0))))
    if not np.array_equal(counts, values.real):
        counts = values.real.copy()
    return histograms.shape, np.packbits(is_nonzero), counts, values.imag.copy()


def _sum_arrays(partials: Sequence[tuple]) -> np.ndarray:
    histograms = np.zeros(partials[0][0], complex)
    for _, bitmask, counts, totals in partials:
        indices = np.flatnonzero(np.unpackbits(bitmask).view(bool))
        np.add.at(histograms.reshape(-1), indices, _pack_complex(counts, totals))
    return histograms


def _pack_complex(counts: np.ndarray | int, totals: np.ndarray) -> np.ndarray:
    """Pack counts (real) and sums (imaginary) together, so that one scatter-add updates both."""
    pairs = np.empty(len(totals), complex)
    pairs.real, pairs.imag = counts, totals
    return pairs


def _grow_trees(
    rules: Rules,
    round_idx: int,
    fit_ids: Iterable[int],
    aggregate: Callable[..., np.ndarray],
) -> list[Tree]:
    """Build one tree per fit for the zero-based `round_idx`, with one shared pass per level."""
    builders = {fit_id: _TreeBuilder(rules, round_idx) for fit_id in fit_ids}
    while active := {
        fit_id: builder for fit_id, builder in builders.items() if builder.asked
    }:
        # Use plain tuples to avoid serializing the class definitions with each task.
        requests = {
            fit_id: (list(map(tuple, builder.nodes)), builder.asked)
            for fit_id, builder in active.items()
        }
        histograms = iter(
            aggregate(partial(_histograms, tuple(rules), round_idx, requests))
        )
        for fit_id, (_, node_ids) in requests.items():
            builders[fit_id].add_level([next(histograms) for _ in node_ids])
    return [Tree(builder.nodes) for builder in builders.values()]


class _TreeBuilder:
    """Builds `nodes` level by level. `asked` lists the nodes whose histograms are needed next."""

    def __init__(self, rules: Rules, round_idx: int) -> None:
        self._rules = rules
        self._rate = rules.learning_rate if round_idx else 1.0
        self._offers = sample_feature_subsets(
            rules.seed + round_idx, rules.n_inputs, rules.feature_fraction
        )
        self._depth = 0
        self._root_counts = np.empty(0)
        self._families: list[tuple[np.ndarray, int, int]] = []
        self.nodes, self.asked = [self._leaf(1, 0)], [0]

    def add_level(self, histograms: Sequence[np.ndarray]) -> None:
        level = {}
        if not self._depth:
            root = level[0] = histograms[0]
            self._root_counts = root.real
            self.nodes = [self._leaf(root[0].real.sum(), root[0].imag.sum())]
        for (parent, smaller, larger), histogram in zip(self._families, histograms):
            level[smaller], level[larger] = histogram, parent - histogram
        self._depth, self._families = self._depth + 1, []
        # Feature subsets are sampled for the most recently added node first.
        for node_id in sorted(level, reverse=True):
            if self._depth <= self._rules.depth and not (
                node_id and _is_pure(level[node_id])
            ):
                self._split(node_id, level[node_id])
        at_max_depth = self._depth >= self._rules.depth
        self.asked = (
            [] if at_max_depth else [smaller for _, smaller, _ in self._families]
        )

    def _split(self, no: int, histogram: np.ndarray) -> None:
        if split := _find_best_split(self._rules, histogram, next(self._offers)):
            nodes, (gain, feature_idx, last_bin, child_stats) = self.nodes, split
            n_empty_bins = np.flatnonzero(
                self._root_counts[feature_idx, last_bin + 1 :]
            )[0]
            threshold = float(last_bin + (n_empty_bins + 1) / 2)
            children = len(nodes), len(nodes) + 1
            nodes[no] = Node(*nodes[no][:2], *children, feature_idx, threshold, gain)
            nodes += [self._leaf(stats.real, stats.imag) for stats in child_stats]
            self._families.append(
                (histogram, *sorted(children, key=lambda child: nodes[child].n_rows))
            )

    def _leaf(self, n_rows: float, total: float) -> Node:
        return Node(self._rate * float(total / n_rows), float(n_rows), -1, -1, -1, None)


def _histograms(
    settings: tuple,
    round_idx: int,
    requests: HistogramRequests,
    blocks: Iterable[tuple[int, Block]],
) -> np.ndarray:
    """Compute the row count and residual sum per requested leaf, feature and bin.

    Values are packed by `_pack_complex`. An extra feature slot holds the sum of squared residuals
    in its first bin.
    """
    rules = Rules(*settings)
    trees = {
        fit_id: (Tree.of(nodes), node_ids)
        for fit_id, (nodes, node_ids) in requests.items()
    }
    node_counts = [len(node_ids) for _, node_ids in requests.values()]
    histograms = np.zeros(
        (rules.n_inputs + 1, sum(node_counts) * rules.n_bins), complex
    )
    views_by_fit = dict(
        zip(
            requests,
            np.split(histograms, np.cumsum(node_counts) * rules.n_bins, axis=1),
        )
    )
    for fit_id, block in blocks:
        if fit_id in requests:
            _accumulate_block_histograms(
                rules, round_idx, *trees[fit_id], block, views_by_fit[fit_id]
            )
    return histograms.reshape(len(histograms), -1, rules.n_bins).transpose(1, 0, 2)


def _accumulate_block_histograms(
    rules: Rules,
    round_idx: int,
    tree: Tree,
    node_ids: Sequence[int],
    block: Block,
    histograms: np.ndarray,
) -> None:
    bins, labels, weights, margins = block
    n_nodes = len(node_ids)
    node_slots = np.full(len(tree.nodes), n_nodes, np.min_scalar_type(n_nodes))
    node_slots[node_ids] = range(n_nodes)
    row_slots = tree.leaf_marks(bins, node_slots)
    if len(tree.nodes) > 1:
        row_indices = np.flatnonzero(row_slots < n_nodes)
        bins, labels, weights, margins, row_slots = (
            None if column is None else column.take(row_indices, axis=-1)
            for column in (bins, labels, weights, margins, row_slots)
        )
    residuals = labels
    if margins is not None:
        residuals = _residuals(rules.is_classifier, round_idx, labels, margins)
    weighted_residuals = residuals if weights is None else weights * residuals
    pairs = _pack_complex(1 if weights is None else weights, weighted_residuals)
    _accumulate_rows(histograms, n_nodes, row_slots, bins, pairs)
    squared_residuals = weighted_residuals * residuals
    histograms[-1, :: rules.n_bins].imag += (
        np.bincount(row_slots, squared_residuals, n_nodes)
        if n_nodes > 1
        else squared_residuals.sum()
    )


def _accumulate_rows(
    histograms: np.ndarray,
    n_nodes: int,
    row_slots: np.ndarray,
    bins: np.ndarray,
    pairs: np.ndarray,
) -> None:
    """Add each row's (count, sum) pair to its bin of every feature, for its node in `row_slots`."""
    total_bins = histograms.shape[1]
    offsets = row_slots.astype(np.min_scalar_type(total_bins)) * (total_bins // n_nodes)
    widths = [max_bin + 1 for max_bin in bins.max(axis=1, initial=0).tolist()]
    for first, second in _pair_features(
        widths, len(pairs) // (n_nodes * ROWS_PER_JOINT_BIN)
    ):
        if second is None:
            np.add.at(histograms[first], (offsets + bins[first]).astype(np.intp), pairs)
            continue
        joint = np.zeros((n_nodes, widths[first], widths[second]), complex)
        indices = (
            row_slots.astype(np.min_scalar_type(joint.size)) * widths[first]
            + bins[first]
        )
        np.add.at(
            joint.reshape(-1),
            (indices * widths[second] + bins[second]).astype(np.intp),
            pairs,
        )
        histograms[first].reshape(n_nodes, -1)[:, : widths[first]] += joint.sum(axis=2)
        histograms[second].reshape(n_nodes, -1)[:, : widths[second]] += joint.sum(
            axis=1
        )


def _pair_features(
    widths: Sequence[int], max_joint_bins: int
) -> Iterator[tuple[int, int | None]]:
    """Greedily pair the narrowest remaining feature with the widest that fits `max_joint_bins`.

    Each feature is yielded exactly once, paired with None if no other feature fits.
    """
    remaining = sorted(range(len(widths)), key=widths.__getitem__, reverse=True)
    while remaining:
        first = remaining.pop()
        second = next(
            (i for i in remaining if widths[first] * widths[i] <= max_joint_bins), None
        )
        if second is not None:
            remaining.remove(second)
        yield first, second


def _residuals(
    is_classifier: bool, round_idx: int, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the labels in round 0, then the negative gradient of log loss or squared error."""
    if not is_classifier:
        return 2 * (labels - margins) if round_idx else labels.astype(float)
    if labels.dtype != np.int8:
        raise ValueError("a classifier's labels must be 0 or 1")
    signs = 2 * labels - 1
    return (
        4 * signs / (1 + np.exp(2 * signs * margins))
        if round_idx
        else signs.astype(float)
    )


def _is_pure(histogram: np.ndarray) -> bool:
    n_rows = histogram[0].real.sum()
    total = histogram[0].imag.sum()
    return (
        abs(histogram[-1, 0].imag - total * total / n_rows) / n_rows
        < sys.float_info.epsilon
    )


def _find_best_split(
    rules: Rules, histogram: np.ndarray, feature_subset: list[int]
) -> tuple | None:
    """Find the split with the largest variance reduction, or None if no split qualifies.

    Returns the gain, the feature index, the last bin of the left child, and both children's stats.
    """
    left = histogram[feature_subset].cumsum(axis=1)
    right = left[:, -1:] - left
    valid_splits = np.flatnonzero(
        np.minimum(left.real, right.real) >= rules.min_leaf_rows
    )
    left = left.take(valid_splits)
    right = right.take(valid_splits)
    mean_diff = left.imag / left.real - right.imag / right.real
    gains = left.real * right.real * (mean_diff / (left.real + right.real)) ** 2
    best_gain = float(gains.max(initial=0))
    if best_gain <= 0 or best_gain < rules.min_gain:
        return None
    best_idx = np.argmax(gains >= best_gain * (1 - GAIN_TOLERANCE))
    subset_idx, last_bin = divmod(int(valid_splits[best_idx]), rules.n_bins)
    return (
        best_gain,
        feature_subset[subset_idx],
        last_bin,
        (left[best_idx], right[best_idx]),
    )
