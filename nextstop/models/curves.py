"""Compute the exact ROC AUC or mean absolute error of packed rows after each boosting round.

For AUC, each task counts its rows by class and distinct score. The counts are shuffled as sorted
arrays, keyed by round and score range, and concordant pairs are then counted within each range.
Data in a single partition needs no shuffle, and all of its rounds are evaluated in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
from pyspark import RDD

from nextstop.models.packed import BLOCK_ROWS, Block, PackedRows
from nextstop.models.trees import Tree

# Approximate cap on the scores shuffled per partition in one pass, regardless of the round count.
SCORES_PER_PASS = 8_000_000

# Number of scores sampled from each partition as candidate range boundaries.
N_SPLIT_POINT_SAMPLES = 64


def round_metrics(
    rows: PackedRows, is_classifier: bool, trees: Sequence[Tree], first_round: int
) -> list[float | None]:
    """Return the metric after each round, starting at `first_round`.

    A value is None if there are no rows or, for AUC, no positive-negative pairs.
    """
    if not rows.n_rows:
        return [None] * len(trees[first_round - 1 :])
    metrics: list[float | None] = []
    while (n_prior_rounds := first_round - 1 + len(metrics)) < len(trees):
        blocks = rows.after(trees[:n_prior_rounds])
        n_rounds = len(trees)
        if is_classifier and blocks.getNumPartitions() > 1:
            n_rounds = max(
                1, SCORES_PER_PASS * blocks.getNumPartitions() // rows.n_rows
            )
        new_trees = trees[n_prior_rounds : n_prior_rounds + n_rounds]
        metrics += compute_staged_metrics(blocks, rows.n_rows, is_classifier, new_trees)
    return metrics


def compute_staged_metrics(
    blocks: RDD, n_rows: int, is_classifier: bool, trees: Sequence[Tree]
) -> list[float | None]:
    """Return the metric after adding each successive tree to the blocks' margins."""
    if is_classifier:
        return _staged_aucs(blocks, trees)
    return (blocks.map(partial(_staged_abs_error_sums, trees)).sum() / n_rows).tolist()


def _staged_margins(trees: Sequence[Tree], block: Block) -> Iterator[np.ndarray]:
    bins, _, _, margins = block
    for tree in trees:
        margins = margins + tree.values(bins)
        yield margins


def _staged_abs_error_sums(trees: Sequence[Tree], block: Block) -> np.ndarray:
    return np.array(
        [np.abs(block[1] - margins).sum() for margins in _staged_margins(trees, block)]
    )


def _staged_aucs(blocks: RDD, trees: Sequence[Tree]) -> list[float | None]:
    n_ranges = blocks.getNumPartitions()
    if n_ranges == 1:
        range_stats = blocks.mapPartitions(
            partial(_count_concordant_pairs_single_partition, trees)
        ).collect()
    else:
        samples = np.hstack(
            blocks.mapPartitions(partial(_sample_split_points, trees)).collect()
        )
        cuts = np.quantile(
            samples, np.arange(1, n_ranges) / n_ranges, axis=1, method="lower"
        ).T
        score_counts_rdd = blocks.mapPartitions(partial(_score_counts, trees, cuts))
        range_stats_rdd = score_counts_rdd.groupByKey(n_ranges, sum).mapValues(
            _count_concordant_pairs
        )
        range_stats = range_stats_rdd.collect()
        range_stats_rdd.cleanShuffleDependencies()
    aucs = []
    for _, sorted_ranges in groupby(sorted(range_stats), key=lambda item: item[0][0]):
        doubled_concordant = n_positive = n_negative = 0
        for _, (within_range, positives, negatives) in sorted_ranges:
            doubled_concordant += within_range + 2 * positives * n_negative
            n_positive = n_positive + positives
            n_negative = n_negative + negatives
        n_pairs = n_positive * n_negative
        aucs.append(doubled_concordant / (2 * n_pairs) if n_pairs else None)
    return aucs


def _sample_split_points(
    trees: Sequence[Tree], blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Sample scores for range boundaries. They affect only the partitioning, never the result."""
    for bins, _, _, margins in list(blocks)[:1]:
        indices = np.linspace(0, len(margins) - 1, N_SPLIT_POINT_SAMPLES).astype(int)
        yield np.array(
            list(
                _staged_margins(trees, (bins[:, indices], None, None, margins[indices]))
            )
        )


def _scores_by_class(
    trees: Sequence[Tree], blocks: Iterable[Block]
) -> Iterator[list[np.ndarray]]:
    """Yield a partition's negative-class and positive-class scores for each round."""
    partition_blocks = list(blocks)
    if not partition_blocks:
        return
    staged_by_class = []
    for label in (0, 1):
        bins = np.hstack(
            [block[0].compress(block[1] == label, axis=1) for block in partition_blocks]
        )
        margins = np.concatenate(
            [block[3][block[1] == label] for block in partition_blocks]
        )
        n_blocks = max(1, len(margins) // BLOCK_ROWS)
        chunks = zip(
            np.array_split(bins, n_blocks, axis=1), np.array_split(margins, n_blocks)
        )
        staged_by_class.append(
            zip(
                *[
                    _staged_margins(trees, (chunk_bins, None, None, chunk_margins))
                    for chunk_bins, chunk_margins in chunks
                ]
            )
        )
    for round_scores in zip(*staged_by_class):
        yield list(map(np.concatenate, round_scores))


def _score_counts(
    trees: Sequence[Tree], cuts: Sequence[Sequence[float]], blocks: Iterable[Block]
) -> Iterator[tuple]:
    """Yield distinct scores and their counts per round and range, for negatives then positives."""
    for round_index, class_scores in enumerate(_scores_by_class(trees, blocks)):
        columns = []
        for scores in class_scores:
            values, counts = np.unique(scores, return_counts=True)
            counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            split_indices = np.searchsorted(values, cuts[round_index])
            columns += [
                np.split(values, split_indices),
                np.split(counts, split_indices),
            ]
        for range_index, range_counts in enumerate(zip(*columns)):
            yield (round_index, range_index), range_counts


def _count_concordant_pairs(pieces: Iterable[tuple]) -> tuple[int, int, int]:
    """Return (2 * concordant pairs + tied pairs, positive count, negative count) for one range."""
    negatives, n_negative, positives, n_positive = map(np.concatenate, zip(*pieces))
    order = np.argsort(negatives, kind="stable")
    negatives, cumulative_negatives = negatives[order], np.append(
        0, n_negative[order].cumsum(dtype=np.int64)
    )
    doubled_concordant = sum(
        cumulative_negatives[np.searchsorted(negatives, positives, side)]
        for side in ("left", "right")
    )
    return (
        int(doubled_concordant @ n_positive.astype(np.int64)),
        int(n_positive.sum()),
        int(cumulative_negatives[-1]),
    )


def _count_concordant_pairs_single_partition(
    trees: Sequence[Tree], blocks: Iterable[Block]
) -> Iterator[tuple]:
    """Yield the `_count_concordant_pairs` result per round, treating the partition as one range."""
    for round_index, (negatives, positives) in enumerate(
        _scores_by_class(trees, blocks)
    ):
        negatives.sort()
        positives.sort()
        doubled_concordant = sum(
            np.searchsorted(negatives, positives, side) for side in ("left", "right")
        )
        yield (round_index, 0), (
            int(doubled_concordant.sum()),
            len(positives),
            len(negatives),
        )
