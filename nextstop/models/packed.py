"""Training rows cached as columnar arrays, since boosting makes hundreds of passes over them.

Each row takes one byte per input, and tasks run vectorized operations on the columns of a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from nextstop.models.trees import Tree
from nextstop.sources.scratch import ScratchSlot, register_cleanup, materialize_rdd

# Small enough for a block's columns to fit in the CPU cache.
BLOCK_ROWS = 60_000

# At PARTITION_ROWS (about 25 MB), scanning a partition takes about as long as launching its task.
PARTITION_ROWS = 1_000_000
MAX_PARTITION_ROWS = 2_000_000

# Checkpoint the margins after this many updates to limit recomputation if an executor is lost.
UPDATES_PER_STORE = 12

# (bin indices per input, labels, weights or None if all are 1, margins)
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]


def needs_multiple_partitions(n_rows: int) -> bool:
    """Return whether `n_rows` exceeds the target size of a single partition."""
    return n_rows > PARTITION_ROWS


class _CachedBlocks:
    """Blocks with their margins after `n_rounds`, cached until the current scratch scope exits."""

    def __init__(self, spark: SparkSession, blocks: RDD) -> None:
        self.n_rounds = 0
        self._cached: list[RDD] = []
        self._spark = spark
        self._n_updates = 0
        self._slot = ScratchSlot()
        register_cleanup(partial(self._keep_last, 0))
        self._hold(blocks)

    def _update(self, update_fn: Callable[[tuple], tuple], n_rounds: int) -> None:
        self._keep_last(1)
        self._hold(self._cached[-1].map(update_fn))
        self.n_rounds, self._n_updates = n_rounds, self._n_updates + 1
        if self._n_updates % UPDATES_PER_STORE == 0:
            self._slot.replace(partial(materialize_rdd, self._spark, self._cached[-1]))

    def _hold(self, blocks: RDD) -> None:
        # Blocks are already bytes. A serialized storage level would decompress them on every pass.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _keep_last(self, n_to_keep: int) -> None:
        while len(self._cached) > n_to_keep:
            self._cached.pop(0).unpersist()


class PackedRows(_CachedBlocks):
    """Cached blocks whose margins are updated incrementally as trees are added to a model.

    `rows` must have a `label`, an optional `weight`, and `columns` of bin indices below `n_bins`.
    The partition count assumes that `n_fits` concurrent fits share the cores evenly.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        columns: Sequence[str],
        n_bins: int,
        n_fits: int = 1,
    ) -> None:
        n_cores = math.ceil(rows.sparkSession.sparkContext.defaultParallelism / n_fits)
        n_partitions = (
            _n_partitions(n_rows, n_cores) if needs_multiple_partitions(n_rows) else 1
        )
        numeric_cols = [name for name in ("label", "weight") if name in rows.columns]
        blocks = _blocks(rows, columns, n_bins, numeric_cols, n_partitions, BLOCK_ROWS)
        super().__init__(rows.sparkSession, blocks)
        self.n_rows = n_rows

    def after(self, trees: Sequence[Tree]) -> RDD:
        """Return the blocks with margins for `trees`, which must extend the last call's trees."""
        if new_trees := list(trees[self.n_rounds :]):
            self._update(partial(_update_margins, new_trees), len(trees))
        return self._cached[-1]


class PackedFolds(_CachedBlocks):
    """A single copy of the rows shared by `n_folds` fits, each keyed by its held-out fold.

    `rows` must have a `label`, a `fold`, and `columns` of bin indices below `n_bins`. Each block
    holds rows from one fold, along with their margins for every fit that trains on them.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], n_bins: int, n_folds: int
    ) -> None:
        spark = rows.sparkSession
        rows = rows.filter("fold IS NOT NULL")
        n_partitions = _n_partitions(
            rows.count(), spark.sparkContext.defaultParallelism, n_folds - 1
        )
        mixed = _blocks(
            rows, columns, n_bins, ["label", "fold"], n_partitions, n_folds * BLOCK_ROWS
        )
        super().__init__(spark, mixed.flatMap(partial(_split_by_fold, n_folds)))

    def after(self, models: Mapping[int, Sequence[Tree]]) -> RDD:
        """Return (fit, block) pairs for the active `models`, which must have equal tree counts."""
        [n_rounds] = set(map(len, models.values()))
        if n_rounds > self.n_rounds:
            new_trees = {
                fit_id: list(trees[self.n_rounds :]) for fit_id, trees in models.items()
            }
            self._update(partial(_update_fold_margins, new_trees), n_rounds)
        return self._cached[-1].flatMap(_blocks_per_fit)

    def blocks_of(self, fit_id: int) -> RDD:
        """Return the training blocks for one fit, with their margins after `n_rounds`."""
        return (
            self._cached[-1]
            .flatMap(_blocks_per_fit)
            .filter(lambda kv: kv[0] == fit_id)
            .values()
        )


def _n_partitions(n_rows: int, n_cores: int, fits_per_row: int = 1) -> int:
    """Choose a partition count, rounding up to a multiple of `n_cores` if it exceeds that.

    A pass waits for its last task, so a partial wave of tasks would leave cores idle.
    """
    min_partitions = math.ceil(n_rows / MAX_PARTITION_ROWS)
    if min_partitions > n_cores:
        return n_cores * math.ceil(min_partitions / n_cores)
    return max(
        2,
        min_partitions,
        min(n_cores, math.ceil(2 * fits_per_row * n_rows / PARTITION_ROWS)),
    )


def _blocks(
    rows: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    numbers: Sequence[str],
    n_partitions: int,
    rows_per_block: int,
) -> RDD:
    bin_dtype = np.min_scalar_type(n_bins - 1)
    selected_df = rows.selectExpr(*columns, *[f"double({name})" for name in numbers])
    pack_fn = partial(_pack_blocks, len(columns), bin_dtype, rows_per_block)
    packed_df = selected_df.repartition(n_partitions).mapInArrow(
        pack_fn, "bins binary, numbers binary"
    )
    return packed_df.rdd.map(partial(_unpack_block, len(columns), bin_dtype))


def _pack_blocks(
    n_inputs: int,
    kind: np.dtype,
    rows_per_block: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def serialize_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        bins = np.array(columns[:n_inputs], kind)
        numbers = np.array(columns[n_inputs:])
        return pa.record_batch(
            {"bins": [bins.tobytes()], "numbers": [numbers.tobytes()]}
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= rows_per_block:
            yield serialize_block(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield serialize_block(buffer)


def _unpack_block(n_inputs: int, kind: np.dtype, row: Sequence[bytes]) -> Block:
    bins = np.frombuffer(row[0], kind).reshape(n_inputs, -1)
    labels, *weights = np.frombuffer(row[1]).reshape(-1, bins.shape[1])
    if not np.isfinite(labels).all():
        raise ValueError("labels must not be null, NaN or infinite")
    if np.isin(labels, (0, 1)).all():
        labels = labels.astype(np.int8)
    return bins, labels, weights[0] if weights else None, np.zeros(len(labels))


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    bins, labels, weights, margins = block
    return bins, labels, weights, sum((tree.values(bins) for tree in trees), margins)


def _split_by_fold(n_folds: int, mixed: tuple) -> Iterator[tuple]:
    bins, labels, folds, _ = mixed
    for fold in np.unique(folds):
        indices = np.flatnonzero(folds == fold)
        margins = {
            fit_id: np.zeros(len(indices))
            for fit_id in range(n_folds)
            if fit_id != fold
        }
        yield bins.take(indices, axis=1), labels[indices], margins


def _update_fold_margins(
    new_trees: Mapping[int, Sequence[Tree]], shared_block: tuple
) -> tuple:
    active = [
        (fit_id, block)
        for fit_id, block in _blocks_per_fit(shared_block)
        if fit_id in new_trees
    ]
    return *shared_block[:2], {
        fit_id: _update_margins(new_trees[fit_id], block)[3] for fit_id, block in active
    }


def _blocks_per_fit(shared_block: tuple) -> list[tuple[int, Block]]:
    bins, labels, margins_by_fit = shared_block
    return [
        (fit_id, (bins, labels, None, margins))
        for fit_id, margins in margins_by_fit.items()
    ]
