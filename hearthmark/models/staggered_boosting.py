"""Gradient boosting for large ensembles, with one data pass per tree instead of one per tree level.

Tree growth is pipelined: each tree starts one pass after the previous one, and every pass adds a
level to each unfinished tree. A tree's final splits and all its leaf values are therefore fitted
to the residuals of all earlier trees, while its upper splits use residuals that are stale by a few
small boosting steps. Every split is chosen from histograms aggregated across tasks over all rows
sampled for that tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from hearthmark.models.branches import ALL_LEFT, Splitter
from hearthmark.models.deep_forest import (
    DeepForestModel,
    Tree,
    compute_bin_thresholds,
    build_binned_blocks,
)
from hearthmark.operators.blocks import Block, Sums

# Depth is capped because each task holds a histogram for every possible node of unfinished trees.
MAX_DEPTH = 8

# No new tree starts while the learning rates of the unfinished trees sum to at least this value.
_MAX_PENDING_RATE = 0.3
# Finished trees are applied to the cached residuals in batches, as each update extends the lineage.
_MIN_TREES_PER_UPDATE = 8
_MAX_UPDATES = 48
# Maximum node combinations in a joint histogram of several trees, so that it fits in the CPU cache.
_MAX_COMBINATIONS = 256
_LOW_CARDINALITY_BINS = 16
# At this block size, packed weights sum exactly and their quantisation unit is at most 1/65536 of
# the mean absolute residual.
_BLOCK_ROWS = 1 << 17
_PACKED_COUNT_UNIT = 2.0**35
# Gains below this fraction of a node's squared residuals are treated as rounding noise.
_EPSILON = 1e-12

# Maps the index of each unfinished tree to the tree and the number of levels split so far.
_GrowingTrees = dict[int, tuple[Tree, int]]


class StaggeredBoostedModel(DeepForestModel):
    """A boosted ensemble that sums the predictions of `trees`."""

    @property
    def divisor(self) -> int:
        return 1


def fit_boosted_trees(
    rows: DataFrame,
    sharded_df: DataFrame,
    n_rows: int,
    learning_rates: Sequence[float],
    subsampling_rate: float,
    splitter: Splitter,
    seed: int,
) -> StaggeredBoostedModel:
    """Fit one tree per entry in `learning_rates`, scaling its leaf values by that rate.

    `sharded_df` contains the same data as `rows`, partitioned deterministically.
    """
    model = StaggeredBoostedModel(
        compute_bin_thresholds(rows, splitter.n_bins), np.zeros(splitter.n_features), []
    )
    widths = np.array([len(thresholds) + 1 for thresholds in model.thresholds])
    task = _PartitionTask(
        widths, np.min_scalar_type(n_rows), subsampling_rate, seed % (1 << 64)
    )
    rng = np.random.default_rng([task.seed, 1])
    trees_per_update = max(_MIN_TREES_PER_UPDATE, len(learning_rates) / _MAX_UPDATES)
    growing_trees: _GrowingTrees = {}
    unapplied_trees: list[Tree] = []

    with build_binned_blocks(sharded_df, model.thresholds) as blocks:
        blocks.update(_to_column_major)
        while len(model.trees) < len(learning_rates):
            n_started = len(model.trees) + len(growing_trees)
            if (
                n_started < len(learning_rates)
                and sum(learning_rates[len(model.trees) : n_started])
                < _MAX_PENDING_RATE
            ):
                growing_trees[n_started] = Tree.unsplit(splitter), 0
            if len(unapplied_trees) >= trees_per_update:
                blocks.update(partial(_update_residuals, unapplied_trees))
                unapplied_trees = []

            histograms = blocks.sum(partial(task.count, unapplied_trees, growing_trees))
            for tree_id, (tree, level) in list(growing_trees.items()):
                candidates = splitter.candidates(1 << level, rng)
                counts, sums = _split_level(
                    tree, candidates, widths, **histograms[tree_id]
                )
                growing_trees[tree_id] = tree, level + 1
                if level + 1 == splitter.max_depth:
                    lr = learning_rates[tree_id]
                    tree.values[:] = lr * sums / np.maximum(counts, 1)
                    np.add.at(
                        model.gains,
                        tree.features,
                        lr * (2 - lr) * _split_gains(counts, sums),
                    )
                    model.trees.append(tree)
                    unapplied_trees.append(tree)
                    del growing_trees[tree_id]
    return model


@dataclass(frozen=True)
class _PartitionTask:
    """Per-partition histogram aggregation. Row samples are regenerated from the seed, not stored."""

    widths: np.ndarray
    count_type: np.dtype
    row_share: float
    seed: int

    def count(
        self,
        unapplied_trees: Sequence[Tree],
        growing_trees: _GrowingTrees,
        partition_id: int,
        blocks: Iterator[Block],
    ) -> Sums:
        """Return each tree's row `counts` and residual `sums` by open node and feature bin."""
        histograms = {}
        for block_id, (bins, residuals) in enumerate(
            _update_residuals(unapplied_trees, blocks)
        ):
            weights, unit = _pack_residuals(residuals)
            for sizes in _group_trees_for_histograms(growing_trees):
                joint_keys = np.zeros(len(residuals), np.intp)
                for tree_id, size in sizes.items():
                    rng = np.random.default_rng(
                        [self.seed, 0, tree_id, partition_id, block_id]
                    )
                    is_sampled = rng.random(len(residuals), np.float32) < self.row_share
                    joint_keys *= size
                    joint_keys += (
                        _node_indices(*growing_trees[tree_id], bins) + 1
                    ) * is_sampled
                joint_hist = self._histograms(
                    bins, weights, joint_keys, math.prod(sizes.values())
                )
                for tree_id, size in sizes.items():
                    joint_hist = joint_hist.reshape(size, -1, joint_hist.shape[-1])
                    tree_hist = _unpack_totals(joint_hist[1:].sum(axis=1), unit)
                    histograms[tree_id] = histograms.get(tree_id, 0) + tree_hist
                    joint_hist = joint_hist.sum(axis=0)
        return {
            tree_id: {
                "counts": counts.astype(self.count_type),
                "sums": sums.astype(np.float32),
            }
            for tree_id, (counts, sums) in histograms.items()
        }

    def _histograms(
        self, bins: np.ndarray, weights: np.ndarray, keys: np.ndarray, n_keys: int
    ) -> np.ndarray:
        ends = np.cumsum(self.widths)
        histograms = np.empty((n_keys, ends[-1]))
        flat_indices = np.empty_like(keys)
        strides = np.where(
            self.widths > _LOW_CARDINALITY_BINS,
            self.widths.max(),
            _LOW_CARDINALITY_BINS,
        )
        offsets_by_stride = {stride: keys * stride for stride in np.unique(strides)}
        for column, width, stride, end in zip(
            bins, self.widths, strides, ends, strict=True
        ):
            np.add(offsets_by_stride[stride], column, out=flat_indices)
            totals = np.bincount(flat_indices, weights, n_keys * stride).reshape(
                n_keys, stride
            )
            histograms[:, end - width : end] = totals[:, :width]
        return histograms


def _pack_residuals(residuals: np.ndarray) -> tuple[np.ndarray, float]:
    """Quantise and pack residuals so that one sum encodes both the row count and the residual sum.

    Return the integer-valued packed weights and the quantisation unit.
    """
    unit = 4 * np.abs(residuals).sum() / _PACKED_COUNT_UNIT or 1.0
    return _PACKED_COUNT_UNIT + np.rint(residuals / unit), unit


def _unpack_totals(totals: np.ndarray, unit: float) -> np.ndarray:
    counts = np.rint(totals / _PACKED_COUNT_UNIT)
    return np.array([counts, (totals - counts * _PACKED_COUNT_UNIT) * unit])


def _to_column_major(blocks: Iterator[Block]) -> Iterator[Block]:
    """Regroup a partition into large blocks in which each feature's bins are contiguous."""
    if columns := [np.concatenate(column) for column in zip(*blocks, strict=True)]:
        for start in range(0, len(columns[0]), _BLOCK_ROWS):
            bins, labels = (column[start : start + _BLOCK_ROWS] for column in columns)
            yield np.ascontiguousarray(bins.T), labels


def _update_residuals(
    trees: Sequence[Tree], blocks: Iterator[Block]
) -> Iterator[Block]:
    for bins, residuals in blocks:
        for tree in trees:
            depth = len(tree.values).bit_length() - 1
            residuals = residuals - tree.values.take(_node_indices(tree, depth, bins))
        yield bins, residuals


def _node_indices(tree: Tree, level: int, bins: np.ndarray) -> np.ndarray:
    """Return the left-to-right index of the node that each row reaches at `level`."""
    flat_bins = bins.ravel()
    row_indices = np.arange(bins.shape[1])
    feature_offsets = tree.features.astype(np.intp) * len(row_indices)
    nodes = np.ones_like(row_indices)
    for _ in range(level):
        flat_indices = feature_offsets.take(nodes)
        flat_indices += row_indices
        goes_right = flat_bins.take(flat_indices) > tree.cuts.take(nodes)
        nodes += nodes
        nodes += goes_right
    return nodes - (1 << level)


def _group_trees_for_histograms(growing_trees: _GrowingTrees) -> list[dict[int, int]]:
    """Group the trees that will share a joint histogram.

    Each group maps a tree's index to its number of open nodes, plus one for unsampled rows.
    """
    groups = [{}]
    for tree_id, (_, level) in reversed(growing_trees.items()):
        size = (1 << level) + 1
        if groups[-1] and size * math.prod(groups[-1].values()) > _MAX_COMBINATIONS:
            groups.append({})
        groups[-1][tree_id] = size
    return groups


def _split_level(
    tree: Tree,
    candidates: np.ndarray,
    widths: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the best split to each open node and return the child row counts and residual sums."""
    counts, sums = counts.astype(float), sums.astype(float)
    nodes = np.arange(len(counts))
    bin_features = np.arange(len(widths)).repeat(widths)
    n_rows, node_sums = (
        hist[:, : widths[0]].sum(axis=1, keepdims=True) for hist in (counts, sums)
    )
    means = node_sums / np.maximum(n_rows, 1)
    # Across each feature's bins, the counts sum to `n_rows` and the centred residuals sum to zero.
    n_left = counts.cumsum(axis=1) - n_rows * bin_features
    centred_left_sums = (sums - counts * means).cumsum(axis=1)
    n_pairs = n_left * (n_rows - n_left)

    is_candidate = np.zeros((len(nodes), len(widths)), bool)
    is_candidate[nodes, candidates] = True
    gains = centred_left_sums * centred_left_sums / np.maximum(n_pairs, 1)
    gains *= (n_pairs > 0) & (counts > 0) & is_candidate.repeat(widths, axis=1)
    best_bins = gains.argmax(axis=1)

    n_rows = n_rows.ravel()
    node_sums = node_sums.ravel()
    means = means.ravel()
    should_split = gains[nodes, best_bins] > _EPSILON * means * means
    split_bins = best_bins - (np.cumsum(widths) - widths)[bin_features[best_bins]]
    tree.features[len(nodes) + nodes] = bin_features[best_bins]
    tree.cuts[len(nodes) + nodes] = np.where(should_split, split_bins, ALL_LEFT)
    n_left = np.where(should_split, n_left[nodes, best_bins], n_rows)
    left_sums = np.where(
        should_split, centred_left_sums[nodes, best_bins] + n_left * means, node_sums
    )
    return np.ravel([n_left, n_rows - n_left], "F"), np.ravel(
        [left_sums, node_sums - left_sums], "F"
    )


def _split_gains(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Compute each split's reduction in squared error from the leaf counts and residual sums."""
    gains = np.zeros(len(counts))
    while len(counts) > 1:
        means = sums / np.maximum(counts, 1)
        n_pairs = counts[::2] * counts[1::2]
        counts = counts[::2] + counts[1::2]
        sums = sums[::2] + sums[1::2]
        squared_diffs = np.square(means[::2] - means[1::2])
        gains[len(counts) : 2 * len(counts)] = (
            squared_diffs * n_pairs / np.maximum(counts, 1)
        )
    return gains
