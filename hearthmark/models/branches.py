"""Histogram-based split finding and subtree construction within a single task.

The root is node 1, and the children of node n are 2n and 2n + 1. A row goes right if its bin for
the split feature exceeds the node's cut point. A node without a useful split sends all rows left.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

ALL_LEFT = 255

# Gains below this fraction of a node's squared labels are treated as floating-point noise.
_GAIN_EPSILON = 1e-20
# Sized so that a chunk of rows stays in the CPU cache while its candidate features are looked up.
_ROWS_PER_CHUNK = 2048
# Sized so that the histograms for a batch of nodes also stay in the CPU cache.
_NODES_AT_ONCE = 256


class BootstrapSample(NamedTuple):
    """Feature bins, draw counts and labels for the distinct rows of a bootstrap sample."""

    bins: np.ndarray
    draws: np.ndarray
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(column.take(indices, axis=0) for column in self))


class _SparseHistogram(NamedTuple):
    """Flattened (node, bin) indices, counts and label sums for a histogram's non-empty bins."""

    cells: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


class Splits(NamedTuple):
    """One split per node. The gain is the reduction in the sum of squared errors."""

    features: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    n_left: np.ndarray
    n_right: np.ndarray


class Subtree(NamedTuple):
    """The internal nodes and leaves of a subtree, with the total gain per feature."""

    nodes: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    values: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class Splitter:
    n_features: int
    n_candidates: int
    n_bins: int
    min_rows_per_leaf: int
    max_depth: int

    def candidates(self, n_nodes: int, rng: np.random.Generator) -> np.ndarray:
        """Sample the candidate split features, returning one column per node."""
        features = np.tile(np.arange(self.n_features), (n_nodes, 1))
        return rng.permuted(features, axis=1)[:, : self.n_candidates].T.copy()

    def histograms(
        self, sample: BootstrapSample, node_indices: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the counts and label sums by node and bin for each row of `candidates`.

        `node_indices` maps each row of the sample to its node.
        """
        node_offsets = node_indices * self.n_bins
        cells = np.empty_like(node_indices)
        n_cells = candidates.shape[1] * self.n_bins
        counts = sample.draws.astype(float)
        sums = sample.draws * sample.labels
        for bins in self._candidate_bins(sample.bins, node_indices, candidates):
            cells[:] = bins
            cells += node_offsets
            yield np.bincount(cells, counts, n_cells), np.bincount(cells, sums, n_cells)

    def best_splits(self, histograms: Iterable, candidates: np.ndarray) -> Splits:
        return self._best_of(
            (_to_sparse_histogram(*pair) for pair in histograms), candidates
        )

    def grow(
        self, sample: BootstrapSample, node: int, rng: np.random.Generator
    ) -> Subtree:
        """Grow the subtree rooted at `node`. `sample` must contain all rows that reach it."""
        nodes = np.array([node], np.int32)
        node_indices = np.zeros(len(sample.labels), np.intp)
        bins = sample.bins.ravel()
        offsets = np.arange(len(node_indices)) * self.n_features
        levels = [(nodes[:0], np.empty(0, np.int32), np.empty(0, np.uint8))]
        gains = np.zeros(self.n_features)
        for _ in range(node.bit_length() - 1, self.max_depth):
            candidates = self.candidates(len(nodes), rng)
            best = self._best_of(
                self._filled_bins(sample, node_indices, candidates), candidates
            )
            levels.append((nodes, best.features.astype(np.int32), best.cuts))
            gains += np.bincount(best.features, best.gains, self.n_features)

            goes_right = bins.take(
                offsets + best.features.take(node_indices)
            ) > best.cuts.take(node_indices)
            has_rows = np.column_stack([best.n_left, best.n_right]).ravel() > 0
            nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()[has_rows]
            node_indices = (np.cumsum(has_rows) - 1).take(2 * node_indices + goes_right)
        sums = np.bincount(node_indices, sample.draws * sample.labels)
        values = sums / np.bincount(node_indices, sample.draws)
        return Subtree(
            *map(np.concatenate, zip(*levels, strict=True)), nodes, values, gains
        )

    def _candidate_bins(
        self, bins: np.ndarray, node_indices: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Gather each row's bins for its node's candidate features, one column per input row."""
        by_node = np.ascontiguousarray(candidates.T)
        offsets = (
            np.arange(min(len(bins), _ROWS_PER_CHUNK)).repeat(len(candidates))
            * self.n_features
        )
        selected = np.empty((len(candidates), len(bins)), bins.dtype)
        for start in range(0, len(bins), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            indices = by_node.take(node_indices[chunk], axis=0).ravel()
            indices += offsets[: len(indices)]
            selected[:, chunk] = (
                bins[chunk].take(indices).reshape(-1, len(candidates)).T
            )
        return selected

    def _filled_bins(
        self, sample: BootstrapSample, node_indices: np.ndarray, candidates: np.ndarray
    ) -> Iterator[_SparseHistogram]:
        """Compute `histograms` in sparse form, processing the nodes in batches."""
        n_batches = math.ceil(candidates.shape[1] / _NODES_AT_ONCE)
        if n_batches == 1:
            return (
                _to_sparse_histogram(*pair)
                for pair in self.histograms(sample, node_indices, candidates)
            )
        batch_ids = (node_indices // _NODES_AT_ONCE).astype(
            np.min_scalar_type(n_batches)
        )
        order = np.argsort(batch_ids, kind="stable")
        ends = np.bincount(batch_ids).cumsum()
        partials = []
        for batch_id, rows in enumerate(np.split(order, ends[:-1])):
            start = batch_id * _NODES_AT_ONCE
            batch_candidates = candidates[:, start : start + _NODES_AT_ONCE]
            histograms = self.histograms(
                sample.take(rows), node_indices.take(rows) - start, batch_candidates
            )
            partials.append(
                [
                    _to_sparse_histogram(*pair, start * self.n_bins)
                    for pair in histograms
                ]
            )
        return (
            _SparseHistogram(*map(np.concatenate, zip(*parts)))
            for parts in zip(*partials)
        )

    def _best_of(
        self, histograms: Iterable[_SparseHistogram], candidates: np.ndarray
    ) -> Splits:
        n_nodes = candidates.shape[1]
        candidate_cuts = (
            self._best_cuts(histogram, n_nodes) for histogram in histograms
        )
        splits = Splits(candidates, *map(np.array, zip(*candidate_cuts, strict=True)))
        best = splits.gains.argmax(axis=0), np.arange(n_nodes)
        return Splits(*(values[best] for values in splits))

    def _best_cuts(
        self, histogram: _SparseHistogram, n_nodes: int
    ) -> tuple[np.ndarray, ...]:
        """Find each node's best cut point for one feature.

        Only non-empty bins are evaluated, since deep nodes populate few of them.
        """
        cells, counts, sums = histogram
        bounds = np.searchsorted(cells, np.arange(n_nodes + 1) * self.n_bins)
        starts, lengths = bounds[:-1], np.diff(bounds)

        def cumsum_by_node(values: np.ndarray) -> np.ndarray:
            cumulative = np.cumsum(values)
            return cumulative - (cumulative[starts] - values[starts]).repeat(lengths)

        n_rows = np.add.reduceat(counts, starts)
        means = np.add.reduceat(sums, starts) / n_rows
        n_left = cumsum_by_node(counts)
        left_residual = cumsum_by_node(sums - counts * means.repeat(lengths))
        n_right = n_rows.repeat(lengths) - n_left
        gains = left_residual * left_residual / np.maximum(n_left * n_right, 1)
        gains *= np.minimum(n_left, n_right) >= max(self.min_rows_per_leaf, 1)

        max_gains = np.maximum.reduceat(gains, starts)
        ties = np.flatnonzero(gains == max_gains.repeat(lengths))
        best = ties[np.searchsorted(ties, starts)]
        has_gain = max_gains > _GAIN_EPSILON * means * means
        cuts = np.where(has_gain, cells[best] % self.n_bins, ALL_LEFT).astype(np.uint8)
        n_right = n_right[best] * has_gain
        return cuts, max_gains * n_rows * has_gain, n_rows - n_right, n_right


def _to_sparse_histogram(
    counts: np.ndarray, sums: np.ndarray, offset: int = 0
) -> _SparseHistogram:
    cells = np.flatnonzero(counts > 0)
    return _SparseHistogram(cells + offset, counts.take(cells), sums.take(cells))
