"""Distributed training for random forests with too many nodes to aggregate statistics per node.

Only large nodes are split using histograms aggregated across tasks. Once a node fits in one task,
its rows are shuffled to that task, which grows the subtree locally (Panda et al., "PLANET", 2009).
Each tree has its own bootstrap sample of the full dataset, and each split uses all its node's rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from hearthmark.functions.splits import hash_uniform
from hearthmark.functions.vectors import as_matrix, vector_values
from hearthmark.models.branches import ALL_LEFT, Subtree, BootstrapSample, Splitter
from hearthmark.operators.blocks import Block, CachedBlocks, Sums
from hearthmark.operators.reshaping import create_local_df

# Trees preallocate every possible node, and bin indices must fit in one byte.
MAX_DEPTH = 16
MAX_BINS = ALL_LEFT + 1

_MAX_BRANCH_ROWS = 200_000
# Approximate total shuffle size per batch of trees, and shuffle read size per task.
_SHUFFLE_BYTES = 1 << 31
_TASK_BYTES = 1 << 26
# Expected fraction of rows that appear in a bootstrap sample.
_IN_BAG_FRACTION = 1 - math.exp(-1)

# Inverse CDF lookup table for Poisson(1). A lookup is faster than sampling the distribution.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

_FEATURES_SCHEMA = "feature int, thresholds array<double>, gain double"
_TREES_PER_BATCH = 16

# Tree ID -> node ID -> (feature, cut point), for the large nodes split so far.
_TopSplits = dict[int, dict[int, tuple[int, int]]]
# (tree ID, node ID)
_NodeKey = tuple[int, int]


class Tree(NamedTuple):
    """A tree with `features` and `cuts` indexed by node ID, and leaf `values` left to right."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls, splitter: Splitter) -> Self:
        n_leaves = 1 << splitter.max_depth
        feature_dtype = np.int16 if splitter.n_features < 1 << 15 else np.int32
        return cls(
            np.zeros(n_leaves, feature_dtype),
            np.full(n_leaves, ALL_LEFT, np.int16),
            np.zeros(n_leaves),
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        flat_bins = bins.ravel()
        offsets = np.arange(len(bins)) * bins.shape[1]
        nodes = np.ones(len(bins), np.intp)
        for _ in range(len(self.values).bit_length() - 1):
            goes_right = flat_bins.take(
                offsets + self.features.take(nodes)
            ) > self.cuts.take(nodes)
            nodes += nodes
            nodes += goes_right
        return self.values.take(nodes - len(self.values))


@dataclass(frozen=True)
class DeepForestModel:
    """An ensemble that averages `trees`, with bin `thresholds` and total `gains` per feature."""

    thresholds: Sequence[np.ndarray]
    gains: np.ndarray
    trees: Sequence[Tree]

    @property
    def divisor(self) -> int:
        """The divisor applied to the sum of the tree predictions."""
        return len(self.trees)

    def transform(self, df: DataFrame) -> DataFrame:
        thresholds = self.thresholds
        broadcast_trees = self._shared_trees
        divisor = self.divisor

        @arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            bins = _bin_features(features, thresholds)
            return pa.array(
                sum(tree.predict(bins) for tree in broadcast_trees.value) / divisor
            )

        return df.withColumn("prediction", predict_udf(vector_values(col("features"))))

    def importances(self, spark: SparkSession) -> np.ndarray:
        """Return each feature's fraction of the total split gain."""
        return self.gains / (self.gains.sum() or 1.0)

    def save(self, spark: SparkSession, path: str) -> None:
        features = {
            "feature": range(len(self.gains)),
            "thresholds": list(self.thresholds),
            "gain": self.gains,
        }
        create_local_df(spark, features, _FEATURES_SCHEMA).write.parquet(
            f"{path}/features"
        )
        rows = [
            {"tree": tree_id, **tree._asdict()}
            for tree_id, tree in enumerate(self.trees)
        ]
        batches = pa.Table.from_pylist(rows).to_batches(_TREES_PER_BATCH)
        spark.createDataFrame(pa.Table.from_batches(batches)).write.parquet(
            f"{path}/trees"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        features = spark.read.parquet(f"{path}/features").toArrow().sort_by("feature")
        trees = spark.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        return cls(
            _to_numpy_arrays(features["thresholds"]),
            features["gain"].to_numpy(),
            list(map(Tree, *(_to_numpy_arrays(trees[name]) for name in Tree._fields))),
        )

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.trees)


def fit_forest(
    rows: DataFrame,
    partitioned_df: DataFrame,
    n_rows: int,
    n_trees: int,
    splitter: Splitter,
    seed: int,
) -> DeepForestModel:
    """Fit a forest to `rows`. `partitioned_df` is the same data, deterministically partitioned."""
    thresholds = compute_bin_thresholds(rows, splitter.n_bins)
    n_leaves = 1 << splitter.max_depth
    trees = [Tree.unsplit(splitter) for _ in range(n_trees)]
    model = DeepForestModel(thresholds, np.zeros(splitter.n_features), trees)

    task = _PartitionTask(splitter, seed)
    bytes_per_tree = _IN_BAG_FRACTION * n_rows * (splitter.n_features + 9)
    n_batches = min(n_trees, math.ceil(n_trees * bytes_per_tree / _SHUFFLE_BYTES))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    with build_binned_blocks(partitioned_df, thresholds) as blocks:
        for tree_ids in np.array_split(np.arange(n_trees), n_batches):
            top_splits = _grow_top_levels(
                model, tree_ids.tolist(), blocks, task, n_rows
            )
            n_tasks = n_cores * math.ceil(
                len(tree_ids) * bytes_per_tree / _TASK_BYTES / n_cores
            )
            for (tree_id, _), subtree in blocks.regroup(
                partial(task.deal, top_splits), task.finish, n_tasks
            ):
                tree = trees[tree_id]
                tree.features[subtree.nodes], tree.cuts[subtree.nodes] = (
                    subtree.features,
                    subtree.cuts,
                )
                tree.values[subtree.leaves - n_leaves] = subtree.values
                model.gains[:] += subtree.gains
    return model


@dataclass(frozen=True)
class _PartitionTask:
    """Executor-side training steps. Bootstrap samples are regenerated from the seed, not stored."""

    splitter: Splitter
    seed: int

    def random_at(self, node_key: _NodeKey) -> np.random.Generator:
        return np.random.default_rng([self.seed % (1 << 64), 1, *node_key])

    def count(
        self,
        top_splits: _TopSplits,
        candidates: dict[_NodeKey, np.ndarray],
        partition_id: int,
        blocks: Iterator[Block],
    ) -> Sums:
        active_splits = {tree_id: top_splits[tree_id] for tree_id, _ in candidates}
        sums = {}
        for node_key, partition_sample, rows in self._branches(
            active_splits, partition_id, blocks
        ):
            if node_key in candidates:
                sample = partition_sample.take(rows)
                node_indices = np.zeros(len(rows), np.intp)
                histograms = self.splitter.histograms(
                    sample, node_indices, candidates[node_key]
                )
                sums[node_key] = np.array(list(histograms), float)
        return sums

    def deal(
        self, top_splits: _TopSplits, partition_id: int, blocks: Iterator[Block]
    ) -> Iterator[tuple[_NodeKey, Block]]:
        for (tree_id, node), partition_sample, rows in self._branches(
            top_splits, partition_id, blocks
        ):
            if len(rows):
                bins, draws, labels = partition_sample.take(rows)
                if node >> self.splitter.max_depth:
                    # Pre-aggregate leaves: they can be arbitrarily large and only need the mean.
                    mean, count = np.average(
                        labels, weights=draws, returned=True, keepdims=True
                    )
                    bins, draws, labels = bins[:1], count, mean
                yield (tree_id, node), (bins, draws, labels)

    def finish(self, node_key: _NodeKey, blocks: Sequence[Block]) -> Subtree:
        sample = BootstrapSample(*map(np.concatenate, zip(*blocks, strict=True)))
        return self.splitter.grow(sample, node_key[1], self.random_at(node_key))

    def _branches(
        self, top_splits: _TopSplits, partition_id: int, blocks: Iterator[Block]
    ) -> Iterator[tuple[_NodeKey, BootstrapSample, np.ndarray]]:
        """Route the partition's rows to the frontier nodes directly below `top_splits`.

        Yields each node's key, its tree's bootstrap sample of the partition, and its row indices.
        """
        columns = [np.concatenate(column) for column in zip(*blocks, strict=True)]
        if not columns:
            return
        bins, labels = columns
        bins_by_feature = np.ascontiguousarray(bins.T)
        for tree_id, tree_splits in top_splits.items():
            rng = np.random.default_rng(
                [self.seed % (1 << 64), 0, tree_id, partition_id]
            )
            draws = _POISSON_LOOKUP.take(
                rng.integers(len(_POISSON_LOOKUP), size=len(labels), dtype=np.uint16)
            )
            stack = [(1, np.flatnonzero(draws > 0))]
            while stack:
                node, rows = stack.pop()
                if node in tree_splits:
                    feature, cut = tree_splits[node]
                    goes_right = bins_by_feature[feature].take(rows) > cut
                    stack.append((2 * node, rows.compress(~goes_right)))
                    stack.append((2 * node + 1, rows.compress(goes_right)))
                else:
                    yield (tree_id, node), BootstrapSample(bins, draws, labels), rows


def _grow_top_levels(
    model: DeepForestModel,
    numbers: Sequence[int],
    blocks: CachedBlocks,
    task: _PartitionTask,
    n_rows: int,
) -> _TopSplits:
    """Split the large nodes of the trees with IDs in `numbers`, using one data pass per level."""
    splitter = task.splitter
    max_rows = min(_MAX_BRANCH_ROWS, 0.9 * n_rows)
    top_splits = {tree_id: {} for tree_id in numbers}
    large_nodes = [(tree_id, 1) for tree_id in numbers]
    for _ in range(splitter.max_depth):
        if not large_nodes:
            break
        candidates = {
            key: splitter.candidates(1, task.random_at(key)) for key in large_nodes
        }
        histograms, large_nodes = (
            blocks.sum(partial(task.count, top_splits, candidates)),
            [],
        )
        for (tree_id, node), node_candidates in candidates.items():
            best = splitter.best_splits(histograms[tree_id, node], node_candidates)
            feature, cut, gain, *sizes = (values.item() for values in best)
            tree = model.trees[tree_id]
            top_splits[tree_id][node] = tree.features[node], tree.cuts[node] = (
                feature,
                cut,
            )
            model.gains[feature] += gain
            large_nodes += [
                (tree_id, 2 * node + side) for side in (0, 1) if sizes[side] > max_rows
            ]
    return top_splits


def compute_bin_thresholds(rows: DataFrame, n_bins: int) -> list[np.ndarray]:
    """Compute quantile bin thresholds for each feature, using the same sample size as Spark ML."""
    hash_key = hash_uniform(col("listing_id"), "thresholds")
    keyed_df = rows.select(
        hash_key.alias("draw"), vector_values(col("features")).alias("features")
    )
    sample = keyed_df.orderBy("draw").limit(max(n_bins**2, 10_000)).toArrow()
    thresholds = []
    for column in as_matrix(sample["features"].combine_chunks()).T:
        values, counts = np.unique(column, return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > n_bins:
            ranks = np.arange(1, n_bins) * len(column) / n_bins
            lower_idx = np.unique(
                np.minimum(np.searchsorted(np.cumsum(counts), ranks), lower_idx[-1])
            )
        thresholds.append((values[lower_idx] + values[lower_idx + 1]) / 2)
    return thresholds


def build_binned_blocks(
    rows: DataFrame, thresholds: Sequence[np.ndarray]
) -> CachedBlocks:
    """Convert `rows` to cached blocks of binned features and labels."""
    input_df = rows.select(vector_values(col("features")), col("label").cast("double"))
    return CachedBlocks(input_df.toDF("features", "label"), partial(_block, thresholds))


def _bin_features(features: pa.Array, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    columns = zip(thresholds, as_matrix(features).T, strict=True)
    return np.column_stack(
        [np.searchsorted(*column).astype(np.uint8) for column in columns]
    )


def _block(thresholds: Sequence[np.ndarray], batch: pa.RecordBatch) -> Block:
    labels = batch["label"].to_numpy(zero_copy_only=False)
    if not (
        np.isfinite(labels).all() and np.isfinite(as_matrix(batch["features"])).all()
    ):
        raise ValueError("features and labels must be finite")
    return _bin_features(batch["features"], thresholds), labels


def _to_numpy_arrays(list_column: pa.ChunkedArray) -> list[np.ndarray]:
    return [entry.values.to_numpy() for entry in list_column]
