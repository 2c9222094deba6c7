"""Tests for per-subtree forest training on synthetic data, against exhaustive search and Spark ML."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from hearthmark.models import deep_forest, trees
from hearthmark.models.branches import BootstrapSample, Splitter
from hearthmark.operators.blocks import CachedBlocks
from tests.helpers import make_labelled_df, collect_predictions, compute_r2

RNG = np.random.default_rng(3)
FEATURES = np.column_stack([RNG.normal(size=(3000, 3)), np.zeros(3000)])
LABELS = 5.0 * (FEATURES[:, 2] > 0) + np.abs(FEATURES[:, 1]) + RNG.normal(0, 0.3, 3000)
FOREST = trees.RandomForest(
    8, max_depth=7, min_rows_per_leaf=2, features_per_split="all"
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_labelled_df(spark, FEATURES, LABELS)


@pytest.fixture
def small_branches(monkeypatch):
    """Lower the size limits and fail any task that receives more rows than the per-subtree limit."""
    original_regroup = CachedBlocks.regroup

    def regroup_with_size_check(blocks, partition_fn, reduce_fn, n_tasks):
        def check_and_reduce(key, chunks):
            if sum(len(labels) for _, _, labels in chunks) > 800:
                raise ValueError("the branch is too large")
            return reduce_fn(key, chunks)

        return original_regroup(blocks, partition_fn, check_and_reduce, n_tasks)

    monkeypatch.setattr(CachedBlocks, "regroup", regroup_with_size_check)
    monkeypatch.setattr(deep_forest, "_MAX_BRANCH_ROWS", 800)
    monkeypatch.setattr(trees, "_MAX_SPARK_ML_LEAVES", 0)
    monkeypatch.setattr(trees, "_DEEP_FOREST_LAYOUT", trees._TaskLayout(1000, 3, 1000))


def exhaustive_leaves(bins, labels, depth, node=1):
    split_masks = [
        column > threshold for column in bins.T for threshold in np.unique(column)
    ]
    valid_masks = [
        right_mask
        for right_mask in split_masks
        if min(right_mask.sum(), (~right_mask).sum()) >= 5
    ]
    if depth == 0 or not valid_masks:
        return {node << depth: labels.mean()}
    right_mask = min(
        valid_masks,
        key=lambda mask: sum(labels[m].var() * m.sum() for m in (mask, ~mask)),
    )
    return {
        **exhaustive_leaves(
            bins[~right_mask], labels[~right_mask], depth - 1, 2 * node
        ),
        **exhaustive_leaves(
            bins[right_mask], labels[right_mask], depth - 1, 2 * node + 1
        ),
    }


def test_subtree_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    bins = rng.integers(16, size=(300, 3), dtype=np.uint8)
    weights = rng.integers(1, 4, 300)
    labels = bins[:, 0] + rng.normal(size=300)
    subtree = Splitter(3, 3, 16, 5, 4).grow(
        BootstrapSample(bins, weights, labels), 1, rng
    )
    expected = exhaustive_leaves(
        bins.repeat(weights, axis=0), labels.repeat(weights), 4
    )
    assert dict(zip(subtree.leaves.tolist(), subtree.values)) == pytest.approx(expected)


def test_large_forest_avoids_per_node_histogram_shuffle(rows, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("grown node by node")
    )
    model = replace(FOREST, n_trees=340, max_depth=11, features_per_split="sqrt").fit(
        rows
    )
    predictions = collect_predictions(model, rows)
    assert len({tree.values.tobytes() for tree in model.trees}) == 340
    assert LABELS.min() <= predictions.min() and predictions.max() <= LABELS.max()
    assert compute_r2(LABELS, predictions) > 0.98


def test_large_group_of_identical_rows_is_not_shuffled_to_one_task(
    spark, small_branches
):
    features = (np.arange(3000) % 10 == 0).astype(float)[:, None]
    train_df = make_labelled_df(spark, features, 2 + features[:, 0])
    model = replace(FOREST, max_depth=3).fit(train_df)
    np.testing.assert_allclose(collect_predictions(model, train_df), 2 + features[:, 0])


def test_deep_level_histograms_are_computed_in_node_batches(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(64, size=(20_000, 6), dtype=np.uint8)
    sample = BootstrapSample(bins, rng.integers(1, 4, len(bins)), bins @ rng.random(6))
    original_histograms = Splitter.histograms
    batch_sizes = []

    def spy_histograms(splitter, rows, node_indices, candidates):
        batch_sizes.append(candidates.shape[1])
        return original_histograms(splitter, rows, node_indices, candidates)

    def grow_subtree():
        return Splitter(6, 3, 64, 2, 12).grow(sample, 1, np.random.default_rng(1))

    monkeypatch.setattr(Splitter, "histograms", spy_histograms)
    subtree = grow_subtree()
    assert max(batch_sizes) == 256
    monkeypatch.setattr("hearthmark.models.branches._NODES_AT_ONCE", 1 << 12)
    np.testing.assert_equal(grow_subtree(), subtree)
    assert max(batch_sizes) > 1000
