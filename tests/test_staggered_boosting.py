"""Tests for large boosted ensembles on synthetic data, against Spark ML and expected leaf values."""

from dataclasses import replace

import numpy as np
import pytest
from hearthmark.models.trees import GradientBoosting
from hearthmark.operators.blocks import CachedBlocks
from tests.helpers import make_labelled_df, collect_predictions, compute_r2

RNG = np.random.default_rng(3)
FEATURES = RNG.integers([40, 40, 2, 5, 1], size=(12_000, 5)).astype(float)
LABELS = (
    np.sin(FEATURES[:, 0] / 5)
    + FEATURES[:, 1] * FEATURES[:, 2] / 20
    + FEATURES[:, 3] / 4
) + RNG.normal(5, 0.1, len(FEATURES))
BOOSTING = GradientBoosting(n_trees=12, max_depth=3, learning_rate=0.05, row_share=1.0)


@pytest.fixture(scope="module")
def rows(spark):
    return make_labelled_df(spark, FEATURES, LABELS)


def fit_staggered(boosting, df):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("hearthmark.models.trees._MAX_SPARK_ML_TREE_ROWS", 0)
        return boosting.fit(df)


def test_each_tree_adds_one_pass_and_fits_residuals_of_previous_trees(
    rows, monkeypatch
):
    original_sum, passes = CachedBlocks.sum, []
    monkeypatch.setattr(
        CachedBlocks, "sum", lambda *args: passes.append(1) or original_sum(*args)
    )
    model = fit_staggered(BOOSTING, rows)
    assert (len(model.trees), len(passes)) == (12, 16)

    bins = np.column_stack(list(map(np.searchsorted, model.thresholds, FEATURES.T)))
    residuals = LABELS
    for tree, rate in zip(model.trees, [1] + [0.05] * 11, strict=True):
        predictions = tree.predict(bins)
        for leaf_value in np.unique(predictions):
            assert leaf_value == pytest.approx(
                rate * residuals[predictions == leaf_value].mean(), 1e-5, 1e-6
            )
        residuals = residuals - predictions
    spark_ml_predictions = collect_predictions(BOOSTING.fit(rows), rows)
    assert (
        compute_r2(LABELS, collect_predictions(model, rows))
        > compute_r2(LABELS, spark_ml_predictions) - 0.01
    )


@pytest.mark.parametrize("share", [{"row_share": 0.5}, {"feature_share": 0.4}])
def test_subsampling_depends_on_seed_not_partitioning(rows, share):
    boosting = replace(BOOSTING, n_trees=2, max_depth=2, **share)
    baseline, actual = (
        collect_predictions(fit_staggered(boosting, rows.repartition(n)), rows)
        for n in (1, 7)
    )
    np.testing.assert_array_equal(baseline, actual)
    assert not np.allclose(
        baseline,
        collect_predictions(fit_staggered(replace(boosting, seed=7), rows), rows),
    )
