"""Tests for linear and tree models on synthetic data, using closed forms and optimality checks."""

from dataclasses import replace

import numpy as np
import pytest

from hearthmark.functions.price_rules import USD_RULE_WEIGHTS
from hearthmark.models.linear import Huber, Lasso, LeastSquares, Ridge
from hearthmark.models.trees import GradientBoosting, RandomForest
from tests.helpers import make_labelled_df, collect_predictions, to_pandas

RNG = np.random.default_rng(1)
N_ROWS = 600
_INDEPENDENT_FEATURES = RNG.normal(size=(N_ROWS, 4))
# The fifth feature is the sum of two others, and the sixth is constant.
FEATURES = np.column_stack(
    [
        _INDEPENDENT_FEATURES,
        _INDEPENDENT_FEATURES[:, 0] + _INDEPENDENT_FEATURES[:, 1],
        np.zeros(N_ROWS),
    ]
)
LABELS = (
    3 + _INDEPENDENT_FEATURES @ [2, -1, 0.5, 0] + RNG.normal(scale=0.3, size=N_ROWS)
)
STEPPED_LABELS = 5.0 * (_INDEPENDENT_FEATURES[:, 2] > 0) + np.abs(
    _INDEPENDENT_FEATURES[:, 3]
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_labelled_df(spark, FEATURES, LABELS)


def test_least_squares_handles_collinear_and_constant_features(rows):
    design_matrix = np.column_stack([FEATURES, np.ones(N_ROWS)])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, LABELS)[0]
    np.testing.assert_allclose(
        collect_predictions(LeastSquares().fit(rows), rows), expected, atol=1e-7
    )


def test_least_squares_recovers_usd_price_rule_weights(spark):
    weights = np.array(list(USD_RULE_WEIGHTS.values()))
    features = RNG.random((200, len(weights))) * [4000, 7, 5, 60, 10, 30, 1, 4]
    model = LeastSquares().fit(
        make_labelled_df(spark, features, 300_000 + features @ weights)
    )
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], [*weights, 300_000]
    )


def test_ridge_penalty_is_relative_to_sum_of_squared_errors(rows):
    centred = FEATURES - FEATURES.mean(axis=0)
    expected = np.linalg.solve(centred.T @ centred + 50 * np.eye(6), centred.T @ LABELS)
    model = Ridge(alpha=50).fit(rows)
    np.testing.assert_allclose(model.coefficients, expected, atol=1e-5)
    assert (LABELS - collect_predictions(model, rows)).mean() == pytest.approx(
        0, abs=1e-9
    )


def test_lasso_satisfies_optimality_conditions(rows):
    model = Lasso(alpha=0.1, max_iterations=5000).fit(rows)
    coefficients = model.coefficients
    neg_gradient = FEATURES.T @ (LABELS - collect_predictions(model, rows)) / N_ROWS
    is_active = coefficients != 0
    assert not is_active[3]
    np.testing.assert_allclose(
        neg_gradient[is_active], 0.1 * np.sign(coefficients[is_active]), atol=1e-4
    )
    assert (np.abs(neg_gradient[~is_active]) <= 0.1 + 1e-4).all()


def test_huber_converges_and_is_robust_to_outliers(spark):
    labels = LABELS + 200 * (np.arange(N_ROWS) % 20 == 0)
    df = make_labelled_df(spark, FEATURES, labels)
    predictions = collect_predictions(Huber(threshold=1).fit(df), df)
    clipped_residuals = np.clip(labels - predictions, -1, 1)
    np.testing.assert_allclose(
        [*(FEATURES.T @ clipped_residuals / N_ROWS), clipped_residuals.mean()],
        0,
        atol=2e-3,
    )
    assert np.median(np.abs(LABELS - predictions)) < 0.3


def test_fit_raises_on_empty_input(rows):
    with pytest.raises(ValueError, match="no rows"):
        LeastSquares().fit(rows.where("false"))


def test_boosting_applies_learning_rate_and_reports_gain_importances(spark):
    features = np.array([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    df = make_labelled_df(spark, features, features @ [3, 1])
    model = GradientBoosting(
        n_trees=2, max_depth=1, learning_rate=0.1, row_share=1.0
    ).fit(df)
    # The first tree splits on the first feature, leaving residuals of 0.5 for the second tree.
    np.testing.assert_allclose(collect_predictions(model, df), [0.45, 0.55, 3.45, 3.55])
    gains = np.array([1.5**2, 0.5**2 - 0.45**2])
    np.testing.assert_allclose(model.importances(spark), gains / gains.sum())


def test_forest_averages_distinct_trees_across_subforests(rows):
    forest = RandomForest(
        n_trees=7,
        max_depth=15,
        min_rows_per_leaf=2,
        features_per_split="sqrt",
        n_groves=3,
    ).fit(rows)
    trees = [tree for subforest in forest.groves for tree in subforest.trees]
    tree_predictions = np.array([collect_predictions(tree, rows) for tree in trees])
    assert len(np.unique(tree_predictions, axis=0)) == 7
    np.testing.assert_allclose(
        collect_predictions(forest, rows), tree_predictions.mean(axis=0)
    )


def test_leaf_size_stays_small_on_large_input(spark, tmp_path):
    features = np.random.default_rng(0).random((24_000, 3))
    df = make_labelled_df(spark, features, features.sum(axis=1))
    forest = RandomForest(
        n_trees=2, max_depth=15, min_rows_per_leaf=2, features_per_split="all"
    )
    tree = replace(forest, n_groves=1).fit(df).groves[0].trees[0]
    tree.save(f"{tmp_path}/tree")
    leaves = to_pandas(
        spark.read.parquet(f"{tmp_path}/tree/data").where("leftChild < 0")
    )
    assert len(leaves) > 2000
    assert leaves["rawCount"].min() == 2


@pytest.mark.parametrize(
    "regressor",
    [
        RandomForest(
            4, max_depth=4, min_rows_per_leaf=2, features_per_split="sqrt", n_groves=2
        ),
        GradientBoosting(n_trees=2, max_depth=3, learning_rate=0.3, row_share=0.5),
    ],
)
def test_tree_models_are_independent_of_partitioning(rows, regressor):
    expected, actual = (
        collect_predictions(regressor.fit(rows.repartition(n)), rows) for n in (1, 7)
    )
    np.testing.assert_array_equal(expected, actual)
