"""Tests that the full catalog has the expected hyperparameters and passes them to the estimators."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from hearthmark.models import catalog
from hearthmark.models.catalog import FULL_CATALOG
from hearthmark.models.linear import Huber, Lasso, LeastSquares, Ridge
from hearthmark.models.neural.architectures import ARCHITECTURES
from hearthmark.models.neural.layers import Dense, Dropout, Residual, Sequential
from hearthmark.models.neural.objective import Objective
from hearthmark.models.neural.schedule import Schedule
from tests.helpers import make_labelled_df


@pytest.fixture
def estimators_of(spark, monkeypatch):
    """Return a function that captures the Spark ML estimators a regressor would fit."""
    captured = []
    for estimator_cls in (RandomForestRegressor, GBTRegressor):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda estimator, _: captured.append(estimator)
        )

    def capture_estimators(regressor):
        regressor.fit(make_labelled_df(spark, np.eye(2), np.ones(2)))
        return captured

    return capture_estimators


def flatten_layers(layer):
    if isinstance(layer, Sequential):
        return [leaf for sublayer in layer.layers for leaf in flatten_layers(sublayer)]
    return flatten_layers(layer.body) if isinstance(layer, Residual) else [layer]


@pytest.mark.parametrize(
    ("models", "n_trees", "features"),
    [(FULL_CATALOG.main, 300, "sqrt"), (FULL_CATALOG.markets, 200, "all")],
)
def test_random_forest_hyperparameters(estimators_of, models, n_trees, features):
    subforests = estimators_of(models[catalog.FOREST])
    assert sum(subforest.getNumTrees() for subforest in subforests) == n_trees
    assert len({subforest.getSeed() for subforest in subforests}) == len(subforests)
    for subforest in subforests:
        assert (subforest.getMaxDepth(), subforest.getMaxBins()) == (15, 128)
        assert (
            subforest.getMinInstancesPerNode(),
            subforest.getMinWeightFractionPerNode(),
        ) == (2, 0)
        assert (subforest.getFeatureSubsetStrategy(), subforest.getBootstrap()) == (
            features,
            True,
        )


@pytest.mark.parametrize(
    ("regressor", "n_trees", "depth", "feature_share"),
    [
        (FULL_CATALOG.main[catalog.BOOSTING], 300, 6, "1.0"),
        (FULL_CATALOG.main[catalog.COLUMN_SAMPLED_BOOSTING], 500, 6, "0.8"),
        (FULL_CATALOG.markets[catalog.BOOSTING], 200, 5, "1.0"),
    ],
)
def test_gradient_boosting_hyperparameters(
    estimators_of, regressor, n_trees, depth, feature_share
):
    (gbt,) = estimators_of(regressor)
    assert (gbt.getMaxIter(), gbt.getMaxDepth()) == (n_trees, depth)
    assert (2 * gbt.getStepSize(), gbt.getSubsamplingRate()) == (0.05, 0.8)
    assert gbt.getFeatureSubsetStrategy() == feature_share


def test_linear_hyperparameters_and_candidate_models():
    names = (catalog.LINEAR, catalog.RIDGE, catalog.LASSO, catalog.HUBER)
    expected = [LeastSquares(), Ridge(alpha=1), Lasso(0.001, 5000), Huber(threshold=1)]
    assert [FULL_CATALOG.main[name] for name in names] == expected
    assert list(FULL_CATALOG.contenders) == [
        *names[:3],
        catalog.FOREST,
        catalog.BOOSTING,
    ]


def test_residual_network_hyperparameters():
    network = FULL_CATALOG.main[catalog.DEEP_LEARNING]
    assert network.objective == Objective(
        l2=1e-4, huber_threshold=1, max_gradient_norm=1
    )
    assert network.schedule == Schedule(150, 20, 8, initial_rate=1e-3, min_rate=1e-6)
    assert (network.batch_size, network.validate_with_penalty) == (128, True)
    layers = flatten_layers(ARCHITECTURES[network.architecture].layers)
    units = [layer.units for layer in layers if isinstance(layer, Dense)]
    assert units == [512, 256, 256, 128, 128, 64, 32, 1]
    assert [layer.rate for layer in layers if isinstance(layer, Dropout)] == [
        0.3,
        0.3,
        0.21,
        0.15,
    ]
    assert Counter(type(layer).__name__ for layer in layers)["BatchNorm"] == 6


def test_market_network_hyperparameters():
    network = FULL_CATALOG.markets[catalog.NEURAL_NETWORK]
    assert network.objective == Objective(l2=0.01 / 400)
    assert network.schedule == Schedule(max_epochs=1000, patience=25)
    layers = flatten_layers(ARCHITECTURES[network.architecture].layers)
    assert [layer.units for layer in layers if isinstance(layer, Dense)] == [
        256,
        128,
        64,
        1,
    ]
