"""Architectures of the two price networks. A saved model references its architecture by name."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from hearthmark.models.neural.layers import (
    BatchNorm,
    Dense,
    Dropout,
    Layer,
    Relu,
    Residual,
    Sequential,
    BatchContext,
    Weights,
)

_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Architecture:
    """A network's layers and the names of the dense layers excluded from L2 regularisation."""

    layers: Layer
    unpenalised: tuple[str, ...] = ()

    def initial_weights(self, n_features: int, seed: int) -> Weights:
        weights: Weights = {}
        self.layers.initialise(weights, n_features, np.random.default_rng(seed))
        return weights

    def penalised(self, weight_names: Iterable[str]) -> list[str]:
        excluded = {f"{layer}.kernel" for layer in self.unpenalised}
        return [
            name
            for name in weight_names
            if name.endswith(".kernel") and name not in excluded
        ]

    def outputs(self, weights: Weights, features: np.ndarray) -> np.ndarray:
        """Run batched inference and return one output per row of `features`."""
        batches = np.array_split(
            features, math.ceil(len(features) / _SCORING_BATCH_SIZE)
        )
        return np.concatenate(
            [self.layers(batch, BatchContext(weights))[0][:, 0] for batch in batches]
        )


def _dense_batch_norm(name: str, units: int) -> Layer:
    return Sequential(Dense(name, units), BatchNorm(name))


def _hidden_block(name: str, units: int, dropout: float) -> Layer:
    return Sequential(_dense_batch_norm(name, units), Relu(), Dropout(dropout))


def _residual_block(name: str, units: int, dropout: float) -> Layer:
    body = Sequential(
        _hidden_block(f"{name}_in", units, dropout),
        _dense_batch_norm(f"{name}_out", units),
    )
    return Sequential(Residual(body, shortcut=Dense(f"{name}_shortcut", units)), Relu())


ARCHITECTURES = {
    "perceptron": Architecture(
        Sequential(
            Dense("wide", 256),
            Relu(),
            Dense("middle", 128),
            Relu(),
            Dense("narrow", 64),
            Relu(),
            Dense("output", 1),
        )
    ),
    "residual": Architecture(
        Sequential(
            _hidden_block("entry", 512, dropout=0.30),
            _residual_block("upper", 256, dropout=0.30),
            _residual_block("lower", 128, dropout=0.21),
            _hidden_block("exit", 64, dropout=0.15),
            Dense("head", 32),
            Relu(),
            Dense("output", 1),
        ),
        unpenalised=("head", "output"),
    ),
}
