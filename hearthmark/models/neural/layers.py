"""The layers that the price networks are made of, as applied to one batch inside a task.

Layers hold no weights. Calling one returns its output and a function that takes the gradient of
that output, records the gradients of the layer's weights, and returns the gradient of its input.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]
Result = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]


@dataclass
class BatchContext:
    """One batch's way through a network. It is a training step if it has a `random` source.

    Arrays that `gradients` already holds are overwritten in place.
    """

    weights: Weights
    random: np.random.Generator | None = None
    gradients: Weights = field(default_factory=dict)

    def record(
        self, name: str, operation: Callable, *operands: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of some weights by a numpy operation."""
        self.gradients[name] = operation(*operands, out=self.gradients.get(name))
        return self.gradients[name]


class Layer:
    def initialise(
        self, weights: Weights, n_inputs: int, random: np.random.Generator
    ) -> int:
        """Add the layer's starting weights, and return its number of outputs."""
        return n_inputs

    def __call__(self, x: np.ndarray, step: BatchContext) -> Result:
        raise NotImplementedError


class Dense(Layer):
    def __init__(self, name: str, units: int) -> None:
        self.kernel = f"{name}.kernel"
        self.bias = f"{name}.bias"
        self.units = units

    def initialise(
        self, weights: Weights, n_inputs: int, random: np.random.Generator
    ) -> int:
        limit = np.sqrt(6 / (n_inputs + self.units))
        kernel = random.uniform(-limit, limit, (n_inputs, self.units))
        weights[self.kernel] = kernel.astype(np.float32)
        weights[self.bias] = random.uniform(-limit, limit, self.units).astype(
            np.float32
        )
        return self.units

    def __call__(self, x: np.ndarray, step: BatchContext) -> Result:
        kernel = step.weights[self.kernel]

        def backward(gradient: np.ndarray) -> np.ndarray:
            step.record(self.kernel, np.matmul, x.T, gradient)
            step.record(self.bias, np.add.reduce, gradient)
            return gradient @ kernel.T

        outputs = x @ kernel
        outputs += step.weights[self.bias]
        return outputs, backward


class BatchNorm(Layer):
    """Normalises by the batch while training, and by running averages of the batches otherwise."""

    _EPSILON = 1e-3
    _MOMENTUM = 0.9

    def __init__(self, name: str) -> None:
        self.names = tuple(
            f"{name}.{part}" for part in ("gain", "shift", "mean", "variance")
        )

    def initialise(
        self, weights: Weights, n_inputs: int, random: np.random.Generator
    ) -> int:
        for name, start in zip(self.names, (1, 0, 0, 1), strict=True):
            weights[name] = np.full(n_inputs, start, np.float32)
        return n_inputs

    def __call__(self, x: np.ndarray, step: BatchContext) -> Result:
        gain, shift, mean, variance = (step.weights[name] for name in self.names)
        if step.random is None:
            centred = x - mean
        else:
            running_mean, running_variance = mean, variance
            mean = x.mean(axis=0)
            centred = x - mean
            variance = np.square(centred).mean(axis=0)
            running_mean += (1 - self._MOMENTUM) * (mean - running_mean)
            running_variance += (1 - self._MOMENTUM) * (variance - running_variance)
        inverse_std = 1 / np.sqrt(variance + self._EPSILON)
        normalised = np.multiply(centred, inverse_std, out=centred)

        def backward(gradient: np.ndarray) -> np.ndarray:
            work = gradient * normalised
            of_gain = step.record(self.names[0], np.add.reduce, work)
            of_shift = step.record(self.names[1], np.add.reduce, gradient)
            np.multiply(normalised, of_gain, out=work)
            work += of_shift
            work /= len(x)
            np.subtract(gradient, work, out=work)
            work *= gain * inverse_std
            return work

        outputs = normalised * gain
        outputs += shift
        return outputs, backward


class Relu(Layer):
    def __call__(self, x: np.ndarray, step: BatchContext) -> Result:
        return np.maximum(x, 0), lambda gradient: gradient * (x > 0)


class Dropout(Layer):
    def __init__(self, rate: float) -> None:
        self.rate = rate

    def __call__(self, x: np.ndarray, step: BatchContext) -> Result:
        if step.random is None:
            return x, lambda gradient: gradient
        kept = step.random.random(x.shape, np.float32) >= self.rate
        mask = kept * np.float32(1 / (1 - self.rate))
        return x * mask, lambda gradient: gradient * mask


class Sequential(Layer):
    def __init__(self, *layers: Layer) -> None:
        self.layers = layers

    def initialise(
        self, weights: Weights, n_inputs: int, random: np.random.Generator
    ) -> int:
        for layer in self.layers:
            n_inputs = layer.initialise(weights, n_inputs, random)
        return n_inputs

    def __call__(self, x: np.ndarray, step: BatchContext) -> Result:
        backwards = []
        for layer in self.layers:
            x, layer_backward = layer(x, step)
            backwards.append(layer_backward)

        def backward(gradient: np.ndarray) -> np.ndarray:
            for layer_backward in reversed(backwards):
                gradient = layer_backward(gradient)
            return gradient

        return x, backward


class Residual(Layer):
    """The sum of two paths from the same input."""

    def __init__(self, body: Layer, shortcut: Layer) -> None:
        self.body, self.shortcut = body, shortcut

    def initialise(
        self, weights: Weights, n_inputs: int, random: np.random.Generator
    ) -> int:
        self.shortcut.initialise(weights, n_inputs, random)
        return self.body.initialise(weights, n_inputs, random)

    def __call__(self, x: np.ndarray, step: BatchContext) -> Result:
        body, body_backward = self.body(x, step)
        shortcut, shortcut_backward = self.shortcut(x, step)

        def backward(gradient: np.ndarray) -> np.ndarray:
            return body_backward(gradient) + shortcut_backward(gradient)

        return body + shortcut, backward
