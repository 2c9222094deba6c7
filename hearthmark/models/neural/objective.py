"""The training objective and its per-batch gradients."""

import math
from dataclasses import dataclass

import numpy as np

from hearthmark.models.neural.architectures import Architecture
from hearthmark.models.neural.layers import BatchContext, Weights


@dataclass(frozen=True)
class Objective:
    """Mean Huber loss plus `l2` times the sum of squares of the regularised weights.

    With the default infinite threshold, the loss is half the squared error. The gradient of each
    weight array is clipped to a norm of at most `max_gradient_norm`.
    """

    l2: float
    huber_threshold: float = math.inf
    max_gradient_norm: float = math.inf

    def losses(self, errors: np.ndarray) -> np.ndarray:
        abs_errors = np.abs(errors)
        quadratic = np.minimum(abs_errors, self.huber_threshold)
        return quadratic * (abs_errors - quadratic / 2)

    def penalty(self, architecture: Architecture, weights: Weights) -> float:
        penalised_names = architecture.penalised(weights)
        return self.l2 * sum(
            float(np.square(weights[name]).sum()) for name in penalised_names
        )

    def backpropagate(
        self,
        architecture: Architecture,
        features: np.ndarray,
        labels: np.ndarray,
        ctx: BatchContext,
    ) -> np.ndarray:
        """Store one batch's gradients in `ctx` and return its prediction errors."""
        outputs, backward = architecture.layers(features, ctx)
        errors = outputs[:, 0] - labels
        loss_gradients = np.clip(errors, -self.huber_threshold, self.huber_threshold)
        backward(loss_gradients[:, None] / len(errors))

        for name in architecture.penalised(ctx.gradients):
            ctx.gradients[name] += 2 * self.l2 * ctx.weights[name]
        if math.isfinite(self.max_gradient_norm):
            for gradient in ctx.gradients.values():
                norm_ratio = float(np.linalg.norm(gradient)) / self.max_gradient_norm
                if norm_ratio > 1:
                    gradient /= norm_ratio
        return errors
