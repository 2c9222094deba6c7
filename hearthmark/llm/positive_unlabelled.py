"""Logistic regression trained only on positive and unlabelled examples (PU learning).

Based on Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator", 2017. With class prior p, the negative-class risk is estimated as the risk of labelling
the unlabelled examples negative, minus p times the risk of labelling the positives negative. A
flexible model can overfit and push this estimate below zero; when it does, the optimiser takes a
gradient ascent step on the estimate instead.
"""

from dataclasses import dataclass

import numpy as np

from hearthmark.llm.additive_model import sigmoid


@dataclass(frozen=True)
class BinaryRows:
    """A sparse binary matrix in coordinate (COO) format: the row and column of each nonzero."""

    n_rows: int
    n_columns: int
    rows: np.ndarray
    columns: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row; the last weight is the bias."""
        return np.bincount(self.rows, weights[self.columns], self.n_rows) + weights[-1]

    def mean_gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each row's margin."""
        column_grads = np.bincount(
            self.columns, margin_grads[self.rows], self.n_columns
        )
        return np.append(column_grads, margin_grads.sum()) / self.n_rows


@dataclass(frozen=True)
class Risk:
    """One class's contribution to the expected loss, with its gradient."""

    value: float
    gradient: np.ndarray


def class_risks(
    weights: np.ndarray, positives: BinaryRows, unlabelled: BinaryRows, prior: float
) -> tuple[Risk, Risk]:
    """Return the positive-class risk and a prior-corrected estimate of the negative-class risk."""

    def mean_loss(features: BinaryRows, label: int) -> tuple[float, np.ndarray]:
        neg_margins = -label * features.margins(weights)
        return np.logaddexp(0, neg_margins).mean(), features.mean_gradient(
            -label * sigmoid(neg_margins)
        )

    negative_label_terms = zip(mean_loss(unlabelled, -1), mean_loss(positives, -1))
    return (
        Risk(*(prior * term for term in mean_loss(positives, 1))),
        Risk(
            *(
                unl_term - prior * pos_term
                for unl_term, pos_term in negative_label_terms
            )
        ),
    )


def fit_non_negative_pu(
    positives: BinaryRows,
    unlabelled: BinaryRows,
    prior: float,
    steps: int = 300,
    learning_rate: float = 0.2,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Minimise the non-negative risk with RMSprop and return the weights followed by the bias.

    Features are evidence for the positive class, so all weights except the bias are constrained to
    be non-negative. `l2_penalty` is the regularisation strength, relative to the summed loss of
    the positives.
    """
    weights = np.append(np.zeros(positives.n_columns), np.log(prior / (1 - prior)))
    if not positives.n_rows or not unlabelled.n_rows:
        return weights
    weight_decay = np.append(
        np.full(positives.n_columns, l2_penalty * prior / positives.n_rows), 0
    )
    mean_square = np.zeros_like(weights)
    for step in range(1, steps + 1):
        positive_risk, negative_risk = class_risks(
            weights, positives, unlabelled, prior
        )
        if negative_risk.value >= 0:
            gradient = (
                positive_risk.gradient + negative_risk.gradient + weight_decay * weights
            )
        else:
            gradient = -negative_risk.gradient + weight_decay * weights
        mean_square += (gradient**2 - mean_square) / min(step, 50)
        weights -= (
            learning_rate
            * (1 - step / steps)
            * gradient
            / (np.sqrt(mean_square) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
