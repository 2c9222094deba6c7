"""Linear models with an unpenalised intercept.

Executors aggregate the feature cross-products in one pass, and the model is solved from that small
matrix. The sums are additive across folds, so cross-validation also takes a single pass.
"""

import json
import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from hearthmark.functions.error_metrics import mean_huber_loss
from hearthmark.functions.vectors import array_literal, vector_values
from hearthmark.operators.moments import WeightedMoments, compute_moments
from hearthmark.sources.storage import StoragePath

logger = logging.getLogger(__name__)

# Directions with less than this fraction of the largest variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12
_LASSO_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    coefficients: np.ndarray
    intercept: float

    def transform(self, df: DataFrame) -> DataFrame:
        values_df = df.withColumn("_values", vector_values(col("features")))
        return values_df.withColumn("prediction", expr(self.formula("_values"))).drop(
            "_values"
        )

    def formula(self, array_col: str) -> str:
        """Build the prediction as a SQL expression over an array column of features.

        An expanded sum with dozens of terms would generate a method too large for the JVM to
        compile.
        """
        terms = f"zip_with({array_col}, {array_literal(self.coefficients)}, (_x, _w) -> _x * _w)"
        return (
            f"aggregate({terms}, {self.intercept:.17e}, (_sum, _term) -> _sum + _term)"
        )

    def importances(self, spark: SparkSession) -> np.ndarray:
        """Return the absolute coefficients, which are comparable for standardised features."""
        return np.abs(self.coefficients)

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            "coefficients": self.coefficients.tolist(),
            "intercept": self.intercept,
        }
        StoragePath(spark, f"{path}/linear.json").write_bytes(
            json.dumps(params).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = json.loads(StoragePath(spark, f"{path}/linear.json").read_bytes())
        return cls(np.array(params["coefficients"]), params["intercept"])


class MomentRegressor(ABC):
    """Base class for regressors that can be fitted from the data's moments alone."""

    def fit(self, df: DataFrame) -> LinearModel:
        return self.solve(compute_moments(df))

    def solve(self, moments: WeightedMoments) -> LinearModel:
        covariance = moments.covariance
        means = moments.means
        coefficients = self._coefficients(
            covariance[:-1, :-1], covariance[-1, :-1], moments.weight
        )
        return LinearModel(coefficients, float(means[-1] - means[:-1] @ coefficients))

    @abstractmethod
    def _coefficients(
        self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_rows: float
    ) -> np.ndarray:
        """Solve for the coefficients from the feature-feature and feature-label covariances."""


@dataclass(frozen=True)
class LeastSquares(MomentRegressor):
    """Minimises the sum of squared errors.

    If features are collinear, it returns the solution whose standardised coefficients have the
    minimum norm.
    """

    def _coefficients(
        self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_rows: float
    ) -> np.ndarray:
        scales = np.sqrt(np.where(cov_xx.diagonal() > 0, cov_xx.diagonal(), 1))
        correlations = cov_xx / np.outer(scales, scales)
        return (
            np.linalg.lstsq(
                correlations, cov_xy / scales, rcond=_COLLINEARITY_TOLERANCE
            )[0]
            / scales
        )


@dataclass(frozen=True)
class Ridge(MomentRegressor):
    """Minimises the sum of squared errors plus `alpha` times the sum of squared coefficients."""

    alpha: float

    def _coefficients(
        self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_rows: float
    ) -> np.ndarray:
        return np.linalg.solve(
            cov_xx + self.alpha / n_rows * np.eye(len(cov_xx)), cov_xy
        )


@dataclass(frozen=True)
class Lasso(MomentRegressor):
    """Minimises half the mean squared error plus `alpha` times the sum of absolute coefficients."""

    alpha: float
    max_iterations: int

    def _coefficients(
        self, cov_xx: np.ndarray, cov_xy: np.ndarray, n_rows: float
    ) -> np.ndarray:
        coefficients = np.zeros(len(cov_xx))
        for _ in range(self.max_iterations):
            previous = coefficients.copy()
            for i in np.flatnonzero(cov_xx.diagonal() > 0):
                rho = (
                    cov_xy[i]
                    - cov_xx[i] @ coefficients
                    + cov_xx[i, i] * coefficients[i]
                )
                coefficients[i] = (
                    rho - min(max(rho, -self.alpha), self.alpha)
                ) / cov_xx[i, i]
            if (
                np.abs(coefficients - previous).max()
                <= _LASSO_TOLERANCE * np.abs(previous).max()
            ):
                break
        return coefficients


@dataclass(frozen=True)
class Huber:
    """Minimises the mean Huber loss with a fixed threshold by iteratively reweighted least squares.

    Spark ML's Huber loss scales its threshold with the residuals, which is a different objective.
    """

    threshold: float
    max_iterations: int = 100
    tolerance: float = 1e-5

    def fit(self, df: DataFrame) -> LinearModel:
        residual = col("label") - col("prediction")
        weight = self.threshold / greatest(F.abs(residual), lit(self.threshold))

        model = LeastSquares().fit(df)
        previous_loss = float("inf")
        for _ in range(self.max_iterations):
            scored_df = model.transform(df)
            loss = scored_df.agg(mean_huber_loss(residual, self.threshold)).first()[0]
            if loss >= previous_loss * (1 - self.tolerance):
                return model
            model = LeastSquares().solve(compute_moments(scored_df, weight))
            previous_loss = loss
        logger.warning(
            "the Huber loss was still falling after %d refits", self.max_iterations
        )
        return model
