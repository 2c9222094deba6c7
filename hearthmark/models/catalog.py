"""Names and hyperparameters of the models trained by the jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from hearthmark.models.base import Regressor
from hearthmark.models.linear import Huber, Lasso, LeastSquares, Ridge
from hearthmark.models.neural.network import Network
from hearthmark.models.neural.objective import Objective
from hearthmark.models.neural.schedule import Schedule
from hearthmark.models.trees import GradientBoosting, RandomForest

LINEAR = "Linear Regression"
RIDGE = "Ridge Regression"
LASSO = "Lasso Regression"
HUBER = "Huber Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
COLUMN_SAMPLED_BOOSTING = "Column-Sampled Boosting"
NEURAL_NETWORK = "Neural Network"
DEEP_LEARNING = "Deep Learning"


def slug(model_name: str) -> str:
    """Convert a model name to snake_case for use in directory and column names."""
    return model_name.lower().replace(" ", "_").replace("-", "_")


@dataclass(frozen=True)
class ModelCatalog:
    """Regressors for the main market and for the USD and INR markets."""

    main: Mapping[str, Regressor]
    markets: Mapping[str, Regressor]
    contender_names: tuple[str, ...] = (LINEAR, RIDGE, LASSO, FOREST, BOOSTING)

    @property
    def contenders(self) -> dict[str, Regressor]:
        """The main-market candidate models for scoring new listings."""
        return {name: self.main[name] for name in self.contender_names}


FULL_CATALOG = ModelCatalog(
    main={
        LINEAR: LeastSquares(),
        RIDGE: Ridge(alpha=1.0),
        LASSO: Lasso(alpha=0.001, max_iterations=5000),
        HUBER: Huber(threshold=1.0),
        FOREST: RandomForest(
            n_trees=300, max_depth=15, min_rows_per_leaf=2, features_per_split="sqrt"
        ),
        BOOSTING: GradientBoosting(
            n_trees=300, max_depth=6, learning_rate=0.05, row_share=0.8
        ),
        COLUMN_SAMPLED_BOOSTING: GradientBoosting(
            n_trees=500,
            max_depth=6,
            learning_rate=0.05,
            row_share=0.8,
            feature_share=0.8,
        ),
        DEEP_LEARNING: Network(
            "residual",
            Objective(l2=1e-4, huber_threshold=1.0, max_gradient_norm=1.0),
            Schedule(max_epochs=150, patience=20, halving_patience=8),
            batch_size=128,
            validate_with_penalty=True,
        ),
    },
    markets={
        LINEAR: LeastSquares(),
        FOREST: RandomForest(
            n_trees=200, max_depth=15, min_rows_per_leaf=2, features_per_split="all"
        ),
        BOOSTING: GradientBoosting(
            n_trees=200, max_depth=5, learning_rate=0.05, row_share=0.8
        ),
        NEURAL_NETWORK: Network(
            "perceptron",
            # Equivalent to an L2 penalty of 0.01 on the sum of squared errors over 200 rows.
            Objective(l2=0.01 / (2 * 200)),
            Schedule(max_epochs=1000, patience=25),
            batch_size=16,
            standardise_label=True,
            momentum=0.85,
        ),
    },
)


def _with_reduced_training(regressor: Regressor) -> Regressor:
    match regressor:
        case RandomForest():
            return replace(regressor, n_trees=10, max_depth=8, n_groves=2)
        case GradientBoosting():
            return replace(regressor, n_trees=5, max_depth=5, learning_rate=0.3)
        case Network():
            return replace(
                regressor, schedule=replace(regressor.schedule, max_epochs=20)
            )
    return regressor


# The same models with fewer trees and epochs, for trial runs and tests.
QUICK_CATALOG = ModelCatalog(
    main={
        name: _with_reduced_training(regressor)
        for name, regressor in FULL_CATALOG.main.items()
    },
    markets={
        name: _with_reduced_training(regressor)
        for name, regressor in FULL_CATALOG.markets.items()
    },
)
