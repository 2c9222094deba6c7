"""Regression metrics as aggregate expressions, for batch and streaming queries.

All of them support partial aggregation and ignore rows where either value is null.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def is_non_constant(value: Column) -> Column:
    """Return whether the values differ.

    Variance is unreliable for this check: rounding error can leave it slightly above zero.
    """
    return F.min(value) < F.max(value)


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if `actual` is constant."""
    paired_actual = when(predicted.isNotNull(), actual)
    error = actual - predicted
    return when(
        is_non_constant(paired_actual),
        1 - try_divide(avg(error * error), var_pop(paired_actual)),
    )


def mape(
    actual: Column, predicted: Column, epsilon: float = sys.float_info.epsilon
) -> Column:
    """Return the mean absolute percentage error, using at least `epsilon` as the denominator."""
    denominator = greatest(F.abs(actual), lit(epsilon))
    return 100 * avg(try_divide(F.abs(actual - predicted), denominator))


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return `n_pairs`, `mae`, `rmse`, `r2` and `mape` for use in a single aggregation."""
    error = actual - predicted
    return [
        count(error).alias("n_pairs"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        r2(actual, predicted).alias("r2"),
        mape(actual, predicted).alias("mape"),
    ]


def mean_huber_loss(error: Column, threshold: float = 1.0) -> Column:
    """Return the mean Huber loss, which is quadratic up to `threshold` and linear beyond it."""
    abs_error = F.abs(error)
    return avg(
        when(abs_error <= threshold, abs_error * abs_error / 2).otherwise(
            threshold * (abs_error - threshold / 2)
        )
    )
