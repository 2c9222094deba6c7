"""Arithmetic helpers that propagate nulls and never raise, regardless of ANSI mode."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    greatest,
    lit,
    log10,
    nanvl,
    rint,
    try_element_at,
    when,
)

# Snapping to this grid makes any value within 1e-6 rounding steps of a midpoint an exact tie.
_GRID_POINTS_PER_STEP = 500_000


def as_double(name: str) -> Column:
    """Cast a numeric column to double to avoid arithmetic overflow."""
    return col(name).cast("double")


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def weighted_sum(intercept: Column, weights: Mapping[str, float]) -> Column:
    """Return `intercept` plus the weighted sum of the named columns."""
    return sum_columns(
        [intercept, *(as_double(name) * weight for name, weight in weights.items())]
    )


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_missing(value: Column) -> Column:
    """Cast to double, replacing null and NaN with 0."""
    return coalesce(nanvl(value.cast("double"), lit(0.0)), lit(0.0))


def clamp_min(value: Column, low: float) -> Column:
    """Apply a lower bound. Unlike `greatest`, this preserves nulls."""
    return when(value < low, low).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` places (negative for tens, hundreds, ...), with ties to even.

    Floating-point error can move a product of decimal factors slightly off an exact midpoint.
    Such values are treated as ties, so the result does not depend on multiplication order.
    """
    scale = 10.0 ** abs(decimals)
    scaled = value * scale if decimals > 0 else value / scale
    snapped = rint(scaled * _GRID_POINTS_PER_STEP) / _GRID_POINTS_PER_STEP
    # Adding zero normalizes -0.0 to 0.0.
    rounded = rint(snapped) + 0.0
    return rounded / scale if decimals > 0 else rounded * scale


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key under which aggregates tie if they differ only due to summation order.

    Rounds to 11 significant digits, or to 10 decimal places for magnitudes below 1.
    """
    scale = F.pow(10.0, floor(log10(greatest(F.abs(value), lit(1.0)))))
    return F.round(value / scale, 10) * scale


def is_close(value: Column, other: Column) -> Column:
    """Return whether two aggregates are equal within a tolerance for summation order."""
    return F.abs(value - other) <= 1e-11 * greatest(
        F.abs(value), F.abs(other), lit(1.0)
    )


def map_with_default(
    key: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up `key` in `mapping`, returning `default` for unknown or null keys."""
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup, key), lit(default))


def right_closed_bucket(
    value: Column, edges: Sequence[float], labels: Sequence[str], default_label: str
) -> Column:
    """Return the label of the (low, high] bucket containing the value, else `default_label`."""
    bucket = when(value <= edges[0], default_label)
    for high, label in zip(edges[1:], labels, strict=True):
        bucket = bucket.when(value <= high, label)
    return bucket.otherwise(default_label)
