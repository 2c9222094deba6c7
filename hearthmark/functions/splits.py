"""Deterministic split and fold assignment based on a hash of each row's key.

Assignments need no shuffle, keep duplicate rows together, and are unaffected by row order,
partitioning and task retries.
"""

from typing import Literal, TypedDict

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 42
TEST_FRACTION = 0.20
VALIDATION_FRACTION = 0.15
N_FOLDS = 5

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

FitScope = Literal["all", "train"]


class TrainingOptions(TypedDict, total=False):
    """Options accepted by every training job.

    `test_share` is the fraction of listings held out, sampled with `seed`. `fit_on="train"` also
    excludes them when fitting the preprocessing; by default it uses them, but not their prices.
    """

    test_share: float
    seed: int
    fit_on: FitScope


def hash_uniform(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / 2.0**53


def split_name(
    key: Column,
    test_share: float = TEST_FRACTION,
    validation_share: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each key to `test`, `validation` or `train`.

    `validation_share` is a fraction of the non-test keys.
    """
    return (
        when(hash_uniform(key, TEST, seed) < test_share, TEST)
        .when(hash_uniform(key, VALIDATION, seed) < validation_share, VALIDATION)
        .otherwise(TRAIN)
    )


def in_fit_scope(fit_on: FitScope) -> Column:
    """Return whether a row may be used to fit preprocessing, based on its `split_name` column."""
    if fit_on not in ("all", TRAIN):
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
    return lit(True) if fit_on == "all" else col("split_name") != TEST


def to_train_test_split(split: Column) -> Column:
    """Merge the validation split into train, for models that do not use early stopping."""
    return when(split == TEST, TEST).otherwise(TRAIN)


def assign_fold(
    key: Column, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each key to a zero-based cross-validation fold."""
    return floor(hash_uniform(key, "fold", seed) * n_folds).cast("int")
