"""Interfaces and helpers shared by all regressors."""

import math
from typing import NamedTuple, Protocol, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, stddev_pop

from hearthmark.functions.splits import hash_uniform

# Below this many rows per core, a single fit leaves the cluster idle between its jobs.
_SATURATION_ROWS_PER_CORE = 200_000


class Model(Protocol):
    """A fitted regressor."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column computed from `features`. Supports streaming DataFrames."""

    def importances(self, spark: SparkSession) -> np.ndarray | None:
        """Return the feature importances, or None if the model does not provide them."""

    def save(self, spark: SparkSession, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...


class Regressor(Protocol):
    """An estimator that holds a model's hyperparameters."""

    def fit(self, df: DataFrame) -> Model:
        """Fit a model predicting `label` from `features`; `listing_id` determines partitioning."""


class LabelStatistics(NamedTuple):
    n_rows: int
    mean: float
    std: float


def label_statistics(df: DataFrame) -> LabelStatistics:
    """Return the row count and the label's mean and population standard deviation."""
    n_rows, mean, std = df.agg(count("*"), avg("label"), stddev_pop("label")).first()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    return LabelStatistics(n_rows, mean, std)


def repartition_by_hash(df: DataFrame, n_partitions: float) -> DataFrame:
    """Repartition and sort within partitions by a hash of `listing_id`.

    Bootstrap samples and mini-batches depend on the partitioning. Making it deterministic ensures
    the same data and seed give the same model regardless of file layout, core count or retries.
    """
    hash_key = hash_uniform(col("listing_id"), "order")
    return df.repartition(
        max(1, math.ceil(n_partitions)), hash_key
    ).sortWithinPartitions(hash_key)


def max_concurrent_fits(df: DataFrame) -> int:
    """Return the number of fits to run concurrently on `df`.

    Each fit caches a copy of the data, so concurrency only helps when a single fit cannot saturate
    the cluster.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return 8 if df.count() <= n_cores * _SATURATION_ROWS_PER_CORE else 1
