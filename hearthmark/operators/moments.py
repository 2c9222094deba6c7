"""Sufficient statistics (Gram matrices) for linear models, computed per group in one pass."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from hearthmark.functions.vectors import as_matrix, vector_values


@dataclass(frozen=True)
class WeightedMoments:
    """Weighted Gram matrix of the features, the label and a constant 1, in that order.

    Values are shifted by `origin`, one of the input rows, so that large means do not cause
    precision loss and a constant feature has exactly zero variance.
    """

    origin: np.ndarray
    products: np.ndarray

    def __add__(self, other: Self) -> Self:
        return type(self)(self.origin, self.products + other.products)

    @property
    def weight(self) -> float:
        return self.products[-1, -1]

    @property
    def means(self) -> np.ndarray:
        return self.origin + self.products[-1, :-1] / self.weight

    @property
    def covariance(self) -> np.ndarray:
        shifted_means = self.products[-1, :-1] / self.weight
        return self.products[:-1, :-1] / self.weight - np.outer(
            shifted_means, shifted_means
        )


def compute_moments_by_group(
    df: DataFrame, group: Column, weight: Column | None = None
) -> dict[int, WeightedMoments]:
    """Compute the moments of `features` and `label` per low-cardinality integer group ID."""
    feature_values = vector_values(col("features"))
    label = col("label").cast("double")
    first_row = df.select(feature_values, label).first()
    if first_row is None:
        raise ValueError("there are no rows to train on")
    origin = np.append(*first_row)
    n_cols = len(origin) + 1

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifted = np.ones((len(batch), n_cols))
            shifted[:, :-2], shifted[:, -2] = (
                as_matrix(batch["values"]),
                batch["label"].to_numpy(),
            )
            shifted[:, :-1] -= origin
            shifted *= np.sqrt(batch["weight"].to_numpy())[:, None]
            row_group_ids = batch["group"].to_numpy()
            for group_id in np.unique(row_group_ids).tolist():
                group_rows = shifted[row_group_ids == group_id]
                yield pa.record_batch(
                    {
                        "group": [group_id],
                        "products": [(group_rows.T @ group_rows).ravel()],
                    }
                )

    gram_entries = (
        df.select(
            feature_values.alias("values"),
            label.alias("label"),
            group.cast("bigint").alias("group"),
            (lit(1.0) if weight is None else weight).alias("weight"),
        )
        .mapInArrow(compute_gram_matrices, "group bigint, products array<double>")
        .select("group", posexplode("products").alias("cell", "product"))
        .groupBy("group", "cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by([("group", "ascending"), ("cell", "ascending")])
    )
    matrices = gram_entries["product"].to_numpy().reshape(-1, n_cols, n_cols)
    group_ids = gram_entries["group"].unique().to_pylist()
    return {
        group_id: WeightedMoments(origin, matrix)
        for group_id, matrix in zip(group_ids, matrices)
    }


def compute_moments(df: DataFrame, weight: Column | None = None) -> WeightedMoments:
    return compute_moments_by_group(df, lit(0), weight)[0]
