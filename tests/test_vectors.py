"""Tests for extracting feature vector values and computing their moments."""

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, raise_error

from hearthmark.functions.vectors import vector_values
from hearthmark.operators.moments import compute_moments
from tests.helpers import make_labelled_df


def test_vector_values_returns_all_elements_of_dense_and_sparse_vectors(spark):
    vectors = [(Vectors.dense(0, 2, 0),), (Vectors.sparse(3, {1: 2}),)]
    df = spark.createDataFrame(vectors, ["features"]).select(
        vector_values(col("features"))
    )
    assert [row[0] for row in df.collect()] == [[0, 2, 0]] * 2


def test_compute_moments_reads_dense_vectors_without_conversion(spark, monkeypatch):
    error_expr = raise_error("converted a dense vector").cast("array<double>")
    monkeypatch.setattr(
        "hearthmark.functions.vectors.vector_to_array", lambda _: error_expr
    )
    values = np.random.default_rng(0).random((50, 3))
    moments = compute_moments(
        make_labelled_df(spark, values[:, :2], values[:, 2]), col("label")
    )
    expected = np.cov(values.T, aweights=values[:, 2], bias=True)
    np.testing.assert_allclose(moments.covariance, expected)
