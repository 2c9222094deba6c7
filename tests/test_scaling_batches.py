"""Tests for scaling statistics aggregated across multiple partitions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import size

from hearthmark.operators.scaling import Scaling, scaling_statistics


def test_fit_aggregates_one_value_per_feature_and_matches_statistics(
    spark, monkeypatch
):
    df = spark.range(0, 25_001, 1, 2).selectExpr(
        "1e9 + id / 1000 AS far",
        "CASE id % 3 WHEN 0 THEN double('nan') WHEN 1 THEN id END AS gappy",
        "0.1D AS constant",
    )
    statistics = {
        row["feature_name"]: (row["n_filled"], row["mean_value"], row["scale_value"])
        for row in scaling_statistics(df, df.columns).collect()
    }
    ids = np.arange(25_001)
    offset_values = 1e9 + ids / 1000
    imputed_values = ids * (ids % 3 == 1)
    assert statistics == {
        "far": pytest.approx((0, offset_values.mean(), offset_values.std()), rel=1e-4),
        "gappy": pytest.approx(
            ((ids % 3 != 1).sum(), imputed_values.mean(), imputed_values.std()),
            rel=1e-12,
        ),
        "constant": (0, 0.1, 1.0),
    }

    vector_sizes = []

    def spy_array_to_vector(array_col):
        vector_sizes.append(df.select(size(array_col)).first()[0])
        return array_to_vector(array_col)

    monkeypatch.setattr(
        "hearthmark.operators.scaling.array_to_vector", spy_array_to_vector
    )
    scaling = Scaling.fit(df, df.columns)
    assert vector_sizes == [3]
    assert list(zip(scaling.means, scaling.scales)) == [
        statistics[x][1:] for x in df.columns
    ]
