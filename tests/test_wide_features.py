"""Tests for scaling and linear prediction on dozens of synthetic features."""

import re

import numpy as np

from hearthmark.models.linear import LinearModel
from hearthmark.operators.scaling import Scaling
from tests.helpers import collect_predictions

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_BYTES = 8000


def test_wide_scaling_and_prediction_are_correct_and_within_jit_limit(spark, capsys):
    names = tuple(f"x{i}" for i in range(67))
    feature_exprs = (
        f"double(nullif(id, {i})) AS {name}" for i, name in enumerate(names)
    )
    df = (
        spark.range(70).selectExpr("id AS listing_id", *feature_exprs).localCheckpoint()
    )
    means, scales, weights = np.random.default_rng(0).normal(size=(3, 67))
    scaled_df = Scaling(names, tuple(means), tuple(scales)).transform(df)
    model = LinearModel(weights, -2.5)

    zero_filled = np.arange(70)[:, None] * (1 - np.eye(70, 67))
    expected = (zero_filled - means) / scales @ weights - 2.5
    np.testing.assert_allclose(
        collect_predictions(model, scaled_df), expected, rtol=1e-10
    )

    model.transform(scaled_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_BYTES
