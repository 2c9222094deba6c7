"""Tests for the generic operators against NumPy and brute-force results on synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hearthmark.operators import lookups
from hearthmark.operators.encoding import CategoryCodes
from hearthmark.operators.evaluation import importance_shares
from hearthmark.operators.ranking import with_position
from hearthmark.operators.reshaping import align_columns, create_local_df
from hearthmark.operators.scaling import Scaling
from tests.helpers import assert_same_rows, executed_plan, to_pandas

RNG = np.random.default_rng(0)
SAMPLES = {
    "single": np.array([7.0]),
    "constant": np.full(40, 0.1),
    "ties": RNG.integers(-3, 4, 500).astype(float),
    "continuous": RNG.normal(size=3001),
    "crowded": 1e9 + RNG.random(1000),
    None: np.array([-1e300, -1.0, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e300]),
}


@pytest.fixture(scope="module")
def samples(spark):
    names = [name for name, values in SAMPLES.items() for _ in values]
    values = np.concatenate(list(SAMPLES.values())).tolist()
    columns = {"name": [*names, "ties", "all null"], "x": [*values, None, None]}
    return create_local_df(spark, columns, "name string, x double").repartition(5)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that tiny tables keep multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_positions_are_consecutive_across_range_partitions(spark, many_partitions):
    group = when(col("id") < 20, "rare").otherwise("hot")
    df = spark.range(3000).select(group.alias("group"), F.hash("id").alias("order"))
    ranked = to_pandas(with_position(df, ["group"], "order", "position"))
    assert len(ranked) == 3000
    assert (ranked["position"] == ranked.groupby("group")["order"].rank() - 1).all()


def test_lookup_broadcasts_only_small_tables(
    spark, monkeypatch, no_automatic_broadcast
):
    df = spark.range(50)
    dimension_df = spark.range(20).withColumn("double", col("id") * 2)
    broadcast_join_df = lookups.lookup(df, dimension_df, ["id"])
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 19)
    shuffle_join_df = lookups.lookup(df, dimension_df, ["id"])
    assert "Broadcast" in executed_plan(broadcast_join_df)
    assert "Broadcast" not in executed_plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df, shuffle_join_df)


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_category_codes(spark, monkeypatch, tmp_path, max_broadcast_rows):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    ordered_categories = ["", " b", "B", "a", None, "￿", "🏠"]
    train_df = create_local_df(
        spark, {"kind": ordered_categories[::-1] + ["a"] * 5}, "kind string"
    )
    CategoryCodes.fit(train_df, ["kind"]).save(f"{tmp_path}/codes")
    codes = CategoryCodes.load(spark, f"{tmp_path}/codes", ["kind"])

    test_df = create_local_df(
        spark, {"kind": [*ordered_categories, "unseen"]}, "kind string"
    )
    expected = {(kind, code, 0) for code, kind in enumerate(ordered_categories)} | {
        ("unseen", 0, 1)
    }
    assert set(codes.transform(test_df).collect()) == expected
    assert codes.code_of("kind", "B") == 2
    with pytest.raises(KeyError):
        codes.code_of("kind", "unseen")


def test_scaling_imputes_first_and_uses_population_stddev(spark, tmp_path):
    columns = {"varied": [None, float("nan"), 4.0, 4.0], "constant": [0.1] * 4}
    df = create_local_df(spark, columns, "varied double, constant double")
    scaling = Scaling.fit(df.repartition(3), ["varied", "constant"])
    assert scaling.means == pytest.approx((2, 0.1))
    assert scaling.scales == pytest.approx((2, 1))

    scaling.save(spark, f"{tmp_path}/scaling")
    assert Scaling.load(spark, f"{tmp_path}/scaling") == scaling
    vectors = [row["features"].toArray() for row in scaling.transform(df).collect()]
    np.testing.assert_allclose(vectors, [[-1, 0], [-1, 0], [1, 0], [1, 0]])


def test_align_columns_is_idempotent(spark):
    df = spark.sql("VALUES (1, 5, NULL, 'x') AS t(id, c, a, extra)")
    aligned_df = align_columns(df, ["a", "b", "c"], keep=["id"])
    assert aligned_df.collect() == [(1, 0.0, 0.0, 5.0)]
    assert_same_rows(
        align_columns(aligned_df, ["a", "b", "c"], keep=["id"]), aligned_df
    )


def test_importance_shares(spark):
    columns = {
        "market": ["m"] * 3,
        "feature_name": ["c", "b", "a"],
        "importance": [2.0, 1.0, 1.0],
    }
    df = create_local_df(
        spark, columns, "market string, feature_name string, importance double"
    )
    shares = to_pandas(importance_shares(df, ["market"])).sort_values("importance_rank")
    expected = pd.DataFrame(
        {
            "feature_name": ["c", "a", "b"],
            "importance_pct": [50.0, 25.0, 25.0],
            "pct_of_top": [100.0, 50.0, 50.0],
            "running_pct": [50.0, 75.0, 100.0],
        }
    )
    pd.testing.assert_frame_equal(
        shares[expected.columns].reset_index(drop=True), expected
    )
