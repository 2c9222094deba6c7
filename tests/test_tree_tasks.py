"""Tests for training data partitioning and fit concurrency in the tree models."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import array, spark_partition_id

from hearthmark.models.base import max_concurrent_fits
from hearthmark.models.trees import GradientBoosting, RandomForest

N_ROWS = 300_000


def capture_fit_partition_sizes(spark, monkeypatch, regressor, estimator_cls):
    """Return the row count of each non-empty partition passed to the Spark ML estimator's fit."""
    captured_dfs = []
    monkeypatch.setattr(estimator_cls, "fit", lambda _, df: captured_dfs.append(df))
    train_df = spark.range(N_ROWS).selectExpr("id AS listing_id", "double(id) AS label")
    regressor.fit(train_df.withColumn("features", array_to_vector(array("label"))))
    return [
        size
        for _, size in captured_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]


def test_gradient_boosting_fits_all_rows_in_few_partitions(spark, monkeypatch):
    boosting = GradientBoosting(
        n_trees=1, max_depth=2, learning_rate=0.1, row_share=0.8
    )
    sizes = capture_fit_partition_sizes(spark, monkeypatch, boosting, GBTRegressor)
    assert (len(sizes), sum(sizes)) == (8, N_ROWS)


def test_random_forest_fits_all_rows_in_few_partitions(spark, monkeypatch):
    forest = RandomForest(
        n_trees=1, max_depth=2, min_rows_per_leaf=2, features_per_split="all"
    )
    sizes = capture_fit_partition_sizes(
        spark, monkeypatch, forest, RandomForestRegressor
    )
    assert (len(sizes), sum(sizes)) == (2, N_ROWS)


def test_max_concurrent_fits_depends_on_row_count_not_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert max_concurrent_fits(spark.range(0, 1000, 1, 2 * cores)) == 8
    assert max_concurrent_fits(spark.range(0, N_ROWS * cores, 1, 1)) == 1
