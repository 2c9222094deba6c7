"""Tests for how preprocessing distributes rows and aggregations across tasks."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from hearthmark.models.listing_preprocessing import fit_preprocessing
from hearthmark.operators.topics import Topics
from hearthmark.sources.tables import read_table


def test_features_are_cached_in_bounded_partitions(
    spark, odd_data, tmp_path, monkeypatch
):
    listings = pq.read_table(f"{odd_data}/listings.parquet")
    n_files = 3 * spark.sparkContext.defaultParallelism
    (tmp_path / "listings.parquet").mkdir()
    for file_index in range(n_files):
        pq.write_table(
            listings, tmp_path / "listings.parquet" / f"{file_index}.parquet"
        )
    partition_sizes = []

    def record_sizes_and_fail(df, n_terms):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Topics, "fit", record_sizes_and_fail)
    monkeypatch.setattr("hearthmark.sources.tables._SMALL_SPLIT_BYTES", 1 << 22)
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    stop_words_df = read_table(spark, odd_data, "stop_words")
    with pytest.raises(RuntimeError, match="stopped"):
        fit_preprocessing(read_table(spark, str(tmp_path), "listings"), stop_words_df)
    assert partition_sizes == [len(listings)] * n_files
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_term_product_aggregation_preserves_partition_count(spark, monkeypatch):
    vectors_df = spark.range(0, 100, 1, 19).selectExpr(
        "array(int(id % 50)) AS term_indices", "array(1D + id % 50) AS term_weights"
    )
    original_to_arrow = type(vectors_df).toArrow
    partition_counts = []

    def spy_to_arrow(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_to_arrow(df)

    monkeypatch.setattr(type(vectors_df), "toArrow", spy_to_arrow)
    topics = Topics.fit(vectors_df, n_terms=50)
    assert partition_counts == [19]
    np.testing.assert_allclose(
        topics.singular_values, np.sqrt(2) * np.arange(50, 35, -1)
    )
