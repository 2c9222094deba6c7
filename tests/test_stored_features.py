"""Tests for where preprocessing materialises features and how they are partitioned on read."""

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from hearthmark.models import listing_preprocessing
from hearthmark.operators.scaling import Scaling
from hearthmark.sources import storage
from hearthmark.sources.tables import read_table, small_splits


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def tables(spark, odd_data, monkeypatch):
    """Return 3000 synthetic listings in one partition and the stop words, with lowered size limits."""
    monkeypatch.setattr("hearthmark.sources.tables._SMALL_SPLIT_BYTES", 4000)
    monkeypatch.setitem(storage._TEMPORARY_OPTIONS, "parquet.block.size", 1000)
    template_df = (
        read_table(spark, odd_data, "listings").filter("price_cr > 0").limit(1)
    )
    listings_df = spark.range(3000).crossJoin(template_df).coalesce(1)
    listings_df = listings_df.withColumns(
        {"listing_id": col("id"), "carpet_area": col("id")}
    )
    return listings_df.drop("id").localCheckpoint(), read_table(
        spark, odd_data, "stop_words"
    )


def test_features_from_one_large_partition_can_be_read_in_small_splits(
    spark, tables, monkeypatch
):
    original_fit = Scaling.fit
    partition_sizes = []
    input_files = []

    def spy_fit(df, features):
        with small_splits(spark):
            partition_sizes.extend(get_partition_sizes(df))
        input_files.extend(df.inputFiles())
        return original_fit(df, features)

    monkeypatch.setattr(Scaling, "fit", spy_fit)
    scaling = listing_preprocessing.fit_preprocessing(*tables).scaling
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 200
    area_index = scaling.features.index("carpet_area")
    assert scaling.means[area_index] == pytest.approx(1499.5)
    assert scaling.scales[area_index] == pytest.approx(np.arange(3000).std())
    assert input_files and not any(
        storage.StoragePath(spark, file).exists() for file in input_files
    )


def test_examples_from_one_large_partition_are_stored_in_small_partitions(tables):
    _, examples = listing_preprocessing.prepare_listings(*tables)
    partition_sizes = get_partition_sizes(examples.rows)
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 200
