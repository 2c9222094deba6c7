"""End-to-end tests for the main-market jobs, using few trees and epochs."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hearthmark import plans
from hearthmark.functions.splits import split_name
from hearthmark.models.catalog import DEEP_LEARNING
from hearthmark.models.listing_preprocessing import (
    MODEL_FEATURES,
    ListingPreprocessing,
    prepare_listings,
)
from hearthmark.operators.reshaping import vector_to_columns
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import current_output
from tests.helpers import (
    assert_same_rows,
    read_pandas,
    to_pandas,
)


@pytest.fixture(scope="module")
def priced(small_data):
    return read_pandas(small_data, "listings").query("price_cr > 0")


def test_saved_preprocessing_reproduces_training_features(spark, odd_data, tmp_path):
    matrix_df = plans.listing_feature_matrix(spark, odd_data, str(tmp_path))
    assert matrix_df.columns == [
        "listing_id",
        "split_name",
        "log_price",
        *MODEL_FEATURES,
    ]

    output_dir = current_output(spark, str(tmp_path), "listing_feature_matrix")
    preprocessing = ListingPreprocessing.load(spark, f"{output_dir}/preprocessing")
    listings = read_table(spark, odd_data, "listings")
    vectors_df = preprocessing.transform(listings).select(
        "listing_id", "price_cr", "features"
    )
    rebuilt_df = vector_to_columns(vectors_df, "features", MODEL_FEATURES)
    assert_same_rows(
        rebuilt_df.where("price_cr > 0").drop("price_cr"),
        matrix_df.drop("split_name", "log_price"),
    )

    features = to_pandas(rebuilt_df)[list(MODEL_FEATURES)]
    np.testing.assert_allclose(features.mean(skipna=False), 0, atol=1e-9)
    assert set(features.std(ddof=0).round(9)) <= {0, 1}
    assert (
        preprocessing.transform(listings.drop("parking"))
        .where("features IS NULL")
        .isEmpty()
    )


def test_preprocessing_can_exclude_test_split_and_include_leaky_feature(
    spark, odd_data
):
    is_test = split_name(col("listing_id")) == "test"
    listings = read_table(spark, odd_data, "listings").withColumn(
        "facing", when(is_test, "Held Out").otherwise("Seen")
    )
    stop_words = read_table(spark, odd_data, "stop_words")
    preprocessing, _ = prepare_listings(
        listings, stop_words, fit_on="train", include_leaky=True
    )
    held_out_codes = preprocessing.codes.table.where("category = 'Held Out'")
    assert held_out_codes.isEmpty()
    assert preprocessing.features == (*MODEL_FEATURES, "price_per_sqft_approx")


def test_every_request_has_finite_features(spark, odd_data):
    features = to_pandas(plans.new_listing_feature_matrix(spark, odd_data))
    request_ids = read_pandas(odd_data, "new_listings")["request_id"]
    assert sorted(features["request_id"]) == sorted(request_ids.unique())
    assert np.isfinite(features[list(MODEL_FEATURES)]).all(axis=None)


def test_training_data_summary(spark, small_data, priced):
    summary = to_pandas(plans.training_data_summary(spark, small_data))
    counts = summary.set_index(["section", "item"])["n_items"]
    assert counts["features"].to_dict() == {"numeric": 23, "encoded": 7, "text": 37}
    assert counts["rows"].sum() == len(priced)
