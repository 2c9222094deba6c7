"""Jobs that return the exact feature matrix and data splits used by the main-market models."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hearthmark.functions import splits
from hearthmark.functions.listing_features import feature_kind
from hearthmark.functions.splits import TrainingOptions
from hearthmark.models.examples import LabeledDataset
from hearthmark.models.listing_preprocessing import (
    MODEL_FEATURES,
    ListingPreprocessing,
    fit_preprocessing,
    prepare_listings,
)
from hearthmark.operators.reshaping import create_local_df, vector_to_columns
from hearthmark.sources.tables import read_table_repartitioned, read_table
from hearthmark.sources.versions import job_output


def listing_examples(
    spark: SparkSession, data_dir: str, **options: Unpack[TrainingOptions]
) -> tuple[ListingPreprocessing, LabeledDataset]:
    """Return the fitted preprocessing and the labelled dataset used by all main-market models."""
    listings = read_table_repartitioned(spark, data_dir, "listings")
    return prepare_listings(
        listings, read_table(spark, data_dir, "stop_words"), **options
    )


def split_listings(
    spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Assign each priced listing to a split, and non-test listings to a cross-validation fold."""
    listing_id = col("listing_id")
    fold = splits.assign_fold(listing_id, seed=seed)
    return (
        read_table(spark, data_dir, "listings")
        .filter(col("price_cr") > 0)
        .select(listing_id)
        .distinct()
        .withColumn("split_name", splits.split_name(listing_id, seed=seed))
        .withColumn("fold", when(col("split_name") != splits.TEST, fold))
    )


def listing_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **options: Unpack[TrainingOptions],
) -> DataFrame:
    """Return each priced listing's split, label and scaled features, and save the preprocessing."""
    preprocessing, dataset = listing_examples(spark, data_dir, **options)
    with job_output(spark, output_dir, "listing_feature_matrix") as job_dir:
        preprocessing.save(spark, f"{job_dir}/preprocessing")
    features_df = dataset.rows.select(
        "listing_id",
        splits.to_train_test_split(col("split_name")).alias("split_name"),
        col("label").alias("log_price"),
        "features",
    )
    return vector_to_columns(features_df, "features", preprocessing.features)


def new_listing_feature_matrix(
    spark: SparkSession, data_dir: str, **options: Unpack[TrainingOptions]
) -> DataFrame:
    """Return each distinct request's scaled features, using preprocessing fitted on listings."""
    listings = read_table_repartitioned(spark, data_dir, "listings")
    stop_words = read_table(spark, data_dir, "stop_words")
    preprocessing = fit_preprocessing(listings, stop_words, **options)
    requests = read_table(spark, data_dir, "new_listings").dropDuplicates(
        ["request_id"]
    )
    features_df = preprocessing.transform(requests).select("request_id", "features")
    return vector_to_columns(features_df, "features", preprocessing.features)


def training_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feature matrix with feature counts by kind and row counts by split."""
    feature_names = create_local_df(spark, {"name": MODEL_FEATURES}, "name string")
    feature_counts = feature_names.groupBy(
        feature_kind(col("name")).alias("item")
    ).count()
    priced_df = read_table(spark, data_dir, "listings").filter(col("price_cr") > 0)
    row_counts = priced_df.groupBy(
        splits.split_name(col("listing_id")).alias("item")
    ).count()
    return (
        feature_counts.select(lit("features").alias("section"), "*")
        .unionByName(row_counts.select(lit("rows").alias("section"), "*"))
        .withColumnRenamed("count", "n_items")
    )
