"""Jobs that derive, encode and scale individual feature columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthmark.functions.listing_features import (
    CATEGORICAL_COLUMNS,
    ENCODED_COLUMNS,
    LEAKY_FEATURE,
    NUMERIC_COLUMNS,
    age_bucket,
    approximate_price_per_sqft,
    engineered_features,
    feature_kind,
)
from hearthmark.models.listing_preprocessing import (
    HANDCRAFTED_FEATURES,
    with_row_features,
)
from hearthmark.operators.encoding import CategoryCodes, code_column
from hearthmark.operators.reshaping import align_columns
from hearthmark.operators.scaling import scaling_statistics
from hearthmark.sources.files import store
from hearthmark.sources.tables import read_table_repartitioned, read_table
from hearthmark.sources.versions import job_output

# Maps INR market column names to their main-market equivalents.
_MAIN_MARKET_NAMES = {
    "sqft": "carpet_area",
    "amenities": "amenity_score",
    "dist_metro": "dist_metro_km",
}


def engineered_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ratio, age, access and log features for each listing."""
    listings = read_table(spark, data_dir, "listings")
    features = {
        **engineered_features(),
        LEAKY_FEATURE: approximate_price_per_sqft(listings.columns),
    }
    return listings.withColumns(features).select("listing_id", *features)


def align_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align INR listings to the main market's numeric schema, filling missing features with 0."""
    inr_listings = read_table(spark, data_dir, "listings_inr").withColumnsRenamed(
        _MAIN_MARKET_NAMES
    )
    return align_columns(inr_listings, NUMERIC_COLUMNS, keep=["listing_id"])


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the label encoding of the listings' categorical columns."""
    codes = _fit_category_codes(spark, data_dir)
    with job_output(spark, output_dir, "category_codes") as job_dir:
        codes.save(f"{job_dir}/codes")
    return codes.table


def encode_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct request with the listings' category codes; unseen values map to 0."""
    requests = read_table(spark, data_dir, "new_listings").withColumn(
        "age_bucket", age_bucket()
    )
    encoded = _fit_category_codes(spark, data_dir).transform(requests)
    return encoded.select(
        "request_id", *map(code_column, ENCODED_COLUMNS), "n_unseen"
    ).distinct()


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request categories not seen in the listings, with the fallback used for scoring."""
    codes = CategoryCodes.fit(
        read_table(spark, data_dir, "listings"), CATEGORICAL_COLUMNS
    )
    unseen = codes.unseen(read_table(spark, data_dir, "new_listings"), "request_id")
    return unseen.withColumnRenamed("n_keys", "n_requests")


def feature_scaling_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the mean and scale of each numeric, encoded and handcrafted text feature."""
    listings = with_row_features(read_table_repartitioned(spark, data_dir, "listings"))
    features = _fit_category_codes(spark, data_dir).transform(listings)
    statistics = scaling_statistics(
        features, [*HANDCRAFTED_FEATURES, LEAKY_FEATURE]
    ).select(
        "feature_name",
        feature_kind(col("feature_name")).alias("feature_kind"),
        "n_filled",
        "mean_value",
        "scale_value",
    )
    with job_output(spark, output_dir, "feature_scaling_statistics") as job_dir:
        return store(statistics, f"{job_dir}/statistics")


def _fit_category_codes(spark: SparkSession, data_dir: str) -> CategoryCodes:
    listings = read_table(spark, data_dir, "listings").withColumn(
        "age_bucket", age_bucket()
    )
    return CategoryCodes.fit(listings, ENCODED_COLUMNS)
