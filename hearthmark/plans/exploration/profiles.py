"""Exact and approximate profiling of the listings table, and price statistics by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, avg, col, count

from hearthmark.functions.listing_features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    engineered_features,
    rupees_per_sqft,
)
from hearthmark.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from hearthmark.operators.reshaping import fill_missing_column_stats
from hearthmark.operators.statistics import describe, linear_trends
from hearthmark.sources.tables import read_table

# Relative standard error of approx_count_distinct; a 5% error is five standard errors.
_DISTINCT_COUNT_ERROR = 0.01

# Age buckets x metro access flag x premium location flag.
_N_SEGMENTS = 6 * 2 * 2


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, stddev, range and exact quartiles for each numeric listing column."""
    listings = read_table(spark, data_dir, "listings")
    return describe(listings, [*NUMERIC_COLUMNS, "price_per_sqft", "price_cr"])


def segment_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by age bucket, metro access and premium location."""
    keys = ["age_bucket", "metro_accessible", "premium_location"]
    listings = _read_listings_with_price_and_area(spark, data_dir).withColumns(
        engineered_features()
    )
    means = listings.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        avg("price_cr").alias("mean_price"),
        avg(rupees_per_sqft(col("price_cr"))).alias("mean_rate"),
    )
    medians = exact_quantiles(
        listings, keys, col("price_cr"), {"median_price": 0.5}, _N_SEGMENTS
    )
    profile = means.join(medians, keys)
    return profile.select(*keys, "n_rows", "mean_price", "median_price", "mean_rate")


def sector_area_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of price on carpet area for each sector."""
    listings = _read_listings_with_price_and_area(spark, data_dir).filter(
        col("sector").isNotNull()
    )
    return linear_trends(listings, ["sector"], "carpet_area", "price_cr").drop("mean_x")


def approx_sector_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per sector with a sketch that stays small at any sector size."""
    listings = read_table(spark, data_dir, "listings")
    return (
        listings.filter(col("sector").isNotNull() & col("price_cr").isNotNull())
        .groupBy("sector")
        .agg(
            count("*").alias("n_rows"),
            F.min("price_cr").alias("min_price"),
            *approximate_quantiles(col("price_cr"), QUARTILES),
            F.max("price_cr").alias("max_price"),
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the listing ID, description and categorical columns."""
    columns = ["listing_id", "description", *CATEGORICAL_COLUMNS]
    counts = (
        read_table(spark, data_dir, "listings")
        .select(*(col(name).cast("string") for name in columns))
        .unpivot([], columns, "column_name", "value")
        .groupBy("column_name")
        .agg(
            count("value").alias("n_values"),
            approx_count_distinct("value", _DISTINCT_COUNT_ERROR).alias(
                "approx_distinct"
            ),
        )
    )
    return fill_missing_column_stats(counts, columns).fillna(0)


def _read_listings_with_price_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "listings")
    return listings.filter((col("price_cr") > 0) & (col("carpet_area") > 0))
