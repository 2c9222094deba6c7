"""Jobs that price listings with each market's fixed rule, the baseline for the trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from hearthmark.functions.error_metrics import error_metrics
from hearthmark.operators import pricing
from hearthmark.operators.ranking import top_k_per_group
from hearthmark.operators.reshaping import union_all
from hearthmark.sources.tables import read_table


def rule_price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each main-market listing from its sector rate and property-specific multipliers."""
    return _price_listings(spark, data_dir).select(
        "listing_id", "rule_rate", "rule_price_cr"
    )


def rule_price_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each USD listing as its neighbourhood base price plus property-specific adjustments."""
    return _price_houses(spark, data_dir).select("listing_id", "rule_price_usd")


def rule_price_inr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each INR listing as its floor area times an adjusted rate."""
    return _price_flats(spark, data_dir).select(
        "listing_id", "rule_rate", "rule_price_inr"
    )


def rule_price_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each market's rule prices against the positive listed prices."""
    return union_all(
        [
            _compute_error_metrics(
                "main", _price_listings(spark, data_dir), "price_cr", "rule_price_cr"
            ),
            _compute_error_metrics(
                "usd", _price_houses(spark, data_dir), "price_usd", "rule_price_usd"
            ),
            _compute_error_metrics(
                "inr", _price_flats(spark, data_dir), "price_inr", "rule_price_inr"
            ),
        ]
    )


def underpriced_listings_by_sector(
    spark: SparkSession, data_dir: str, n_listings: int = 10
) -> DataFrame:
    """Return the `n_listings` distinct listings per sector furthest below their rule price."""
    price = col("price_cr")
    rule_price = col("rule_price_cr")
    candidates = (
        _price_listings(spark, data_dir)
        .filter((price > 0) & (rule_price > price))
        .select("sector", "listing_id", price, rule_price)
        .distinct()
        .withColumn("gap_cr", F.round(rule_price - price, 3))
    )
    order_by = [desc("gap_cr"), "listing_id"]
    top_listings = top_k_per_group(
        candidates, ["sector"], order_by, n_listings, "gap_rank"
    )
    return top_listings.select(
        "sector", "gap_rank", "listing_id", price, rule_price, "gap_cr"
    )


def _price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    sectors = read_table(spark, data_dir, "sectors")
    return pricing.with_main_rule_price(
        read_table(spark, data_dir, "listings"), sectors
    )


def _price_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = read_table(spark, data_dir, "market_areas")
    return pricing.with_usd_rule_price(
        read_table(spark, data_dir, "listings_usd"), areas
    )


def _price_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = read_table(spark, data_dir, "market_areas")
    return pricing.with_inr_rule_price(
        read_table(spark, data_dir, "listings_inr"), areas
    )


def _compute_error_metrics(
    market: str, df: DataFrame, price_col: str, rule_price_col: str
) -> DataFrame:
    actual = when(col(price_col) > 0, col(price_col))
    return df.agg(
        lit(market).alias("market"),
        count("*").alias("n_rows"),
        *error_metrics(actual, col(rule_price_col)),
    )
