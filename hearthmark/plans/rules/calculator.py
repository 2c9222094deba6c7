"""Jobs for the what-if price calculator."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.markets import INR, USD, Market
from hearthmark.operators.pricing import quotes_by_model, with_base_quote
from hearthmark.operators.validation import clamp_columns
from hearthmark.sources.tables import read_table

# Inclusive (min, max) bounds for each calculator input, by market.
INPUT_RANGES = {
    "usd": {
        "sqft": (600, 5000),
        "bedrooms": (1, 7),
        "bathrooms": (1, 6),
        "age_years": (0, 60),
        "school_rating": (1, 10),
        "dist_downtown": (0.5, 35),
        "garage_spaces": (0, 4),
        "hoa": (0, 500),
    },
    "inr": {
        "sqft": (400, 3000),
        "bhk": (1, 5),
        "floor_no": (0, 40),
        "age_years": (0, 30),
        "amenities": (1, 10),
        "dist_metro": (0.2, 15),
        "dist_hub": (0.5, 20),
        "parking": (0, 3),
    },
}


def usd_scenario_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calculator's four formula-based quotes for each USD scenario."""
    return _compute_quotes(spark, data_dir, USD)


def inr_scenario_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calculator's four formula-based quotes for each INR scenario."""
    return _compute_quotes(spark, data_dir, INR)


def clamp_scenario_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp USD scenario inputs to the calculator's ranges and count the clamped values."""
    return _read_clamped_scenarios(spark, data_dir, USD)


def clamp_inr_scenario_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp INR scenario inputs to the calculator's ranges and count the clamped values."""
    return _read_clamped_scenarios(spark, data_dir, INR)


def _compute_quotes(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    scenarios = read_table(spark, data_dir, market.scenarios_table)
    base_quotes = with_base_quote(
        scenarios, read_table(spark, data_dir, "market_areas"), market
    )
    quotes = quotes_by_model(base_quotes, market)
    return quotes.select(
        "scenario_id", "model_name", "base_quote", "quote", "quote_text"
    )


def _read_clamped_scenarios(
    spark: SparkSession, data_dir: str, market: Market
) -> DataFrame:
    ranges = INPUT_RANGES[market.name]
    scenarios = read_table(spark, data_dir, market.scenarios_table).select(
        "scenario_id", *ranges
    )
    return clamp_columns(scenarios, ranges)
