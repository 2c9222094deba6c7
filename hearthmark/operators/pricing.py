"""Rule-based pricing for batch and streaming DataFrames of homes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, stack

from hearthmark.functions import price_rules
from hearthmark.functions.display import price_text
from hearthmark.functions.numeric import clamp_min, round_half_even
from hearthmark.markets import INR, USD, Market
from hearthmark.operators.lookups import lookup, with_sector_details


def with_base_value(
    homes_df: DataFrame, market_areas_df: DataFrame, market: Market
) -> DataFrame:
    """Add the `base_value` of each home's location; null if it is unknown or recorded as 0."""
    valid_areas_df = market_areas_df.filter(
        (col("market") == market.name) & (col("base_value") != 0)
    )
    base_values_df = valid_areas_df.select(
        col("area").alias(market.location), "base_value"
    )
    return lookup(homes_df, base_values_df, [market.location])


def with_main_rule_price(listings_df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    """Add `rule_rate`, rounded to rupees, and `rule_price_cr`, which uses the unrounded rate."""
    rates_df = with_sector_details(listings_df, sectors_df).withColumn(
        "rule_rate", price_rules.main_rule_rate(col("base_price"))
    )
    return rates_df.withColumns(
        {
            "rule_price_cr": price_rules.main_rule_price(col("rule_rate")),
            "rule_rate": round_half_even(col("rule_rate"), 0),
        }
    )


def with_usd_rule_price(houses_df: DataFrame, market_areas_df: DataFrame) -> DataFrame:
    """Add `rule_price_usd`."""
    return with_base_value(houses_df, market_areas_df, USD).withColumn(
        "rule_price_usd", price_rules.usd_rule_price(col("base_value"))
    )


def with_inr_rule_price(flats_df: DataFrame, market_areas_df: DataFrame) -> DataFrame:
    """Add `rule_rate` and `rule_price_inr`."""
    return (
        with_base_value(flats_df, market_areas_df, INR)
        .withColumn("rule_rate", price_rules.inr_rule_rate(col("base_value")))
        .withColumn("rule_price_inr", price_rules.inr_rule_price(col("rule_rate")))
    )


def with_base_quote(
    scenarios_df: DataFrame, market_areas_df: DataFrame, market: Market
) -> DataFrame:
    """Add the calculator's `base_quote`, using the default base value if a location has none."""
    base_value = coalesce(
        "base_value", lit(price_rules.DEFAULT_BASE_VALUE[market.name])
    )
    return with_base_value(scenarios_df, market_areas_df, market).withColumn(
        "base_quote", price_rules.BASE_QUOTES[market.name](base_value)
    )


def quotes_by_model(base_quotes_df: DataFrame, market: Market) -> DataFrame:
    """Expand each `base_quote` to one row per model, with `model_name`, `quote` and `quote_text`."""
    factors = price_rules.MODEL_QUOTE_FACTORS[market.name]
    stack_args = [
        lit(value) for model_and_factor in factors.items() for value in model_and_factor
    ]
    quote = clamp_min(
        col("base_quote") * col("factor"), price_rules.MINIMUM_PRICE[market.name]
    )
    return (
        base_quotes_df.select(
            "*", stack(lit(len(factors)), *stack_args).alias("model_name", "factor")
        )
        .withColumn("quote", quote)
        .withColumn(
            "quote_text", price_text(col("quote"), market, market.quote_decimals)
        )
        .drop("factor")
    )
