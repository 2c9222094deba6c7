"""Rule-based pricing: each market's valuation rule and the calculator's quote formulas.

Each function takes the base value of the property's location and references the other columns by
name. A null input yields a null price, never the minimum price.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from hearthmark.functions.numeric import (
    as_double,
    clamp_min,
    map_with_default,
    round_half_even,
    weighted_sum,
)
from hearthmark.markets import CRORE

# Price floor for valuations and quotes, in the market's currency.
MINIMUM_PRICE = {"usd": 50_000.0, "inr": 1_500_000.0}

# Main market valuation rule: multipliers applied to the sector's rate.
FURNISHING_FACTORS = {
    "Unfurnished": 1.00,
    "Semi-Furnished": 1.05,
    "Fully Furnished": 1.12,
}
BUILDER_GRADE_FACTORS = {
    "A-Grade": 1.10,
    "Tier-1": 1.08,
    "B-Grade": 1.00,
    "Tier-2": 0.95,
    "Independent": 0.92,
}

# USD market valuation rule: dollars per unit of each attribute.
USD_RULE_WEIGHTS = {
    "sqft": 150,
    "bedrooms": 10_000,
    "bathrooms": 7_000,
    "age_years": -2_000,
    "school_rating": 10_000,
    "dist_downtown": -3_000,
    "has_pool": 30_000,
    "garage_spaces": 6_000,
}

# INR market valuation rule: rupees per square foot per unit of each attribute.
INR_RULE_WEIGHTS = {
    "amenities": 200,
    "dist_metro": -300,
    "floor_no": 20,
    "age_years": -100,
    "furnishing": 400,
}
INR_MINIMUM_RATE = 2_000.0

# Calculator: fallback for locations without a base value.
DEFAULT_BASE_VALUE = {"usd": 400_000.0, "inr": 7_000.0}

# Calculator, USD market: dollars per unit of each input.
USD_QUOTE_WEIGHTS = {
    "sqft": 155,
    "bedrooms": 11_000,
    "bathrooms": 8_000,
    "age_years": -2_200,
    "school_rating": 11_000,
    "dist_downtown": -3_500,
    "has_pool": 35_000,
    "garage_spaces": 7_500,
    "hoa": 50,
}

# Calculator, INR market: rupees per square foot per unit of each input, premiums and multipliers.
INR_QUOTE_WEIGHTS = {
    "amenities": 180,
    "dist_metro": -250,
    "dist_hub": -100,
    "age_years": -80,
}
INR_QUOTE_TOP_FLOOR_PREMIUM = 0.15
INR_QUOTE_PARKING_PRICE = 100_000
INR_QUOTE_FURNISHING_FACTORS = {"Fully Furnished": 1.12, "Semi-Furnished": 1.06}
INR_QUOTE_PROPERTY_FACTORS = {"Villa": 1.25, "Builder Floor": 1.10}

# Calculator: multiplier applied to the base quote to get the price shown for each model.
MODEL_QUOTE_FACTORS = {
    "usd": {
        "Linear Regression": 0.96,
        "Random Forest": 0.99,
        "Gradient Boosting": 1.01,
        "Neural Network": 0.975,
    },
    "inr": {
        "Linear Regression": 0.94,
        "Random Forest": 0.98,
        "Gradient Boosting": 1.005,
        "Neural Network": 0.965,
    },
}


def main_rule_rate(base_rate: Column) -> Column:
    """Return the unrounded main-market rate in rupees per square foot.

    The top floor adds 10%, age deducts up to 25%, and distance to the metro adjusts the rate by
    between +8% and -10%.
    """
    furnishing_factor = map_with_default(col("furnishing"), FURNISHING_FACTORS)
    floor_factor = 1 + 0.10 * try_divide("floor_no", "total_floors")
    age_factor = clamp_min(1 - 0.012 * col("age_years"), 0.75)
    metro_factor = clamp_min(1.08 - 0.03 * col("dist_metro_km"), 0.90)
    builder_factor = map_with_default(col("builder_grade"), BUILDER_GRADE_FACTORS)
    return (
        base_rate
        * furnishing_factor
        * floor_factor
        * age_factor
        * metro_factor
        * builder_factor
    )


def main_rule_price(rate: Column) -> Column:
    """Return the main-market price in crore, rounded to three decimal places."""
    return round_half_even(rate * col("carpet_area") / CRORE, 3)


def usd_rule_price(base_price: Column) -> Column:
    """Return the USD-market price in dollars, rounded to the nearest hundred."""
    raw_price = weighted_sum(base_price, USD_RULE_WEIGHTS)
    return clamp_min(round_half_even(raw_price, -2), MINIMUM_PRICE["usd"])


def inr_rule_rate(base_rate: Column) -> Column:
    """Return the unrounded INR-market rate in rupees per square foot."""
    return clamp_min(weighted_sum(base_rate, INR_RULE_WEIGHTS), INR_MINIMUM_RATE)


def inr_rule_price(rate: Column) -> Column:
    """Return the INR-market price in rupees, rounded to the nearest thousand."""
    return clamp_min(round_half_even(rate * col("sqft"), -3), MINIMUM_PRICE["inr"])


def usd_base_quote(base_price: Column) -> Column:
    """Return the calculator's quote in dollars, before the per-model multipliers."""
    return weighted_sum(base_price, USD_QUOTE_WEIGHTS)


def inr_base_quote(base_rate: Column) -> Column:
    """Return the calculator's quote in rupees, before the per-model multipliers."""
    floor_ratio = try_divide("floor_no", as_double("total_floors") + 1)
    floor_adjusted_rate = base_rate * (1 + INR_QUOTE_TOP_FLOOR_PREMIUM * floor_ratio)
    parking_rate = try_divide(
        as_double("parking") * INR_QUOTE_PARKING_PRICE, col("sqft")
    )
    rate = weighted_sum(floor_adjusted_rate, INR_QUOTE_WEIGHTS) + parking_rate
    furnishing_factor = map_with_default(
        col("furnishing"), INR_QUOTE_FURNISHING_FACTORS, default=1.0
    )
    type_factor = map_with_default(
        col("property_type"), INR_QUOTE_PROPERTY_FACTORS, default=1.0
    )
    return clamp_min(
        rate * col("sqft") * furnishing_factor * type_factor, MINIMUM_PRICE["inr"]
    )


BASE_QUOTES = {"usd": usd_base_quote, "inr": inr_base_quote}
