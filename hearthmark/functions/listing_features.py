"""Structured features for main-market listings."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, log1p, try_divide, when

from hearthmark.functions.numeric import (
    as_double,
    to_indicator,
    right_closed_bucket,
    sum_columns,
)
from hearthmark.markets import CRORE

# Numeric and categorical listing columns.
NUMERIC_COLUMNS = (
    "bhk",
    "carpet_area",
    "super_area",
    "floor_no",
    "total_floors",
    "age_years",
    "bathrooms",
    "balconies",
    "parking",
    "amenity_score",
    "dist_metro_km",
    "dist_school_km",
    "dist_hospital_km",
    "dist_mall_km",
    "dist_airport_km",
)
CATEGORICAL_COLUMNS = (
    "sector",
    "property_type",
    "furnishing",
    "facing",
    "builder_grade",
    "tier",
)
ENCODED_COLUMNS = (*CATEGORICAL_COLUMNS, "age_bucket")

# Location tiers and furnishing levels, both in ascending order.
TIERS = ("budget", "affordable", "mid", "premium", "luxury", "ultra_luxury")
FURNISHINGS = ("Unfurnished", "Semi-Furnished", "Fully Furnished")

# Placeholder category for missing or invalid values.
MISSING_CATEGORY = "nan"

# Numeric features derived by `engineered_features`.
ENGINEERED_NUMERIC_FEATURES = (
    "area_ratio",
    "floor_ratio",
    "bath_per_bhk",
    "metro_accessible",
    "premium_location",
    "total_connectivity",
    "log_carpet_area",
    "log_dist_metro",
)

# Computed by `approximate_price_per_sqft`. It is derived from the price, so it leaks the target.
LEAKY_FEATURE = "price_per_sqft_approx"

# Bucket edges and labels for building age in years.
_AGE_EDGES = (-1, 0, 3, 7, 15, 100)
_AGE_LABELS = ("new", "recent", "established", "mature", "old")

_PREMIUM_TIERS = ("luxury", "ultra_luxury")
_METRO_WALKING_KM = 1.5
_AMENITY_DISTANCE_COLUMNS = ("dist_metro_km", "dist_school_km", "dist_mall_km")
_DISTANCE_OFFSET_KM = 0.1
_FALLBACK_RUPEES_PER_SQFT = 10_000.0


def age_bucket() -> Column:
    return right_closed_bucket(
        col("age_years"), _AGE_EDGES, _AGE_LABELS, MISSING_CATEGORY
    )


def engineered_features() -> dict[str, Column]:
    """Return ratio, age, accessibility and log features; undefined numbers are null, not inf."""
    return {
        "area_ratio": try_divide("carpet_area", as_double("super_area") + 1),
        "floor_ratio": try_divide("floor_no", as_double("total_floors") + 1),
        "bath_per_bhk": try_divide("bathrooms", "bhk"),
        "age_bucket": age_bucket(),
        "metro_accessible": to_indicator(col("dist_metro_km") <= _METRO_WALKING_KM),
        "premium_location": to_indicator(col("tier").isin(*_PREMIUM_TIERS)),
        "total_connectivity": sum_columns(
            try_divide(lit(1.0), col(distance_col) + _DISTANCE_OFFSET_KM)
            for distance_col in _AMENITY_DISTANCE_COLUMNS
        ),
        "log_carpet_area": log1p("carpet_area"),
        "log_dist_metro": log1p("dist_metro_km"),
    }


def rupees_per_sqft(price_cr: Column) -> Column:
    """Convert a price in crore to rupees per sq ft of carpet area; null for a null or 0 area."""
    return try_divide(price_cr * CRORE, col("carpet_area"))


def approximate_price_per_sqft(available_columns: Collection[str]) -> Column:
    """Derive price per sq ft from `price_cr`, falling back to `price_per_sqft`, then a default."""
    if "price_cr" in available_columns:
        return rupees_per_sqft(col("price_cr"))
    if "price_per_sqft" in available_columns:
        return as_double("price_per_sqft")
    return lit(_FALLBACK_RUPEES_PER_SQFT)


def feature_kind(feature_name: Column) -> Column:
    """Classify a model feature by type: `text`, `encoded` or `numeric`."""
    return (
        when(feature_name.startswith("nlp_"), "text")
        .when(feature_name.endswith("_enc"), "encoded")
        .otherwise("numeric")
    )


def feature_group(feature_name: Column) -> Column:
    """Map a model feature to its group: `nlp`, `location`, `size` or `other`."""
    return (
        when(feature_name.startswith("nlp_"), "nlp")
        .when(feature_name.isin("sector_enc", "tier_enc"), "location")
        .when(
            feature_name.isin("carpet_area", "super_area", "bhk", "log_carpet_area"),
            "size",
        )
        .otherwise("other")
    )
