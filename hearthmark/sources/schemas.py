"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_HOME_FIELDS = [
    *_fields(StringType(), "sector", "tier", "property_type"),
    *_fields(
        IntegerType(), "bhk", "carpet_area", "super_area", "floor_no", "total_floors"
    ),
    *_fields(IntegerType(), "age_years", "bathrooms", "balconies"),
    *_fields(StringType(), "furnishing", "facing", "builder_grade"),
    *_fields(IntegerType(), "parking"),
    *_fields(DoubleType(), "amenity_score", "dist_metro_km", "dist_school_km"),
    *_fields(DoubleType(), "dist_hospital_km", "dist_mall_km", "dist_airport_km"),
]

# Schema of a raw CSV record: a listing without its timestamp.
LISTING_RECORD = StructType(
    [
        *_fields(LongType(), "listing_id"),
        *_HOME_FIELDS,
        *_fields(DoubleType(), "price_per_sqft", "price_cr"),
        *_fields(StringType(), "description"),
    ]
)

SCHEMAS = {
    "listings": StructType(
        [*LISTING_RECORD, *_fields(TimestampNTZType(), "listed_at")]
    ),
    "new_listings": StructType(
        [
            *_fields(LongType(), "request_id", "draft_id"),
            *_HOME_FIELDS,
            *_fields(StringType(), "description"),
            *_fields(TimestampNTZType(), "submitted_at"),
        ]
    ),
    "listing_lines": StructType(
        [
            *_fields(LongType(), "line_id"),
            *_fields(StringType(), "file_name", "raw_line"),
        ]
    ),
    "listings_usd": StructType(
        [
            *_fields(LongType(), "listing_id"),
            *_fields(StringType(), "neighborhood"),
            *_fields(LongType(), "sqft"),
            *_fields(IntegerType(), "bedrooms", "bathrooms", "age_years"),
            *_fields(DoubleType(), "school_rating", "dist_downtown"),
            *_fields(IntegerType(), "has_pool", "garage_spaces"),
            *_fields(DoubleType(), "price_usd"),
        ]
    ),
    "listings_inr": StructType(
        [
            *_fields(LongType(), "listing_id"),
            *_fields(StringType(), "sector"),
            *_fields(LongType(), "sqft"),
            *_fields(IntegerType(), "bhk", "floor_no", "age_years"),
            *_fields(DoubleType(), "amenities", "dist_metro"),
            *_fields(IntegerType(), "parking", "furnishing"),
            *_fields(DoubleType(), "price_inr"),
        ]
    ),
    "scenarios_usd": StructType(
        [
            *_fields(LongType(), "scenario_id", "session_id"),
            *_fields(TimestampNTZType(), "requested_at"),
            *_fields(StringType(), "neighborhood"),
            *_fields(LongType(), "sqft"),
            *_fields(IntegerType(), "bedrooms", "bathrooms", "age_years"),
            *_fields(DoubleType(), "school_rating", "dist_downtown"),
            *_fields(IntegerType(), "has_pool", "garage_spaces", "hoa"),
        ]
    ),
    "scenarios_inr": StructType(
        [
            *_fields(LongType(), "scenario_id", "session_id"),
            *_fields(TimestampNTZType(), "requested_at"),
            *_fields(StringType(), "sector", "property_type", "furnishing"),
            *_fields(LongType(), "sqft"),
            *_fields(IntegerType(), "bhk", "floor_no", "total_floors", "age_years"),
            *_fields(DoubleType(), "amenities", "dist_metro", "dist_hub"),
            *_fields(IntegerType(), "parking"),
        ]
    ),
    "estimate_log": StructType(
        [
            *_fields(LongType(), "estimate_id", "home_id"),
            *_fields(StringType(), "market", "area", "model_name"),
            *_fields(DoubleType(), "actual", "estimate"),
            *_fields(TimestampNTZType(), "estimated_at"),
        ]
    ),
    "sectors": StructType(
        [
            *_fields(StringType(), "sector"),
            *_fields(IntegerType(), "base_price"),
            *_fields(StringType(), "tier"),
        ]
    ),
    "market_areas": StructType(
        [
            *_fields(StringType(), "area", "market"),
            *_fields(DoubleType(), "base_value"),
        ]
    ),
    "stop_words": StructType(_fields(StringType(), "word")),
}


def check_schema(table: str, schema: StructType) -> None:
    """Validate `schema` against the table's declared schema, raising an error with all mismatches.

    Column order is ignored because Parquet columns are resolved by name.
    """
    declared = _type_names(SCHEMAS[table])
    actual = _type_names(schema)
    mismatches = [
        *(f"column {name} is missing" for name in declared if name not in actual),
        *(f"column {name} is not declared" for name in actual if name not in declared),
        *(
            f"column {name} is {actual[name]} instead of {type_name}"
            for name, type_name in declared.items()
            if actual.get(name, type_name) != type_name
        ),
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{table} differs from its schema: {'; '.join(mismatches)}"
        )


def _type_names(schema: StructType) -> dict[str, str]:
    # Parquet writers differ on whether timestamps have a time zone; both read as the declared type.
    timestamp_types = (TimestampType, TimestampNTZType)
    return {
        field.name: (
            "timestamp"
            if isinstance(field.dataType, timestamp_types)
            else field.dataType.simpleString()
        )
        for field in schema
    }
