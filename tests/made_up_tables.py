"""Small test tables covering edge cases. All rows, names and malformed lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hearthmark.sources.schemas import LISTING_RECORD, SCHEMAS

START_TIME = datetime(2024, 1, 31, 23, 59, 59, 999_999)
MAX_INT32 = 2**31 - 1

BASE_HOME = {
    "sector": "Alder Park",
    "tier": "mid",
    "property_type": "Apartment",
    "bhk": 2,
    "carpet_area": 1000,
    "super_area": 1299,
    "floor_no": 5,
    "total_floors": 10,
    "age_years": 5,
    "bathrooms": 3,
    "balconies": 1,
    "furnishing": "Semi-Furnished",
    "facing": "East",
    "builder_grade": "A-Grade",
    "parking": 1,
    "amenity_score": 5.5,
    "dist_metro_km": 1.9,
    "dist_school_km": 0.4,
    "dist_hospital_km": 2.0,
    "dist_mall_km": 3.9,
    "dist_airport_km": 20.0,
    "price_per_sqft": 12000.0,
    "price_cr": 1.2,
    "description": "Spacious flat with a pool and gym, ready to move.",
}
BASE_HOUSE = {
    "neighborhood": "Twin Name",
    "sqft": 2000,
    "bedrooms": 3,
    "bathrooms": 2,
    "age_years": 10,
    "school_rating": 7.0,
    "dist_downtown": 10.0,
    "has_pool": 1,
    "garage_spaces": 2,
    "hoa": 100,
    "price_usd": 700_000.0,
}
BASE_FLAT = {
    "sector": "Twin Name",
    "property_type": "Villa",
    "sqft": 1000,
    "bhk": 3,
    "floor_no": 10,
    "total_floors": 19,
    "age_years": 5,
    "amenities": 5.0,
    "dist_metro": 2.0,
    "dist_hub": 6.0,
    "parking": 1,
    "price_inr": 9_000_000.0,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    " outer blanks ",
    'a "quoted", word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "ends in a break\n",
    "\ttabbed\t",
    "#hash",
    "null",
    "Café naïve 房子 घर 🏠 villa_x villa2 villa",
    "READY-TO-MOVE!! Under\n\tconstruction",
    "world-class high-end well-maintained",
    "every small gold parking spans",
    'nul\0"',
    "pool the pool of a pool " * 900 + "palatial",
]

_EDGE_CASE_HOMES = [
    *({"age_years": age} for age in (-1, 0, 1, 3, 4, 7, 8, 15, 16, 100, 101)),
    *({"description": text} for text in EDGE_CASE_TEXTS),
    *(
        {"sector": name}
        for name in (" Alder Park", "alder park", "", "nan", "Ōak", "￿", "🏠")
    ),
    *({name: None} for name in BASE_HOME),
    dict.fromkeys(BASE_HOME),
    {"bhk": 0, "carpet_area": 0, "total_floors": 0},
    {"super_area": -1, "total_floors": -1, "carpet_area": -1, "dist_metro_km": -1.0},
    {"dist_school_km": -0.1, "dist_metro_km": 1.5},
    {"super_area": MAX_INT32, "total_floors": MAX_INT32},
    {"furnishing": "unfurnished", "builder_grade": "Ungraded", "tier": "Luxury"},
    {"price_cr": 0.0},
    {"price_cr": -1.0},
    {"price_cr": 250.0, "carpet_area": 6000},
    {"bhk": 6, "price_cr": 0.1, "tier": "budget", "sector": "Birch Row"},
    {"bhk": 6, "price_cr": 0.1, "tier": "budget", "sector": "Birch Row"},
    {
        "bhk": 6,
        "price_cr": 0.1,
        "tier": "budget",
        "sector": "Birch Row",
        "carpet_area": 700,
    },
    {"tier": "ultra_luxury", "sector": "Tied B", "price_cr": 9.0},
    {"tier": "luxury", "sector": "Tied A", "price_cr": 9.0},
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def csv_line(**overrides: str) -> str:
    """Build a CSV line from a valid listing record, applying the given raw field overrides."""
    record = {"listing_id": 7, **BASE_HOME, "description": "plain", **overrides}
    return ",".join(str(record[name]) for name in LISTING_RECORD.names)


def build_edge_case_tables() -> dict[str, list[dict]]:
    listings = [
        {
            **BASE_HOME,
            "price_cr": 0.5 + n * 0.037,
            **overrides,
            "listing_id": n,
            "listed_at": _timestamp_after(n),
        }
        for n, overrides in enumerate(_EDGE_CASE_HOMES)
    ]
    unseen_categories = [
        {"sector": "Nowhere", "facing": "Up"},
        {"sector": "Nowhere", "property_type": "Boat"},
    ]
    requests = [
        {
            **BASE_HOME,
            **overrides,
            "request_id": n,
            "draft_id": n // 3,
            "submitted_at": _timestamp_after(-n % 2),
        }
        for n, overrides in enumerate([*unseen_categories, *_EDGE_CASE_HOMES])
    ]
    houses = _build_variants(
        BASE_HOUSE, "neighborhood", "price_usd", {"age_years": MAX_INT32}
    )
    flats = _build_variants(
        BASE_FLAT, "sector", "price_inr", {"dist_metro": 90.0}, {"total_floors": -1}
    )
    furnishings = [
        "Fully Furnished",
        "Semi-Furnished",
        "Unfurnished",
        "furnished",
        None,
    ]
    return {
        "listings": listings + listings[:3] * 2,
        "new_listings": requests + requests[:2],
        "listing_lines": _build_listing_lines(),
        "listings_usd": houses,
        "listings_inr": [{**flat, "furnishing": n % 3} for n, flat in enumerate(flats)],
        "scenarios_usd": houses,
        "scenarios_inr": [
            {**flat, "furnishing": furnishings[n % 5]} for n, flat in enumerate(flats)
        ],
        "estimate_log": _build_estimates(),
        "sectors": [
            {"sector": "Alder Park", "base_price": 10_000, "tier": "mid"},
            {"sector": "Birch Row", "base_price": 5_000, "tier": "budget"},
            {"sector": "No Listings", "base_price": 9_000, "tier": "mid"},
        ],
        "market_areas": [
            {"area": area, "market": market, "base_value": value}
            for market, base_value in (("usd", 300_000.0), ("inr", 8_000.0))
            for area, value in (
                ("Twin Name", base_value),
                ("Zero", 0.0),
                ("Blank", None),
            )
        ],
        "stop_words": [{"word": word} for word in ("the", "of", "and", "with", "to")],
    }


def _timestamp_after(days: int) -> datetime:
    return START_TIME + timedelta(days=days)


def _build_variants(
    base_row: dict, location_col: str, price_col: str, *extra_cases: dict
) -> list[dict]:
    edge_cases = [
        {},
        *({location_col: name} for name in ("Zero", "Blank", "Unknown", "twin name")),
        *({name: None} for name in base_row),
        {"sqft": 0},
        {"sqft": 1001, price_col: 123_456.0},
        {"sqft": 1003, price_col: 0.0},
        *extra_cases,
    ]
    return [
        {
            **base_row,
            **overrides,
            "listing_id": n,
            "scenario_id": n,
            "session_id": n // 4 or None,
            "requested_at": _timestamp_after(-n % 3),
        }
        for n, overrides in enumerate(edge_cases)
    ]


def _build_listing_lines() -> list[dict]:
    lines = [
        ",".join(LISTING_RECORD.names),
        csv_line(),
        csv_line(),
        None,
        "",
        csv_line() + ",extra",
        csv_line(description='"open'),
        csv_line(description='"a, ""b""\nc"', bhk=""),
        csv_line(bhk="2.0"),
        csv_line(bhk="2147483648"),
        csv_line(listing_id=""),
    ]
    return [
        {"line_id": n, "file_name": "a.csv", "raw_line": line}
        for n, line in enumerate(lines)
    ]


def _build_estimates() -> list[dict]:
    accurate_pairs = [(100.0, 90.0), (200.0, 220.0), (400.0, 400.0)]
    pairs_by_model = {
        ("usd", "Random Forest"): accurate_pairs,
        ("usd", "Gradient Boosting"): accurate_pairs,
        ("usd", "Neural Network"): [
            (100.0, -5.0),
            (300.0, 9000.0),
            (0.0, 1.0),
            (None, 1.0),
        ],
        ("inr", "Linear Regression"): [(0.1, 0.2)] * 7 + [(5.0, None)],
        ("main", "Deep Learning"): [(1.0, 0.5), (2.0, 1.5)],
        ("main", "Lasso Regression"): [(1.0, -1.0), (2.0, -0.5)],
    }
    rows = [
        {"market": market, "model_name": model, "actual": actual, "estimate": estimate}
        for (market, model), pairs in pairs_by_model.items()
        for actual, estimate in pairs
    ]
    areas = ["Alder Park", None, "Unknown"]
    return [
        {
            **row,
            "estimate_id": n,
            "home_id": n,
            "area": areas[n % 3],
            "estimated_at": _timestamp_after(n % 2),
        }
        for n, row in enumerate(rows)
    ]
