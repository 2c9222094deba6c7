"""Currency units and the definitions of the two comparison markets.

Each market uses its own currency; the package never converts between currencies. The main market
has a wider schema than these two and quotes its prices in crore.
"""

from dataclasses import dataclass

LAKH = 1e5
CRORE = 1e7


@dataclass(frozen=True)
class Market:
    """Column names and currency display settings for a market."""

    name: str
    currency: str
    symbol: str
    display_unit: str
    display_unit_size: float
    quote_decimals: int
    location: str
    numbers: tuple[str, ...]
    price: str

    @property
    def listings_table(self) -> str:
        return f"listings_{self.name}"

    @property
    def scenarios_table(self) -> str:
        return f"scenarios_{self.name}"

    @property
    def features(self) -> tuple[str, ...]:
        """All listing columns except the ID and the price."""
        return (self.location, *self.numbers)


USD = Market(
    name="usd",
    currency="USD",
    symbol="$",
    display_unit="K",
    display_unit_size=1e3,
    quote_decimals=0,
    location="neighborhood",
    numbers=(
        "sqft",
        "bedrooms",
        "bathrooms",
        "age_years",
        "school_rating",
        "dist_downtown",
        "has_pool",
        "garage_spaces",
    ),
    price="price_usd",
)

INR = Market(
    name="inr",
    currency="INR",
    symbol="₹",
    display_unit="L",
    display_unit_size=LAKH,
    quote_decimals=1,
    location="sector",
    numbers=(
        "sqft",
        "bhk",
        "floor_no",
        "age_years",
        "amenities",
        "dist_metro",
        "parking",
        "furnishing",
    ),
    price="price_inr",
)

MARKETS = (USD, INR)
