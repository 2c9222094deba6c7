"""Jobs that compare markets, each in its own currency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
)

from hearthmark.markets import CRORE, MARKETS
from hearthmark.operators.lookups import localize_if_small
from hearthmark.operators.quantiles import quantiles_of_counts, value_counts
from hearthmark.operators.reshaping import union_all
from hearthmark.operators.statistics import price_range
from hearthmark.sources.tables import read_table


def market_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct location count and price range of all three markets."""

    def summarize(
        market: str, table: str, area_col: str, price: Column, unit: str
    ) -> DataFrame:
        return read_table(spark, data_dir, table).agg(
            lit(market).alias("market"),
            lit(unit).alias("price_unit"),
            count("*").alias("n_rows"),
            count_distinct(area_col).alias("n_areas"),
            *price_range(price),
        )

    return union_all(
        [
            summarize("main", "listings", "sector", col("price_cr"), "INR crore"),
            summarize("usd", "listings_usd", "neighborhood", col("price_usd"), "USD"),
            summarize(
                "inr", "listings_inr", "sector", col("price_inr") / CRORE, "INR crore"
            ),
        ]
    )


def market_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's median price per square foot, indexed to its market median (100)."""
    listings = union_all(
        read_table(spark, data_dir, market.listings_table).select(
            lit(market.name).alias("market"),
            col(market.location).alias("area"),
            col(market.price).alias("price"),
            "sqft",
        )
        for market in MARKETS
    ).filter(col("area").isNotNull() & (col("price") > 0) & (col("sqft") > 0))

    keys = ["market", "area"]
    area_stats = localize_if_small(
        listings.groupBy(*keys).agg(
            count("*").alias("n_rows"), avg("price").alias("mean_price")
        )
    )
    n_areas = area_stats.count() if area_stats.isLocal() else None
    rate_counts = value_counts(listings, keys, col("price") / col("sqft"))
    market_rates = quantiles_of_counts(
        rate_counts, ["market"], {"market_rate": 0.5}, len(MARKETS)
    )
    return (
        area_stats.join(
            quantiles_of_counts(rate_counts, keys, {"median_rate": 0.5}, n_areas), keys
        )
        .join(broadcast(market_rates), "market")
        .withColumn(
            "rate_index", try_divide(100 * col("median_rate"), col("market_rate"))
        )
        .drop("market_rate")
    )
