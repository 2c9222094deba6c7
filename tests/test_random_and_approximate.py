"""Tests that random and approximate jobs stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from hearthmark import plans
from hearthmark.functions.lexicons import LUXURY_WORDS
from tests.helpers import assert_proportion, read_pandas, to_pandas


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    listings = read_pandas(data_dir, "listings")
    rows = plans.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 8
    for name, n_values, estimate in rows:
        assert n_values == listings[name].count()
        assert estimate == pytest.approx(listings[name].nunique(), rel=0.05, abs=2)


def test_sector_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    priced_listings = read_pandas(data_dir, "listings").dropna(subset="price_cr")
    prices_by_sector = priced_listings.groupby("sector")["price_cr"]
    rows = plans.approx_sector_price_quantiles(spark, data_dir).collect()
    assert len(rows) == prices_by_sector.ngroups
    for row in rows:
        sorted_prices = np.sort(prices_by_sector.get_group(row["sector"]))
        n = len(sorted_prices)
        assert (row["n_rows"], row["min_price"], row["max_price"]) == (
            n,
            sorted_prices[0],
            sorted_prices[-1],
        )
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            rank_bounds = [
                math.floor((quantile - 0.01) * n),
                math.ceil((quantile + 0.01) * n) + 1,
            ]
            low, high = sorted_prices[np.clip(rank_bounds, 1, n) - 1]
            assert low <= row[name] <= high


def test_split_is_complete_proportional_and_unbiased(spark, medium_data):
    priced_listings = (
        read_pandas(medium_data, "listings").query("price_cr > 0").drop_duplicates()
    )
    split = to_pandas(plans.split_listings(spark, medium_data))
    assert sorted(split["listing_id"]) == sorted(priced_listings["listing_id"])

    split = split.merge(priced_listings, on="listing_id")
    is_test = split["split_name"] == "test"
    assert (split["fold"].isna() == is_test).all()
    for name, fraction in (("test", 0.20), ("validation", 0.12), ("train", 0.68)):
        assert_proportion(split["split_name"] == name, fraction)
    for fold in range(5):
        assert_proportion(split[~is_test]["fold"] == fold, 0.2)
        assert_proportion(
            split[split["fold"] == fold]["split_name"] == "validation", 0.15
        )
    for column in ("listing_id", "price_cr", "listed_at"):
        assert_proportion(is_test[split[column] > split[column].median()], 0.2)


def test_different_seeds_give_independent_splits(spark, medium_data):
    first, second = (
        to_pandas(plans.split_listings(spark, medium_data, seed)) for seed in (42, 43)
    )
    merged = pd.merge(first, second, on="listing_id").query("split_name_x == 'test'")
    assert_proportion(merged["split_name_y"] == "test", 0.2)
