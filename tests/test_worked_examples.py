"""Tests of job output against hand-computed or NumPy results. All small tables are synthetic."""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from hearthmark import plans
from hearthmark.markets import MARKETS
from tests.helpers import read_pandas, to_pandas
from tests.made_up_tables import BASE_HOME, START_TIME, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, with default IDs and timestamps."""

    def run_job(job, **tables):
        for table, rows in tables.items():
            id_cols, time_cols = ("listing_id", "request_id", "estimate_id"), (
                "listed_at",
                "estimated_at",
            )
            rows_with_defaults = [
                {
                    **dict.fromkeys(id_cols, i),
                    **dict.fromkeys(time_cols, START_TIME),
                    **row,
                }
                for i, row in enumerate(rows)
            ]
            write_table(tmp_path / f"{table}.parquet", table, rows_with_defaults)
        return to_pandas(job(spark, str(tmp_path)))

    return run_job


def make_estimates(market, model_name, pairs):
    return [
        {
            "market": market,
            "model_name": model_name,
            "actual": actual,
            "estimate": estimate,
        }
        for actual, estimate in pairs
    ]


def test_sector_area_price_trends(run):
    rows = [
        ("A", 100, 1),
        ("A", 200, 4),
        ("A", 300, 4),
        ("A", 0, 9),
        ("B", 50, 1),
        ("B", 50, 2),
    ]
    listings = [dict(zip(("sector", "carpet_area", "price_cr"), row)) for row in rows]
    result = run(plans.sector_area_price_trends, listings=listings).set_index("sector")
    np.testing.assert_allclose(
        result.loc["A"], [3, 0.015, 0, np.sqrt(0.75)], atol=1e-12
    )
    np.testing.assert_allclose(result.loc["B"], [2, np.nan, np.nan, np.nan])


def test_market_rate_comparison(spark, small_data):
    result = to_pandas(plans.market_rate_comparison(spark, small_data))
    for market in MARKETS:
        listings = read_pandas(small_data, market.listings_table).dropna(
            subset=market.location
        )
        listings = listings.query(f"{market.price} > 0 and sqft > 0").eval(
            f"r = {market.price} / sqft"
        )
        expected = listings.groupby(market.location).agg(
            n_rows=("r", "size"),
            mean_price=(market.price, "mean"),
            median_rate=("r", "median"),
        )
        expected["rate_index"] = 100 * expected["median_rate"] / listings["r"].median()
        actual = result[result["market"] == market.name].set_index("area").sort_index()
        np.testing.assert_allclose(actual[expected.columns], expected)


def test_underpriced_listings_by_sector(run):
    # The rule-based valuation of BASE_HOME is 1.05 * 1.05 * 0.94 * 1.023 * 1.10 = 1.166 crore.
    prices = [1.0] * 10 + [0.5, 1.166, 2.0, 0.0]
    listings = [{**BASE_HOME, "price_cr": price} for price in prices]
    result = run(
        plans.underpriced_listings_by_sector,
        listings=[*listings, {**listings[10], "listing_id": 10}],
        sectors=[{"sector": BASE_HOME["sector"], "base_price": 10_000, "tier": "mid"}],
    ).sort_values("gap_rank")
    assert result["listing_id"].tolist() == [10, *range(9)]
    assert result["gap_cr"].tolist() == [0.666] + [0.166] * 9


def test_unseen_category_report(run):
    boat = {**BASE_HOME, "property_type": "Boat"}
    result = run(
        plans.unseen_category_report,
        listings=[BASE_HOME, {**BASE_HOME, "property_type": " Villa"}],
        new_listings=[
            boat,
            {**boat, "request_id": 0},
            {**boat, "facing": None},
            BASE_HOME,
        ],
    )
    assert sorted(result.to_numpy().tolist()) == [
        ["facing", "nan", 1, "East"],
        ["property_type", "Boat", 2, " Villa"],
    ]


def test_best_model_is_selected_per_metric(run):
    errors_by_model = {
        "Even": (4, 4),
        "Least overall": (6, 0),
        "Right on cheap homes": (0, 7),
    }
    estimate_log = [
        row
        for name, (cheap_error, expensive_error) in errors_by_model.items()
        for row in make_estimates(
            "usd", name, [(10, 10 + cheap_error), (100, 100 + expensive_error), (0, 5)]
        )
    ]
    best_models = run(plans.best_model_per_metric, estimate_log=estimate_log).set_index(
        "metric"
    )
    assert best_models["model_name"][["r2", "mae", "mape"]].tolist() == list(
        errors_by_model
    )
    assert best_models["metric_value"].to_dict() == pytest.approx(
        {"r2": 1 - 32 / 4050, "mae": 3, "mape": 3.5}
    )

    points = run(
        plans.best_model_actual_vs_estimate, estimate_log=estimate_log
    ).sort_values("actual")
    assert set(points["model_name"]) == {"Even"}
    np.testing.assert_allclose(
        points[["actual", "estimate", "residual", "axis_low", "axis_high"]],
        [[10, 14, -4, 9, 114.4], [100, 104, -4, 9, 114.4]],
    )


def test_ties_are_broken_by_model_name_regardless_of_row_order(run):
    rng, estimate_log = np.random.default_rng(0), []
    for market in ascii_lowercase:
        pairs = rng.uniform(1e6, 3e7, (200, 2))
        estimate_log += make_estimates(market, "B", pairs) + make_estimates(
            market, "A", rng.permutation(pairs)
        )
    assert (
        run(plans.best_model_per_metric, estimate_log=estimate_log)[
            "model_name"
        ].tolist()
        == ["A"] * 78
    )
