"""Tests for column expressions against hand-calculated values."""

import math

import pytest
from pyspark.sql.functions import col, lit

from hearthmark.functions import description_features as text_features
from hearthmark.functions import (
    error_metrics,
    listing_features,
    numeric,
    price_rules,
    text,
)
from tests.made_up_tables import BASE_FLAT, BASE_HOME, BASE_HOUSE


@pytest.fixture
def value_of(spark):
    """Return a function that evaluates an expression on a single row with the given columns."""

    def evaluate(expression, **columns):
        df = spark.range(1).select(
            *(lit(value).alias(name) for name, value in columns.items())
        )
        return df.select(expression).first()[0]

    return evaluate


@pytest.mark.parametrize(
    ("value", "decimals", "expected"),
    [
        (250.0, -2, 200.0),
        (350.0, -2, 400.0),
        (250.00001, -2, 200.0),
        (250.01, -2, 300.0),
        (-2.5, 0, -2.0),
        (1.0005, 3, 1.0),
        (1.0015, 3, 1.002),
    ],
)
def test_ties_and_near_ties_round_to_even(value_of, value, decimals, expected):
    assert value_of(numeric.round_half_even(lit(value), decimals)) == expected


def test_clamp_preserves_nulls(value_of):
    null_col = lit(None).cast("double")
    assert value_of(numeric.clamp_min(null_col, 1)) is None
    assert value_of(numeric.clamp(null_col, 1, 2)) is None
    assert value_of(numeric.zero_if_missing(lit(math.nan))) == 0


def test_age_buckets_are_right_inclusive(value_of):
    ages = {0: "new", 3: "recent", 7: "established", 15: "mature", 100: "old"}
    ages |= {-1: "nan", 101: "nan"}
    assert {
        age: value_of(listing_features.age_bucket(), age_years=age) for age in ages
    } == ages


def test_engineered_features(value_of):
    features = listing_features.engineered_features()
    values = {
        name: value_of(feature, **BASE_HOME) for name, feature in features.items()
    }
    assert values == pytest.approx(
        {
            "area_ratio": 1000 / 1300,
            "floor_ratio": 5 / 11,
            "bath_per_bhk": 1.5,
            "age_bucket": "established",
            "metro_accessible": 0,
            "premium_location": 0,
            "total_connectivity": 0.5 + 2 + 0.25,
            "log_carpet_area": math.log(1001),
            "log_dist_metro": math.log(2.9),
        }
    )


def test_approximate_price_per_sqft_falls_back_when_columns_are_missing(value_of):
    listing = {**BASE_HOME, "price_per_sqft": 777.0}
    rates = [
        value_of(listing_features.approximate_price_per_sqft(columns), **listing)
        for columns in (["price_cr", "price_per_sqft"], ["price_per_sqft"], [])
    ]
    assert rates == pytest.approx([12_000, 777, 10_000])


def test_valuation_rules(value_of):
    rate = 10_000 * 1.05 * 1.05 * 0.94 * 1.023 * 1.10
    assert value_of(
        price_rules.main_rule_rate(lit(10_000)), **BASE_HOME
    ) == pytest.approx(rate)
    assert value_of(price_rules.main_rule_price(lit(rate)), **BASE_HOME) == 1.166
    assert value_of(price_rules.usd_rule_price(lit(300_000.0)), **BASE_HOUSE) == 706_000
    assert (
        value_of(price_rules.inr_rule_rate(lit(8_000.0)), **BASE_FLAT, furnishing=1)
        == 8_500
    )
    assert value_of(price_rules.inr_rule_price(lit(8_500.0)), sqft=1001) == 8_508_000


def test_calculator_quotes(value_of):
    assert value_of(price_rules.usd_base_quote(lit(300_000.0)), **BASE_HOUSE) == 734_000
    flat = {**BASE_FLAT, "furnishing": "Semi-Furnished"}
    quote = value_of(price_rules.inr_base_quote(lit(8_000.0)), **flat)
    assert quote == pytest.approx(1000 * 8_100 * 1.06 * 1.25)


def test_clean_text_is_idempotent_and_keeps_only_ascii_words(value_of):
    cleaned = text.clean_text(lit("  3BHK, Café!\n<b>EV</b> 🏠 "))
    assert value_of(cleaned) == value_of(text.clean_text(cleaned)) == "3bhk caf b ev b"


def test_length_features_are_zero_for_empty_text(value_of):
    features = text_features.length_features(lit(""))
    assert [value_of(feature) for feature in features.values()] == [0, 0, 0]


def test_extract_alpha_words_respects_word_boundaries(value_of):
    raw_text = lit("Villa villa_x villa2 villaé ready-made gym")
    assert value_of(text.extract_alpha_words(raw_text)) == ["villa", "ready", "made"]


def test_lexicon_matches_substrings_unless_whole_word_is_set(value_of):
    text_col = lit("every spa spa spans")
    lexicon = ["ev", "spa", "gym"]
    assert value_of(text.count_lexicon_matches(text_col, lexicon)) == 2
    assert value_of(text.count_lexicon_matches(text_col, lexicon, whole_word=True)) == 1


def test_hyphenated_entries_never_match_cleaned_text(value_of):
    scores = text_features.lexicon_scores(text.clean_text(lit("World-class, ultra")))
    assert value_of(scores["nlp_luxury_score"]) == 1


def test_feature_groups(value_of):
    groups = {
        "nlp_lsa_3": "nlp",
        "tier_enc": "location",
        "bhk": "size",
        "area_ratio": "other",
    }
    for name, group in groups.items():
        assert value_of(listing_features.feature_group(lit(name))) == group


def test_error_metrics_skip_pairs_with_nulls(spark):
    pairs_df = spark.sql(
        "VALUES (1D, 2D), (3D, 3D), (5D, 2D), (90D, NULL), (NULL, 1D) AS t(y, p)"
    )
    metrics = pairs_df.agg(*error_metrics.error_metrics(col("y"), col("p"))).first()
    assert metrics.asDict() == pytest.approx(
        {
            "n_pairs": 3,
            "mae": 4 / 3,
            "rmse": math.sqrt(10 / 3),
            "r2": 1 - 10 / 8,
            "mape": 160 / 3,
        }
    )
    huber_loss = pairs_df.agg(
        error_metrics.mean_huber_loss(col("y") - col("p"))
    ).first()[0]
    assert huber_loss == pytest.approx((0.5 + 0 + 2.5) / 3)


def test_mape_uses_epsilon_for_zero_price(value_of):
    assert value_of(error_metrics.mape(lit(0.0), lit(1.0), epsilon=0.5)) == 200
