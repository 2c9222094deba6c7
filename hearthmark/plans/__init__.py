"""Batch jobs.

Each job takes a SparkSession and `data_dir`, the input table directory, and returns a DataFrame.
Jobs that write files also take an `output_dir`, and training jobs take a `catalog` of settings.
"""

from hearthmark.plans.descriptions.terms import (
    description_term_weights,
    description_topic_scores,
    description_topics,
    description_vocabulary,
    new_listing_term_weights,
)
from hearthmark.plans.estimates.errors import (
    best_model_actual_vs_estimate,
    best_model_per_metric,
    best_model_residual_histogram,
    estimate_error_metrics,
    estimate_errors_by_tier,
    estimate_huber_loss,
)
from hearthmark.plans.exploration.profiles import (
    approx_distinct_counts,
    approx_sector_price_quantiles,
    numeric_column_profile,
    sector_area_price_trends,
    segment_price_profile,
)
from hearthmark.plans.features.columns import (
    align_feature_columns,
    category_codes,
    encode_new_listings,
    engineered_listing_features,
    feature_scaling_statistics,
    unseen_category_report,
)
from hearthmark.plans.features.matrix import (
    listing_feature_matrix,
    new_listing_feature_matrix,
    split_listings,
    training_data_summary,
)
from hearthmark.plans.markets.overview import (
    market_price_summary,
    market_rate_comparison,
)
from hearthmark.plans.rules.calculator import (
    clamp_inr_scenario_inputs,
    clamp_scenario_inputs,
    inr_scenario_quotes,
    usd_scenario_quotes,
)
from hearthmark.plans.rules.valuation_rules import (
    rule_price_accuracy,
    rule_price_inr,
    rule_price_listings,
    rule_price_usd,
    underpriced_listings_by_sector,
)

__all__ = [
    "align_feature_columns",
    "approx_distinct_counts",
    "approx_sector_price_quantiles",
    "best_model_actual_vs_estimate",
    "best_model_per_metric",
    "best_model_residual_histogram",
    "category_codes",
    "clamp_inr_scenario_inputs",
    "clamp_scenario_inputs",
    "description_term_weights",
    "description_topic_scores",
    "description_topics",
    "description_vocabulary",
    "encode_new_listings",
    "engineered_listing_features",
    "estimate_error_metrics",
    "estimate_errors_by_tier",
    "estimate_huber_loss",
    "feature_scaling_statistics",
    "inr_scenario_quotes",
    "listing_feature_matrix",
    "market_price_summary",
    "market_rate_comparison",
    "new_listing_feature_matrix",
    "new_listing_term_weights",
    "numeric_column_profile",
    "rule_price_accuracy",
    "rule_price_inr",
    "rule_price_listings",
    "rule_price_usd",
    "sector_area_price_trends",
    "segment_price_profile",
    "split_listings",
    "training_data_summary",
    "underpriced_listings_by_sector",
    "unseen_category_report",
    "usd_scenario_quotes",
]
