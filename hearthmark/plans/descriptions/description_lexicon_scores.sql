SELECT
    listing_id,
    nlp_luxury_score,
    nlp_positive_score,
    nlp_negative_score,
    nlp_amenity_mentions,
    nlp_overall_sentiment
FROM {{listing_text_features}}
