WITH rates AS (
    SELECT
        listing_id,
        nullif(base_value, 0) + 200 * amenities - 300 * dist_metro + 20 * floor_no::DOUBLE
            - 100 * age_years::DOUBLE + 400 * furnishing::DOUBLE AS rate,
        CASE WHEN rate < 2000 THEN 2000 ELSE rate END AS rule_rate,
        sqft * rule_rate / 1000 AS steps
    FROM listings_inr LEFT JOIN market_areas ON area = sector AND market = 'inr'
)
SELECT
    listing_id,
    rule_rate,
    CASE WHEN steps IS NOT NULL THEN greatest({{whole_steps}} * 1000, 1500000) END AS rule_price_inr
FROM rates
