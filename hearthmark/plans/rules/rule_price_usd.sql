WITH amounts AS (
    SELECT
        listing_id,
        (
            nullif(base_value, 0) + 150 * sqft::DOUBLE + 10000 * bedrooms::DOUBLE
            + 7000 * bathrooms::DOUBLE - 2000 * age_years::DOUBLE + 10000 * school_rating
            - 3000 * dist_downtown + 30000 * has_pool::DOUBLE + 6000 * garage_spaces::DOUBLE
        ) / 100 AS steps
    FROM listings_usd LEFT JOIN market_areas ON area = neighborhood AND market = 'usd'
)
SELECT
    listing_id,
    CASE WHEN steps IS NOT NULL THEN greatest({{whole_steps}} * 100, 50000) END AS rule_price_usd
FROM amounts
