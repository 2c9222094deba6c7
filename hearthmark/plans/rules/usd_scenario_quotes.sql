WITH quotes AS (
    SELECT
        scenario_id,
        unnest(['Linear Regression', 'Random Forest', 'Gradient Boosting', 'Neural Network'])
            AS model_name,
        unnest([0.96, 0.99, 1.01, 0.975]::DOUBLE[]) AS factor,
        coalesce(nullif(base_value, 0), 400000) + 155 * sqft::DOUBLE + 11000 * bedrooms::DOUBLE
            + 8000 * bathrooms::DOUBLE - 2200 * age_years::DOUBLE + 11000 * school_rating
            - 3500 * dist_downtown + 35000 * has_pool::DOUBLE + 7500 * garage_spaces::DOUBLE
            + 50 * hoa::DOUBLE AS base_quote
    FROM scenarios_usd LEFT JOIN market_areas ON area = neighborhood AND market = 'usd'
)
SELECT
    scenario_id,
    model_name,
    base_quote,
    CASE WHEN base_quote IS NOT NULL THEN greatest(base_quote * factor, 50000) END AS quote,
    '$' || round(quote / 1000)::HUGEINT || 'K' AS quote_text
FROM quotes
