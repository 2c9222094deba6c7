WITH amounts AS (
    SELECT
        scenario_id,
        coalesce(nullif(base_value, 0), 7000) AS rate,
        (
            rate * (1 + 0.15 * (floor_no / nullif(total_floors::DOUBLE + 1, 0)))
            + 180 * amenities - 250 * dist_metro - 100 * dist_hub - 80 * age_years::DOUBLE
            + 100000 * parking::DOUBLE / nullif(sqft, 0)
        )
            * sqft
            * CASE furnishing
                WHEN 'Fully Furnished' THEN 1.12 WHEN 'Semi-Furnished' THEN 1.06 ELSE 1
            END
            * CASE property_type WHEN 'Villa' THEN 1.25 WHEN 'Builder Floor' THEN 1.10 ELSE 1 END
            AS amount
    FROM scenarios_inr LEFT JOIN market_areas ON area = sector AND market = 'inr'
),
quotes AS (
    SELECT
        scenario_id,
        unnest(['Linear Regression', 'Random Forest', 'Gradient Boosting', 'Neural Network'])
            AS model_name,
        unnest([0.94, 0.98, 1.005, 0.965]::DOUBLE[]) AS factor,
        CASE WHEN amount < 1500000 THEN 1500000 ELSE amount END AS base_quote
    FROM amounts
)
SELECT
    scenario_id,
    model_name,
    base_quote,
    CASE WHEN base_quote IS NOT NULL THEN greatest(base_quote * factor, 1500000) END AS quote,
    '₹' || (quote / 100000)::VARCHAR::DECIMAL(38, 1) || 'L' AS quote_text
FROM quotes
