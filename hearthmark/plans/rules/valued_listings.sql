-- Every listing with its rule rate and rule price.
WITH rated AS (
    SELECT
        listings.*,
        base_price::DOUBLE
            * CASE furnishing
                WHEN 'Unfurnished' THEN 1.00
                WHEN 'Semi-Furnished' THEN 1.05
                WHEN 'Fully Furnished' THEN 1.12
            END
            * (1 + 0.10 * floor_no::DOUBLE / nullif(total_floors, 0))
            * if(age_years IS NULL, NULL, greatest(0.75, 1 - 0.012 * age_years::DOUBLE))
            * if(dist_metro_km IS NULL, NULL, greatest(0.90, 1.08 - 0.03 * dist_metro_km))
            * CASE builder_grade
                WHEN 'A-Grade' THEN 1.10
                WHEN 'Tier-1' THEN 1.08
                WHEN 'B-Grade' THEN 1.00
                WHEN 'Tier-2' THEN 0.95
                WHEN 'Independent' THEN 0.92
            END AS rate
    FROM listings LEFT JOIN sectors USING (sector)
),
rounded AS (
    SELECT * EXCLUDE (steps), {{whole_steps}} AS rule_rate FROM (SELECT *, rate AS steps FROM rated)
)
SELECT listing_id, sector, price_cr, rule_rate, {{whole_steps}} / 1000 AS rule_price_cr
FROM (SELECT *, rate * carpet_area / 1e4 AS steps FROM rounded)
